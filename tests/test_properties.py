"""Results do not depend on time zone, partitioning, row order or the ANSI setting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import spark_rows
from spellpay.plans import pipeline
from spellpay.sources.readers import read_episodes, read_sheets

COLUMNS = ["spell", "hesid", "HRGcode", "dt_effect", "spelend", "speldur", "spell_class", "final_payment", "reason"]


def _priced(spark, data_dir, shuffle_rows: bool = False):
    episodes = read_episodes(spark, data_dir)
    if shuffle_rows:
        episodes = episodes.repartition(5).orderBy(F.rand(7))
    return pipeline.priced_rows(pipeline.Inputs(episodes, read_sheets(spark, data_dir))).select(*COLUMNS)


@pytest.fixture(scope="module")
def baseline(spark, sf001):
    return spark_rows(_priced(spark, sf001))


@pytest.mark.parametrize(
    "setting,value",
    [
        ("spark.sql.session.timeZone", "Pacific/Kiritimati"),
        ("spark.sql.session.timeZone", "America/Los_Angeles"),
        ("spark.sql.shuffle.partitions", "1"),
        ("spark.sql.shuffle.partitions", "37"),
        ("spark.sql.ansi.enabled", "false"),
        ("spark.sql.adaptive.enabled", "false"),
        ("spellpay.rates.broadcastMaxRows", "10"),
    ],
)
def test_results_do_not_depend_on_settings(spark, sf001, baseline, setting, value):
    previous = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        assert spark_rows(_priced(spark, sf001)) == baseline
    finally:
        if previous is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous)


def test_results_do_not_depend_on_row_order(spark, sf001, baseline):
    assert spark_rows(_priced(spark, sf001, shuffle_rows=True)) == baseline


def test_repeated_episode_rows_change_nothing(spark, sf001):
    episodes = read_episodes(spark, sf001)
    doubled = episodes.unionByName(episodes.limit(500))
    inputs = pipeline.Inputs(doubled, read_sheets(spark, sf001))
    once = pipeline.Inputs(episodes, read_sheets(spark, sf001))
    assert spark_rows(pipeline.spell_rows(inputs)) == spark_rows(pipeline.spell_rows(once))
