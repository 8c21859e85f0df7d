"""Jobs that write tables: replacement, strict mode, dense ids and clustered layouts."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, duck, spark_rows
from spellpay.operators.conform import InvalidRows
from spellpay.plans import expected_sql as E
from spellpay.plans import jobs
from spellpay.sources import sinks
from spellpay.sources.readers import DEFAULT_PERIODS, SchemaMismatch


def test_publish_payments_ids_and_rerun(spark, sf001):
    first = jobs.publish_payments(spark, sf001)
    rows = first.collect()
    assert sorted(r["rid"] for r in rows) == list(range(1, len(rows) + 1))
    assert_same_rows(first.drop("rid"), duck(sf001), E.CALCULATE_PAYMENTS_SQL)
    before = spark_rows(first.drop("rid"))
    again = jobs.publish_payments(spark, sf001)
    assert again.count() == len(rows)
    assert spark_rows(again.drop("rid")) == before


def test_strict_mode_keeps_previous_table(spark, sf001):
    good = spark_rows(jobs.publish_payments(spark, sf001))
    with pytest.raises(Exception) as failure:
        jobs.publish_payments(spark, sf001, on_invalid="error")
    assert isinstance(failure.value, InvalidRows) or "invalid episode row" in str(failure.value)
    path = sinks.table_location(spark, "publish_payments", "payments", sf001)
    assert spark_rows(spark.read.parquet(path)) == good


def test_corrected_run_has_its_own_table(spark, sf001):
    jobs.calculate_payments(spark, sf001)
    corrected = jobs.calculate_payments_corrected(spark, sf001)
    assert_same_rows(corrected, duck(sf001), E.CALCULATE_PAYMENTS_CORRECTED_SQL)
    written = spark.read.parquet(sinks.table_location(spark, "calculate_payments", "payments", sf001))
    assert_same_rows(written, duck(sf001), E.CALCULATE_PAYMENTS_SQL)


def test_preprocess_inputs_counts_and_rerun(spark, sf001):
    first = {r["table_name"]: r["row_count"] for r in jobs.preprocess_inputs(spark, sf001).collect()}
    again = {r["table_name"]: r["row_count"] for r in jobs.preprocess_inputs(spark, sf001).collect()}
    assert first == again
    want = dict(duck(sf001).sql(E.PREPROCESS_INPUTS_SQL).fetchall())
    assert first == want
    episodes = spark.read.parquet(sinks.table_location(spark, "preprocess_inputs", "episodes", sf001))
    assert sorted(r["hid"] for r in episodes.select("hid").collect()) == list(range(1, want["episodes"] + 1))


def _file_key_ranges(path: str, keys: list[str]):
    files = sorted(f for f in __import__("glob").glob(f"{path}/part-*.parquet"))
    ranges = []
    for f in files:
        table = pq.read_table(f, columns=keys).to_pylist()
        if not table:
            continue
        ordered = [tuple(r[k] for k in keys) for r in table]
        assert ordered == sorted(ordered), "rows inside a file follow the key order"
        ranges.append((ordered[0], ordered[-1]))
    return ranges


def test_clustered_spells_layout(spark, sf001):
    spells = jobs.write_clustered_spells(spark, sf001)
    assert_same_rows(spells, duck(sf001), E.BUILD_SPELLS_SQL)
    ranges = _file_key_ranges(sinks.table_location(spark, "write_clustered_spells", "spells", sf001), ["HRGcode", "spelend"])
    ranges.sort()
    for (_, high), (low, _) in zip(ranges, ranges[1:]):
        assert high <= low, "files hold disjoint, ordered key ranges"
    _file_key_ranges(sinks.table_location(spark, "write_clustered_spells", "rate_card", sf001), ["HRGcode", "dt_effect", "dt_expire"])


def test_sheet_without_a_published_header_fails(spark, sf001):
    sheet = spark.createDataFrame([("AA01A",)], "`HRG code` string")
    with pytest.raises(SchemaMismatch):
        jobs.price_tariff_years(spark, f"{sf001}/hes_episodes.parquet", {DEFAULT_PERIODS[0]: sheet}, "one header")
