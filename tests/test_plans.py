"""Physical plan checks: the shapes the design relies on at scale."""

from __future__ import annotations

import tempfile

from conftest import spark_rows
from spellpay.plans import pipeline, reports
from spellpay.sources.readers import scan_episodes, scan_rate_sheets, table_path


KEEP_BLANKS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _count(plan: str, needle: str) -> int:
    return plan.count(needle)


def test_rate_card_over_the_limit_is_not_broadcast(spark, sf001):
    def hinted() -> bool:
        plan = pipeline.priced_rows(pipeline.Inputs.from_dir(spark, sf001))._jdf.queryExecution().optimizedPlan()
        return "strategy=broadcast" in plan.toString()

    assert hinted()
    spark.conf.set("spellpay.rates.broadcastMaxRows", "10")
    try:
        assert not hinted()
    finally:
        spark.conf.unset("spellpay.rates.broadcastMaxRows")


def test_coverage_reuses_the_spell_partitioning(spark, sf001):
    plan = _plan(reports.coverage_rows(pipeline.Inputs.from_dir(spark, sf001)))
    assert _count(plan, "Exchange hashpartitioning") == 1, plan


def test_csv_sources_read_like_parquet(spark, sf001):
    folder = tempfile.mkdtemp(prefix="spellpay-csv-")
    parquet_raw = scan_episodes(spark, table_path(sf001, "hes_episodes"))
    parquet_raw.write.options(**KEEP_BLANKS).csv(f"{folder}/episodes")
    csv_raw = scan_episodes(spark, f"{folder}/episodes", fmt="csv")
    assert spark_rows(csv_raw) == spark_rows(parquet_raw)
    sheet = spark.read.parquet(table_path(sf001, "tariff_apc_1718"))
    sheet.write.options(**KEEP_BLANKS).csv(f"{folder}/sheet")
    from_csv = scan_rate_sheets(spark, {"1718": f"{folder}/sheet"}, fmt="csv")
    from_parquet = scan_rate_sheets(spark, {"1718": table_path(sf001, "tariff_apc_1718")})
    assert spark_rows(from_csv) == spark_rows(from_parquet)


def test_overlap_probe_is_keyed_by_patient_and_block(spark, sf001):
    from spellpay.plans import quality

    plan = quality.overlapping_spells(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    join_lines = [line for line in plan.splitlines() if "Join Inner" in line]
    assert join_lines and all("level" in line and "block" in line and "hesid" in line for line in join_lines), plan
