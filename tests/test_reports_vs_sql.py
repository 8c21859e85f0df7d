"""Each report equals its DuckDB statement, as a bag of rows, on clean and odd tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from spellpay.plans import expected_sql as E
from spellpay.plans import quality, reports

REPORTS = [
    (reports, "payments_by_hrg"),
    (reports, "top_hrg_by_payment"),
    (reports, "payments_by_discharge_month"),
    (reports, "admission_method_payments"),
    (reports, "patient_payment_totals"),
    (reports, "stay_payment_totals"),
    (reports, "payment_breakdown"),
    (reports, "long_stay_excess_by_hrg"),
    (reports, "spell_class_mix"),
    (reports, "length_of_stay_distribution"),
    (reports, "pricing_coverage"),
    (reports, "unpriced_spells"),
    (reports, "payment_mode_differences"),
    (reports, "payment_totals_by_mode"),
    (reports, "reprice_by_both_years"),
    (reports, "rate_card_year_changes"),
    (reports, "payments_by_provider"),
    (reports, "stays_beyond_trim_point_by_hrg"),
    (quality, "episode_quality_report"),
    (quality, "repeated_episode_rows"),
    (quality, "multi_code_spells"),
    (quality, "episode_order_ties"),
    (quality, "negative_stays"),
    (quality, "inconsistent_spell_attributes"),
    (quality, "episode_count_mismatch"),
    (quality, "duplicate_rate_rows"),
    (quality, "rate_sheet_quality"),
    (quality, "unknown_hrg_codes"),
    (quality, "overlapping_spells"),
    (quality, "episode_continuity_gaps"),
    (quality, "unfinished_episode_spells"),
    (quality, "admission_start_mismatch"),
    (quality, "emergency_readmissions"),
]
IDS = [name for _, name in REPORTS]


@pytest.mark.parametrize("module,name", REPORTS, ids=IDS)
def test_report_matches_sql(spark, sf001, module, name):
    df = getattr(module, name)(spark, sf001)
    assert_same_rows(df, duck(sf001), getattr(E, name.upper() + "_SQL"))


@pytest.mark.parametrize("module,name", REPORTS, ids=IDS)
def test_report_matches_sql_on_odd_rows(spark, odd_dir, module, name):
    df = getattr(module, name)(spark, odd_dir)
    assert_same_rows(df, duck(odd_dir), getattr(E, name.upper() + "_SQL"))


def test_coverage_reconciles_with_spells(spark, sf001):
    coverage = {r["status"]: r for r in reports.pricing_coverage(spark, sf001).collect()}
    spells = duck(sf001).sql(E.BUILD_SPELLS_SQL).fetchall()
    assert sum(r["spell_rows"] for r in coverage.values()) == len(spells)
    unpriced = reports.unpriced_spells(spark, sf001).groupBy("status").count().collect()
    for row in unpriced:
        assert coverage[row["status"]]["spell_rows"] == row["count"]
