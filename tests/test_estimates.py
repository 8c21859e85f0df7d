"""Estimates checked against exact values computed by brute force in DuckDB."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from conftest import duck, spark_rows
from spellpay.plans import estimates
from spellpay.plans import expected_sql as E


def _nearest_rank(values: list, q: float):
    ordered = sorted(values)
    return ordered[max(0, math.ceil(q * len(ordered)) - 1)]


def _within(estimate: float, values: list, q: float) -> bool:
    exact = float(_nearest_rank(values, q))
    low = float(_nearest_rank(values, max(q - 0.01, 0.0)))
    high = float(_nearest_rank(values, min(q + 0.01, 1.0)))
    return low <= estimate <= high or abs(estimate - exact) <= 0.02 * abs(exact)


def test_distinct_patients_per_code(spark, sf01):
    got = {r["HRGcode"]: r["approx_patients"] for r in estimates.approx_patients_by_hrg(spark, sf01).collect()}
    exact = dict(
        duck(sf01)
        .sql(E.with_stages(E.CHECKED_EPISODES_CTES) + "SELECT HRGcode, count(DISTINCT hesid) FROM episodes GROUP BY 1")
        .fetchall()
    )
    assert set(got) == set(exact)
    for code, n in exact.items():
        if n <= 100:
            assert got[code] == n, code
        else:
            assert abs(got[code] - n) <= 0.05 * n, code


def test_payment_quantiles_per_class(spark, sf01):
    rows = duck(sf01).sql(E.PAYMENT_DETAILS_SQL).fetchall()
    by_class = defaultdict(list)
    for r in rows:
        by_class[r[4]].append(float(r[9]))
    got = estimates.approx_payment_quantiles_by_class(spark, sf01).collect()
    assert {r["spell_class"] for r in got} == set(by_class)
    for r in got:
        values = by_class[r["spell_class"]]
        assert r["rows"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _within(r[col], values, q), (r["spell_class"], col)


def test_stay_quantiles_per_code(spark, sf01):
    rows = duck(sf01).sql(E.BUILD_SPELLS_SQL).fetchall()
    by_code = defaultdict(list)
    for r in rows:
        if r[6] >= 0:
            by_code[r[2]].append(r[6])
    got = estimates.approx_stay_quantiles_by_hrg(spark, sf01).collect()
    assert {r["HRGcode"] for r in got} == set(by_code)
    for r in got:
        values = by_code[r["HRGcode"]]
        assert r["stays"] == len(values)
        assert _within(r["p50_days"], values, 0.5)
        assert _within(r["p90_days"], values, 0.9)


def test_audit_sample_is_reproducible_and_sized(spark, sf01):
    first = spark_rows(estimates.sample_payments_for_audit(spark, sf01))
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        second = spark_rows(estimates.sample_payments_for_audit(spark, sf01))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert first == second
    population = Counter()
    per_class = Counter()
    for r in duck(sf01).sql(E.PAYMENT_DETAILS_SQL).fetchall():
        key = (r[0], r[1], r[2], r[3].strftime("%Y-%m-%d %H:%M:%S"), r[4], f"{r[9]:.4f}")
        population[key] += 1
        per_class[r[4]] += 1
    assert not (first - population), "sampled rows must be payment rows, respecting multiplicity"
    sampled_per_class = Counter(k[4] for k in first.elements())
    for cls, n in per_class.items():
        k = sampled_per_class.get(cls, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1, cls
