"""Continuous stays and beds per night against DuckDB statements and, for made-up patients, brute force."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from spellpay.operators.runs import overlapping_runs
from spellpay.plans import expected_sql as E
from spellpay.plans import presence


@pytest.mark.parametrize("name,sql", [
    ("continuous_stays", E.CONTINUOUS_STAYS_SQL), ("beds_occupied_by_night", E.BEDS_OCCUPIED_BY_NIGHT_SQL)
])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_equals_statement(spark, request, name, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(presence, name)(spark, data_dir), duck(data_dir), sql)


def test_runs_equal_brute_force_for_patients_with_many_intervals(spark):
    rng, day = random.Random(5), date(2018, 1, 1)
    # Invented patients: one with very many intervals on few dates, some with few.
    rows = [(1, day + timedelta(a := rng.randrange(40) * 5), day + timedelta(a + rng.randrange(1, 6))) for _ in range(20_000)]
    rows += [(p, day + timedelta(a := rng.randrange(60)), day + timedelta(a + rng.randrange(1, 9))) for p in range(2, 30) for _ in range(6)]
    expected = set()
    for patient in {r[0] for r in rows}:
        run = None
        for _, first, until in sorted(r for r in rows if r[0] == patient):
            if run and first < run[2]:
                run = (patient, run[1], max(run[2], until), run[3] + 1)
            else:
                expected |= {run} if run else set()
                run = (patient, first, until, 1)
        expected.add(run)
    intervals = spark.createDataFrame(rows, "hesid long, first date, until date").repartition(6)
    found = overlapping_runs(intervals, ("hesid",), F.count(F.lit(1)).alias("n"))
    assert {tuple(r) for r in found.collect()} == expected
    assert overlapping_runs(intervals.limit(0), ("hesid",)).count() == 0
