"""Overlapping stays against a brute-force check, including a patient with very many stays.

The stays are made up for the test.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import combinations

from spellpay.operators.intervals import overlapping_pairs


def _brute(rows):
    found = set()
    for (h1, s1, a1, b1), (h2, s2, a2, b2) in combinations(rows, 2):
        if h1 == h2 and s1 != s2 and a1 < b2 and a2 < b1:
            later = max(a1, a2)
            found.add((h1, min(s1, s2), max(s1, s2), (min(b1, b2).date() - later.date()).days))
    return found


def _run(spark, rows):
    df = spark.createDataFrame(rows, "hesid long, spell int, spelstart timestamp_ntz, spelend timestamp_ntz")
    return {(r[0], r[1], r[2], r[3]) for r in overlapping_pairs(df).collect()}


def test_overlaps_match_brute_force(spark):
    t = datetime(2017, 6, 1, 8)
    rows = [
        (1, 1, t, t + timedelta(days=5)),
        (1, 2, t + timedelta(days=2), t + timedelta(days=3)),  # inside stay 1
        (1, 3, t + timedelta(days=5), t + timedelta(days=6)),  # starts when stay 1 ends: no overlap
        (1, 4, t + timedelta(days=4), t + timedelta(days=4)),  # zero length inside stay 1
        (1, 5, t + timedelta(days=40), t + timedelta(days=30)),  # ends before it starts
        (1, 6, t + timedelta(days=29), t + timedelta(days=400)),  # long stay
        (1, 7, t + timedelta(days=200, hours=3), t + timedelta(days=201)),
        (2, 1, t, t + timedelta(hours=2)),
        (2, 2, t + timedelta(hours=1), t + timedelta(hours=3)),  # same day, overlapping hours
        (2, 3, t + timedelta(hours=3), t + timedelta(hours=4)),  # touching only
        (3, 1, t, t + timedelta(days=1)),
        (3, 2, t, t + timedelta(days=1)),  # identical interval
    ]
    assert _run(spark, rows) == _brute(rows)


def test_many_stays_of_one_patient(spark):
    t = datetime(2018, 1, 1, 9)
    rows = [(42, i, t + timedelta(hours=5 * i), t + timedelta(hours=5 * i + 4)) for i in range(3000)]
    rows += [(42, 5000, t + timedelta(hours=10), t + timedelta(hours=30))]
    assert _run(spark, rows) == _brute(rows)


def test_stays_of_many_years(spark):
    t = datetime(2017, 6, 1, 8)
    rows = [
        (7, 1, t, datetime(9999, 12, 31)),  # no real end date
        (7, 2, t + timedelta(days=500), t + timedelta(days=1500)),
        (7, 3, t + timedelta(days=1499), t + timedelta(days=1501)),
        (7, 4, datetime(1890, 1, 1), t + timedelta(hours=1)),
        (7, 5, datetime(1950, 1, 1), datetime(1950, 1, 2)),
    ]
    assert _run(spark, rows) == _brute(rows)
