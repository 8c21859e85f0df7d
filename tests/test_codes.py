"""Code suggestions, code sequences and stay length estimates against DuckDB statements and brute force."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from conftest import assert_same_rows, duck
from spellpay.plans import codes, presence
from spellpay.plans import expected_sql as E


@pytest.mark.parametrize("query,sql", [
    (codes.likely_hrg_codes, E.LIKELY_HRG_CODES_SQL),
    (codes.frequent_code_sequences, E.FREQUENT_CODE_SEQUENCES_SQL),
    (presence.stay_length_survival, E.STAY_LENGTH_SURVIVAL_SQL),
], ids=["likely", "sequences", "survival"])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_equals_statement(spark, request, query, sql, folder):
    data_dir = request.getfixturevalue(folder)
    result = query(spark, data_dir)
    assert not result.isEmpty()
    assert_same_rows(result, duck(data_dir), sql)


def _slips(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_near_codes_of_any_length_equal_brute_force(spark):
    # Invented codes over few letters, so that many are near; the empty one has no characters to leave out.
    rng = random.Random(3)
    made = sorted({"".join(rng.choices("AB1", k=rng.randrange(7))) for _ in range(120)} | {""})
    unknown, known = made[::2], made[1::2]
    found = codes.near_codes(
        spark.createDataFrame([(c,) for c in unknown], "HRGcode string"), spark.createDataFrame([(c, 1) for c in known], "HRGcode string, spells long")
    )
    expected = {(a, b, n) for a in unknown for b in known if (n := _slips(a, b)) <= 2}
    rows = [(r["HRGcode"], r["near_code"], r["slips"]) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_sequences_equal_brute_force_with_a_patient_of_many_stays(spark):
    # Invented patients; number 0 stands for an id that very many people share.
    rng, start = random.Random(8), date(2018, 1, 1)
    rows = [(0, rng.choice("ABCDEF"), start + timedelta(rng.randrange(300))) for _ in range(5000)]
    rows += [(p, rng.choice("ABCDEFGH"), start + timedelta(rng.randrange(5))) for p in range(1, 40) for _ in range(rng.randrange(1, 5))]
    rows += [(50, None, start), (51, "A", None)]
    patients = defaultdict(set)
    for p, code, day in rows:
        patients[p].add((code, day))
    counts = defaultdict(int)
    for p, stays in patients.items():
        dated = sorted(((d, c) for c, d in stays if c and d))
        own = {(c,) for _, c in dated}
        if p == 0:  # on 300 days with every code, each sequence is there
            own |= {s for n in (2, 3) for s in itertools.product("ABCDEF", repeat=n)}
        else:
            for n in (2, 3):
                own |= {tuple(c for _, c in s) for s in itertools.combinations(dated, n) if all(x[0] < y[0] for x, y in itertools.pairwise(s))}
        for s in own:
            counts[s] += 1
    least = 5  # a tenth of 42 patients
    found = codes.frequent_sequences(spark.createDataFrame(rows, "hesid long, HRGcode string, day date"), share=0.1)
    assert {tuple(r["codes"]): r["patients"] for r in found.collect()} == {s: n for s, n in counts.items() if n >= least}


def test_no_stays(spark):
    assert codes.frequent_sequences(spark.createDataFrame([], "hesid long, HRGcode string, day date")).isEmpty()
    assert presence.share_still_in(spark.createDataFrame([], "HRGcode string, speldur int, still_in boolean")).isEmpty()


def test_share_still_in_by_hand(spark):
    # Five stays: over after 1, 2 and 4 days, still going on after 2 and 3.
    stays = [("A", 1, False), ("A", 2, False), ("A", 2, True), ("A", 3, True), ("A", 4, False), ("A", -1, False)]
    rows = presence.share_still_in(spark.createDataFrame(stays, "HRGcode string, speldur int, still_in boolean")).orderBy("days").collect()
    assert [(r["days"], r["at_risk"], r["discharged"]) for r in rows] == [(1, 5, 1), (2, 4, 1), (4, 1, 1)]
    assert [r["share_longer"] for r in rows] == pytest.approx([0.8, 0.6, 0.0])
    assert rows[1]["standard_error"] == pytest.approx(0.6 * (1 / 20 + 1 / 12) ** 0.5) and rows[2]["standard_error"] is None
