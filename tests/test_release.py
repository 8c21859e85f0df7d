"""Small cells of released statistics stay hidden, checked by linear algebra on tables made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from conftest import duck, spark_rows
from spellpay.operators.disclosure import cells_to_hide
from spellpay.plans import expected_sql as E
from spellpay.plans import release


def given_away(cells, hidden) -> set:
    """Hidden cells whose value the sums of rows and columns fix: solved as linear equations."""
    names = sorted(hidden)
    lines = [{n: 1 if n[1 - side] != "all" else -1 for n in names if n[side] == key} for side in (0, 1) for key in {c[side] for c in cells}]
    matrix = np.array([[line.get(n, 0) for n in names] for line in lines if line], float)
    if not len(matrix):
        return set()
    _, values, directions = np.linalg.svd(matrix)
    free = directions[(values > 1e-9).sum() :]
    return {n for k, n in enumerate(names) if not len(free) or np.abs(free[:, k]).max() < 1e-9}


def with_totals(inner):
    cells = dict(inner)
    for (row, column), n in inner.items():
        for total in (("all", column), (row, "all"), ("all", "all")):
            cells[total] = cells.get(total, 0) + n
    return cells


def test_small_cells_cannot_be_worked_out_and_none_is_hidden_needlessly():
    rng = random.Random(3)
    tables = [{}, {("a", "x"): 3}, {("a", "x"): 30}, {("a", "x"): 3, ("a", "y"): 50, ("b", "x"): 40}]
    tables += [
        {(f"p{p}", f"c{c}"): rng.choice([2, 7, 8, 15, 60, 300]) for p in range(rng.randrange(1, 9)) for c in range(rng.randrange(1, 6)) if rng.random() < 0.7}
        for _ in range(60)
    ]
    for inner in tables:
        cells = with_totals(inner)
        small, hidden = {c for c, n in cells.items() if n < 8}, cells_to_hide(cells, 8)
        assert small <= hidden and not given_away(cells, hidden) & small
        assert all(given_away(cells, hidden - {c}) & small for c in hidden - small)
        assert small or not hidden


def test_release_shows_the_true_values(spark, sf01):
    found = release.release_payment_statistics(spark, sf01)
    counts = duck(sf01).sql(E.pricing_stages(False, E._STAY_PROVIDERS_CTE) + """SELECT strftime(dt_effect, '%Y-%m-%d %H:%M:%S'),
        coalesce(code, 'unknown') AS p, spell_class AS c, count(DISTINCT r.hesid), count(*), sum(final_payment)
        FROM recorded r LEFT JOIN stay_providers s ON r.hesid = s.hesid AND r.spell = s.spell
        GROUP BY GROUPING SETS ((dt_effect, p, c), (dt_effect, p), (dt_effect, c), (dt_effect))""").fetchall()
    expected = {(d, p or "all", c or "all"): (people, rows, f"{total:.4f}") for d, p, c, people, rows, total in counts}
    rows = list(spark_rows(found))
    assert len(rows) == len(expected) and any(r[3] for r in rows) and not all(r[3] for r in rows)
    for *key, hidden, payments, total in rows:
        people, *values = expected[tuple(key)]
        assert hidden or people >= 8
        assert [payments, total] == ([None, None] if hidden else values)
