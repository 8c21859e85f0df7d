"""Corrected price sheets in the payment store, and the history of payment totals.  All rows are made up for the tests."""

from __future__ import annotations

import random
import tempfile
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import spark_rows
from spellpay import build_rate_card, build_spells, conform_episodes, price_spells
from spellpay.operators.pricing import recorded_payments
from spellpay.schemas import PAYMENT_COLUMNS
from spellpay.streaming.history import PaymentHistory, payment_totals
from test_golden import SHEET_FIELDS, SHEET_ROWS

SHEET_SCHEMA = ", ".join(f"{f} string" for f in SHEET_FIELDS)


def changed_sheets():
    """One price raised, one rate no longer listed twice, one rejected row mended, one code gone."""
    rows = [list(r) for r in SHEET_ROWS]
    rows[0][6] = "2500"
    del rows[5]
    rows[3][6] = "1,000"
    del rows[2]
    return [tuple(r) for r in rows]


def full_run(episodes, sheets):
    return spark_rows(recorded_payments(price_spells(build_spells(conform_episodes(episodes)), build_rate_card(sheets))).select(*PAYMENT_COLUMNS))


def test_history_gives_every_extract_back(spark):
    rng, days = random.Random(1), [date(2018, m, 1) for m in range(1, 7)]
    extracts = [{(p, s): Decimal(rng.choice([10, 20, 30])) for p in range(8) for s in (1, 2) if rng.random() < 0.7} for _ in days]
    history = PaymentHistory(spark, tempfile.mkdtemp(prefix="spellpay-history-"))
    assert history.rows().count() == 0

    def totals(extract):
        return spark.createDataFrame([(p, s, t) for (p, s), t in extract.items()], "hesid long, spell short, total_payment decimal(38,4)")

    for day, extract in zip(days, extracts, strict=True):
        history.record(totals(extract), day)
    found = spark_rows(history.rows())
    history.record(totals(extracts[-1]), days[-1])
    assert spark_rows(history.rows()) == found and max(found.values()) == 1
    for day, extract in zip(days, extracts, strict=True):
        assert {(r[0], r[1]): r[2] for r in history.on_record(day).collect()} == extract
    # Runs are as long as can be: none begins where another with the same total ends.
    rows = history.rows().collect()
    assert not {(r["hesid"], r["spell"], r["total_payment"], r["recorded_to"]) for r in rows} & {
        (r["hesid"], r["spell"], r["total_payment"], r["recorded_from"]) for r in rows
    }
    with pytest.raises(ValueError, match="already recorded"):
        history.record(totals(extracts[0]), days[0])
    history.record(totals(extracts[0]).limit(0), date(2018, 7, 1))
    assert history.on_record(date(2018, 7, 1)).count() == 0 and history.rows().where(F.col("recorded_to").isNull()).count() == 0
