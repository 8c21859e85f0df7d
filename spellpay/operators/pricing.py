"""Matching stays to the rate in force at discharge, classifying and paying them.

A spell row matches every rate row with the same resource-group code whose
validity interval holds the discharge time: dt_effect <= spelend < dt_expire.
Rows with no match vanish, and a duplicated rate row doubles its matches.  An
expired rate never carries forward, so this is an interval join, not an
as-of join.

Join strategy: the rate card has one row per code and tariff year and does
not grow with the episode volume, so it is broadcast and the spells are
never shuffled for the join.  The broadcast is guarded: the card's row count
is checked first, and a card beyond the limit is joined with a shuffle join
on the code instead (adaptive execution then splits a hot code's partition).
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellpay.functions.classify import spell_class
from spellpay.functions.payment import AS_WRITTEN, CORRECTED, check_mode, payment_parts
from spellpay.schemas import INTEGER_RANGES

BROADCAST_LIMIT_CONF = "spellpay.rates.broadcastMaxRows"
DEFAULT_BROADCAST_MAX_ROWS = 500_000

AGE_OUT_OF_RANGE = "age_out_of_range"
STAY_OUT_OF_RANGE = "stay_out_of_range"
NULL_PAYMENT = "null_payment"
PAYMENT_REASONS = (AGE_OUT_OF_RANGE, STAY_OUT_OF_RANGE, NULL_PAYMENT)
# Observation names must be unique within a query plan.
_OBSERVATIONS = itertools.count()

def broadcast_limit(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get(BROADCAST_LIMIT_CONF, None)
    return int(conf) if conf else DEFAULT_BROADCAST_MAX_ROWS


def guarded_broadcast(rates: DataFrame, rows_bound: int | None = None, max_rows: int | None = None) -> DataFrame:
    """The rate card marked for broadcast when its row count is within the limit.

    ``rows_bound`` is a known upper bound on the card's rows (for example the
    raw sheet row count); without one the card itself is counted.
    """
    limit = broadcast_limit(rates) if max_rows is None else max_rows
    rows = rows_bound if rows_bound is not None else rates.limit(limit + 1).count()
    return F.broadcast(rates) if rows <= limit else rates


def match_rates(
    spells: DataFrame,
    rates: DataFrame,
    by_period: bool = True,
    rate_rows_bound: int | None = None,
    max_broadcast_rows: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Spell rows joined to their matching rate rows (spell columns + rate columns).

    With ``how="left"`` spell rows without a match are kept once, with null rate columns.

    With ``by_period=False`` a spell matches every rate row of its code,
    whatever the dates (used to reprice the same activity under each year).
    """
    extra = [c for c in rates.columns if c not in ("HRGcode", "dt_effect", "dt_expire")]
    r = guarded_broadcast(rates, rate_rows_bound, max_broadcast_rows).select(
        F.col("HRGcode").alias("_rate_code"), "dt_effect", "dt_expire", *extra
    )
    condition = spells["HRGcode"] == r["_rate_code"]
    if by_period:
        condition = condition & (r["dt_effect"] <= spells["spelend"]) & (spells["spelend"] < r["dt_expire"])
    return spells.join(r, condition, how).drop("_rate_code")


def class_column() -> Column:
    return spell_class(
        F.col("admimeth"), F.col("admiage"), F.col("classpat"), F.col("speldur"), F.col("ssem_valid")
    )


def payment_reason(final_payment: Column) -> Column:
    """Why a matched row's payment cannot be recorded, or NULL when it can."""
    age_low, age_high = INTEGER_RANGES["tinyint"]
    stay_low, stay_high = INTEGER_RANGES["smallint"]
    return (
        F.when(~F.col("admiage").between(age_low, age_high), F.lit(AGE_OUT_OF_RANGE))
        .when(~F.col("speldur").between(stay_low, stay_high), F.lit(STAY_OUT_OF_RANGE))
        .when(final_payment.isNull(), F.lit(NULL_PAYMENT))
    )


def price_matched(matched: DataFrame, mode: str = AS_WRITTEN) -> DataFrame:
    """Matched rows with spell_class, payment parts and the quarantine ``reason``."""
    check_mode(mode)
    classed = matched.withColumn("spell_class", class_column())
    parts = payment_parts(F.col("spell_class"), mode)
    priced = classed.withColumns(parts)
    return priced.withColumn("reason", payment_reason(F.col("final_payment")))


def price_matched_both_modes(matched: DataFrame, prefix: str = "c_") -> DataFrame:
    """Matched rows (as-written rate columns plus corrected ones under ``prefix``) priced
    both ways: the as-written parts by their plain names, the corrected final payment and
    reason as ``<prefix>final_payment`` and ``<prefix>reason``."""
    classed = matched.withColumn("spell_class", class_column())
    written = payment_parts(F.col("spell_class"), AS_WRITTEN)
    corrected = payment_parts(F.col("spell_class"), CORRECTED, prefix=prefix)
    priced = classed.withColumns(written).withColumn(prefix + "final_payment", corrected["final_payment"])
    return priced.withColumns(
        {
            "reason": payment_reason(F.col("final_payment")),
            prefix + "reason": payment_reason(F.col(prefix + "final_payment")),
        }
    )


def counted(rows: DataFrame) -> DataFrame:
    """Rows before or after pricing, with their number as an observed metric.

    Observing also keeps the steps apart.  Before pricing, Spark compiles the formulas without the join, which ran
    about twice as fast.  After it, a filter on the reason stays above: pushed below, it would hold each
    formula with all that the formula is made of, which ran about six times slower.
    """
    return rows.observe(f"pricing_{next(_OBSERVATIONS)}", F.count(F.lit(1)).alias("rows"))


def price_spells(spells: DataFrame, rates: DataFrame, mode: str = AS_WRITTEN) -> DataFrame:
    """Every (spell row, matching rate row) with class, payment parts and reason."""
    return price_matched(match_rates(spells, rates), mode)


def price_spells_bounded(
    spells: DataFrame, rates: DataFrame, mode: str = AS_WRITTEN, rate_rows_bound: int | None = None
) -> DataFrame:
    """price_spells with a known upper bound on the rate card's rows for the broadcast check."""
    return price_matched(counted(match_rates(spells, rates, rate_rows_bound=rate_rows_bound)), mode)


def recorded_payments(priced: DataFrame) -> DataFrame:
    """The priced rows whose payment is recorded."""
    return priced.where(F.col("reason").isNull())


def quarantined_payments(priced: DataFrame) -> DataFrame:
    """The priced rows whose payment cannot be recorded, with the reason."""
    return priced.where(F.col("reason").isNotNull())
