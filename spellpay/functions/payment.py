"""Payment arithmetic: excess days beyond a trim point and the payment formulas.

A stay matched to a rate row is paid by its class:

* ``daycase``      the day-case price
* ``outpatient``   the outpatient price
* ``non-elective`` non-elective price + days beyond the non-elective trim point x per-day rate
* anything else    elective price + days beyond the elective trim point x per-day rate

In ``corrected`` mode a short-stay emergency (``ssem``) is paid its own
reduced price instead of falling through to the elective formula.

All money stays in exact decimals; nothing is rounded or capped.  A NULL
operand of the chosen formula makes the payment NULL, even when no day
exceeds the trim point, so such rows are quarantined rather than paid 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spellpay.functions.classify import DAYCASE, NON_ELECTIVE, OUTPATIENT, SSEM

AS_WRITTEN = "as_written"
CORRECTED = "corrected"
MODES = (AS_WRITTEN, CORRECTED)

MONEY_TYPE = "decimal(19,4)"


def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    return mode


def length_of_stay(start: Column, end: Column) -> Column:
    """Calendar days from the date of start to the date of end; times are ignored."""
    return F.datediff(F.to_date(end), F.to_date(start))


def excess_days(speldur: Column, trim_point: Column) -> Column:
    """max(0, speldur - trim_point), NULL when either input is NULL."""
    over = speldur.cast("int") - trim_point.cast("int")
    return F.when(over < 0, F.lit(0)).otherwise(over)


def to_money(c: Column) -> Column:
    """Exact decimal narrowed to money; an overflow gives NULL, never a wrong value."""
    return c.try_cast(MONEY_TYPE)


def payment_parts(spell_class: Column, mode: str = "as_written", prefix: str = "") -> dict[str, Column]:
    """base_price, excess_days, long_stay_payment and final_payment of a matched stay.

    Expects speldur and the rate columns (trf_*, trim_*, trim_pay), the latter
    named with ``prefix``.
    """
    check_mode(mode)

    def rate(name: str) -> Column:
        return F.col(prefix + name)

    flat = spell_class.isin(DAYCASE, OUTPATIENT)
    base = (
        F.when(spell_class == DAYCASE, rate("trf_dayc"))
        .when(spell_class == OUTPATIENT, rate("trf_outp"))
        .when(spell_class == NON_ELECTIVE, rate("trf_nelec"))
    )
    if mode == CORRECTED:
        flat = flat | (spell_class == SSEM)
        base = base.when(spell_class == SSEM, rate("trf_ssem"))
    base = base.otherwise(rate("trf_oelec"))
    trim = F.when(spell_class == NON_ELECTIVE, rate("trim_nelec")).otherwise(rate("trim_oelec"))
    days = F.when(flat, F.lit(0)).otherwise(excess_days(F.col("speldur"), trim))
    long_stay = F.when(flat, F.lit(0).cast(MONEY_TYPE)).otherwise(to_money(days * rate("trim_pay")))
    return {
        "base_price": base,
        "excess_days": days,
        "long_stay_payment": long_stay,
        "final_payment": to_money(base + long_stay),
    }
