"""Turning raw yearly price sheets into one effective-dated, typed rate card.

Each sheet row becomes one rate row tagged with its period's validity
interval [dt_effect, dt_expire); rows of all periods are appended (repeats
kept).  Conversion rules, per column:

* ``HRGcode``   code trimmed and upper-cased; NULL/blank or over 6 characters rejects the row
* ``trf_outp``  NULL for the '-' placeholder, else money
* ``trf_dayc`` / ``trf_oelec``  the combined price, unless it is '-' (a NULL
  combined price does not fall back); then the own day-case / elective cell.
  A period flagged ``day_case_fallback_one`` uses the constant 1 instead of
  the day-case cell (``as_written`` only)
* own day-case / elective, non-elective, trim points, per-day rate, short-stay
  price: '-' or an empty cell converts to 0 in ``as_written`` mode and to
  NULL in ``corrected`` mode
* ``ssem_valid`` flag trimmed; when it reads 'no' (any case) the short-stay
  percentage and price are NULL, otherwise they are converted

Money is the text without '£', ',' and surrounding blanks, as decimal(19,4).
A percentage has '%' removed and is divided by 100.  Trim points are integers
0..32767.  Any other cell that does not convert rejects the row, with the
first failing column (in sheet order) and a reason.

The card is small (one row per code and year), so it is the broadcast side of
the pricing join; see :func:`spellpay.operators.pricing.match_rates`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellpay.functions.cells import INTEGER_PATTERN, NUMBER_PATTERN
from spellpay.functions.payment import AS_WRITTEN, CORRECTED, check_mode
from spellpay.schemas import MISSING, OUT_OF_RANGE, RATE_CARD_SCHEMA, TOO_LONG, UNPARSEABLE
from spellpay.sources.readers import DEFAULT_PERIODS, RatePeriod

TRIM_POINT_RANGE = (0, 32767)
MAX_CODE_LENGTH = 6
RATE_CARD_COLUMNS = tuple(f.name for f in RATE_CARD_SCHEMA.fields)
# Columns whose values depend on the conversion mode.
RATE_VALUE_COLUMNS = (
    "trf_outp",
    "trf_dayc",
    "trf_oelec",
    "trf_nelec",
    "trim_oelec",
    "trim_nelec",
    "trim_pay",
    "ssem_valid",
    "ssem_pc",
    "trf_ssem",
)


def _money_value(cell: str) -> str:
    text = f"trim(regexp_replace({cell}, '[£,]', ''))"
    return f"CASE WHEN {text} RLIKE '{NUMBER_PATTERN}' THEN try_cast({text} AS DECIMAL(19,4)) END"


def _money_error(cell: str) -> str:
    text = f"trim(regexp_replace({cell}, '[£,]', ''))"
    return (
        f"CASE WHEN {cell} IS NULL THEN NULL "
        f"WHEN NOT ({text} RLIKE '{NUMBER_PATTERN}') THEN '{UNPARSEABLE}' "
        f"WHEN try_cast({text} AS DECIMAL(19,4)) IS NULL THEN '{OUT_OF_RANGE}' END"
    )


def _trim_value(cell: str) -> str:
    low, high = TRIM_POINT_RANGE
    return (
        f"CASE WHEN try_cast(trim({cell}) AS INT) BETWEEN {low} AND {high} "
        f"THEN CAST(try_cast(trim({cell}) AS INT) AS SMALLINT) END"
    )


def _trim_error(cell: str) -> str:
    return (
        f"CASE WHEN {cell} IS NULL THEN NULL "
        f"WHEN NOT (trim({cell}) RLIKE '{INTEGER_PATTERN}') THEN '{UNPARSEABLE}' "
        f"WHEN ({_trim_value(cell)}) IS NULL THEN '{OUT_OF_RANGE}' END"
    )


def _gap(cell: str) -> str:
    """The cell is the '-' placeholder or empty (but not NULL)."""
    return f"coalesce(trim({cell}) IN ('-', ''), false)"


def _guarded(cell: str, value: str, error: str, filler: str) -> tuple[str, str]:
    """'-' or empty converts to the filler; any other cell by value/error."""
    return (
        f"CASE WHEN {_gap(cell)} THEN {filler} ELSE {value} END",
        f"CASE WHEN NOT {_gap(cell)} THEN {error} END",
    )


def sheet_column_sql(period: RatePeriod, mode: str = AS_WRITTEN) -> dict[str, str]:
    """SQL of each converted column of one sheet, plus ``_bad``.

    ``_bad`` is the struct (column, reason) of the first cell, in sheet order,
    that fails; NULL for a row that enters the rate card.  A cell counts only
    where the rules convert it (for example the own day-case price only when
    the combined price is '-').
    """
    check_mode(mode)
    money_gap = "CAST(0 AS DECIMAL(19,4))" if mode == AS_WRITTEN else "CAST(NULL AS DECIMAL(19,4))"
    trim_gap = "CAST(0 AS SMALLINT)" if mode == AS_WRITTEN else "CAST(NULL AS SMALLINT)"

    def money(cell):
        return _guarded(cell, _money_value(cell), _money_error(cell), money_gap)

    def trim_point(cell):
        return _guarded(cell, _trim_value(cell), _trim_error(cell), trim_gap)

    combined_ph = "coalesce(trim(combined) = '-', false)"
    outp_ph = "coalesce(trim(outp) = '-', false)"
    flag_no = "coalesce(lower(trim(ssem)) = 'no', false)"
    dayc_value, dayc_error = money("dayc")
    if period.day_case_fallback_one:
        # Both modes accept the same rows: an own price that does not convert is NULL where it is used.
        dayc_error = "CAST(NULL AS STRING)"
        dayc_value = "CAST(1 AS DECIMAL(19,4))" if mode == AS_WRITTEN else dayc_value
    oelec_value, oelec_error = money("oelec")
    nelec_value, nelec_error = money("nelec")
    trim_oe_value, trim_oe_error = trim_point("trim_oe")
    trim_ne_value, trim_ne_error = trim_point("trim_ne")
    per_day_value, per_day_error = money("per_day")
    price_value, price_error = money("ssem_price")
    pct_text = "trim(replace(ssem_pct, '%', ''))"
    pct_value = f"CASE WHEN {pct_text} RLIKE '{NUMBER_PATTERN}' THEN try_cast({pct_text} AS DOUBLE) / 100 END"
    pct_error = f"CASE WHEN ssem_pct IS NOT NULL AND NOT ({pct_text} RLIKE '{NUMBER_PATTERN}') THEN '{UNPARSEABLE}' END"

    errors = [
        (
            "code",
            f"CASE WHEN code IS NULL OR trim(code) = '' THEN '{MISSING}' "
            f"WHEN char_length(trim(code)) > {MAX_CODE_LENGTH} THEN '{TOO_LONG}' END",
        ),
        ("outp", f"CASE WHEN NOT {outp_ph} THEN {_money_error('outp')} END"),
        ("combined", f"CASE WHEN NOT {combined_ph} THEN {_money_error('combined')} END"),
        ("dayc", f"CASE WHEN {combined_ph} THEN {dayc_error} END"),
        ("oelec", f"CASE WHEN {combined_ph} THEN {oelec_error} END"),
        ("trim_oe", trim_oe_error),
        ("nelec", nelec_error),
        ("trim_ne", trim_ne_error),
        ("per_day", per_day_error),
        ("ssem_pct", f"CASE WHEN NOT {flag_no} THEN {pct_error} END"),
        ("ssem_price", f"CASE WHEN NOT {flag_no} THEN {price_error} END"),
    ]
    first_bad = ", ".join(
        f"CASE WHEN ({err}) IS NOT NULL THEN named_struct('column', '{name}', 'reason', {err}) END"
        for name, err in errors
    )
    columns = {
        "sheet_year": "sheet_year",
        "raw_code": "code",
        "HRGcode": "upper(trim(code))",
        "dt_effect": f"CAST('{period.effective}' AS TIMESTAMP_NTZ)",
        "dt_expire": f"CAST('{period.expires}' AS TIMESTAMP_NTZ)",
        "trf_outp": f"CASE WHEN NOT {outp_ph} THEN {_money_value('outp')} END",
        "trf_dayc": f"CASE WHEN {combined_ph} THEN {dayc_value} ELSE {_money_value('combined')} END",
        "trf_oelec": f"CASE WHEN {combined_ph} THEN {oelec_value} ELSE {_money_value('combined')} END",
        "trf_nelec": nelec_value,
        "trim_oelec": trim_oe_value,
        "trim_nelec": trim_ne_value,
        "trim_pay": per_day_value,
        "ssem_valid": "trim(ssem)",
        "ssem_pc": f"CASE WHEN NOT {flag_no} THEN {pct_value} END",
        "trf_ssem": f"CASE WHEN NOT {flag_no} THEN {price_value} END",
        "_bad": f"coalesce({first_bad})",
    }
    return columns


def convert_sheet(sheet: DataFrame, period: RatePeriod, mode: str = AS_WRITTEN) -> DataFrame:
    """Typed rate columns of one sheet (short-named text columns) plus ``_bad``."""
    return sheet.selectExpr(*[f"{sql} AS `{name}`" for name, sql in sheet_column_sql(period, mode).items()])


def convert_sheet_both_modes(sheet: DataFrame, period: RatePeriod, prefix: str = "c_") -> DataFrame:
    """As-written columns plus the corrected values of the rate columns under ``prefix``.

    One pass over the sheet rows yields both conversions side by side, so the
    two modes price exactly the same rate rows.
    """
    written = sheet_column_sql(period, AS_WRITTEN)
    corrected = sheet_column_sql(period, CORRECTED)
    columns = [f"{sql} AS `{name}`" for name, sql in written.items()]
    columns += [f"{corrected[name]} AS `{prefix}{name}`" for name in RATE_VALUE_COLUMNS]
    return sheet.selectExpr(*columns)


def build_rate_card_both_modes(
    sheets: DataFrame, periods: tuple[RatePeriod, ...] = DEFAULT_PERIODS, prefix: str = "c_"
) -> DataFrame:
    """Rate card rows with the corrected values under ``prefix``."""
    frames = [
        convert_sheet_both_modes(sheets.where(F.col("sheet_year") == p.label), p, prefix) for p in periods
    ]
    return (
        reduce(DataFrame.unionByName, frames)
        .where(F.col("_bad").isNull())
        .select(*RATE_CARD_COLUMNS, *[prefix + c for c in RATE_VALUE_COLUMNS])
    )


def convert_sheets(
    sheets: DataFrame, periods: tuple[RatePeriod, ...] = DEFAULT_PERIODS, mode: str = AS_WRITTEN
) -> DataFrame:
    """All periods converted and appended; ``sheets`` is the tagged text table."""
    frames = [
        convert_sheet(sheets.where(F.col("sheet_year") == p.label), p, mode) for p in periods
    ]
    return reduce(DataFrame.unionByName, frames)


def build_rate_card(
    sheets: DataFrame, periods: tuple[RatePeriod, ...] = DEFAULT_PERIODS, mode: str = AS_WRITTEN
) -> DataFrame:
    """The typed rate card: one row per accepted sheet row, repeats kept."""
    return convert_sheets(sheets, periods, mode).where(F.col("_bad").isNull()).select(*RATE_CARD_COLUMNS)


def rate_sheet_rejects(
    sheets: DataFrame, periods: tuple[RatePeriod, ...] = DEFAULT_PERIODS, mode: str = AS_WRITTEN
) -> DataFrame:
    """Sheet rows that cannot enter the rate card: year, raw code, first bad column, reason."""
    return (
        convert_sheets(sheets, periods, mode)
        .where(F.col("_bad").isNotNull())
        .select(
            "sheet_year",
            F.col("raw_code").alias("code"),
            F.col("_bad.column").alias("bad_column"),
            F.col("_bad.reason").alias("reason"),
        )
    )


def period_labels(periods: tuple[RatePeriod, ...] = DEFAULT_PERIODS) -> Column:
    """Sheet year label of a rate row, from its dt_effect."""
    expr = None
    for p in periods:
        cond = F.col("dt_effect") == F.lit(p.effective).cast("timestamp_ntz")
        expr = F.when(cond, F.lit(p.label)) if expr is None else expr.when(cond, F.lit(p.label))
    return expr
