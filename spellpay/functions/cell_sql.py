"""Cell rules of the declared episode schema as Spark SQL expression text.

Typing 34 columns with one expression per cell keeps plan construction to a
handful of calls and gives Catalyst one compact expression per column.  The
rules:

* integers: an optional sign and digits within the type's range
  (tinyint 0..255, smallint -32768..32767, bigint 64-bit)
* datetimes: YYYY-MM-DD or YYYY-MM-DD HH:MM:SS naming a real calendar time
* text: at most the declared number of characters; some columns upper-cased
* a NULL or blank cell is NULL; in a required column that is 'missing'
"""

from __future__ import annotations

from spellpay.functions.cells import DATETIME_PATTERN, INTEGER_PATTERN
from spellpay.schemas import INTEGER_RANGES, MISSING, OUT_OF_RANGE, TOO_LONG, UNPARSEABLE, CellRule


def quote(name: str) -> str:
    return f"`{name}`"


def cleaned_sql(raw: str) -> str:
    """Trimmed text; a blank cell is NULL."""
    return f"nullif(trim({quote(raw)}), '')"


def value_sql(rule: CellRule, text: str) -> str:
    """The typed value of a cleaned text column, NULL when it does not convert."""
    t = quote(text)
    if rule.kind == "bigint":
        return f"try_cast({t} AS BIGINT)"
    if rule.kind == "smallint":
        return f"try_cast({t} AS SMALLINT)"
    if rule.kind == "tinyint":
        low, high = INTEGER_RANGES["tinyint"]
        return (
            f"CASE WHEN try_cast({t} AS SMALLINT) BETWEEN {low} AND {high} "
            f"THEN try_cast({t} AS SMALLINT) END"
        )
    if rule.kind == "datetime":
        return f"CASE WHEN {t} RLIKE '{DATETIME_PATTERN}' THEN try_cast({t} AS TIMESTAMP_NTZ) END"
    shown = f"upper({t})" if rule.upper else t
    return f"CASE WHEN char_length({t}) <= {rule.max_len} THEN {shown} END"


def ok_sql(rule: CellRule, value: str, text: str) -> str:
    """True when the cell passes its rule."""
    if rule.nullable:
        return f"({quote(value)} IS NOT NULL OR {quote(text)} IS NULL)"
    return f"({quote(value)} IS NOT NULL)"


def error_sql(rule: CellRule, text: str, value: str) -> str:
    """Why the cell fails ('missing', 'unparseable', 'out_of_range', 'too_long'), or NULL."""
    t, v = quote(text), quote(value)
    missing = "NULL" if rule.nullable else f"'{MISSING}'"
    if rule.kind in ("smallint", "tinyint", "bigint"):
        failure = (
            f"CASE WHEN NOT ({t} RLIKE '{INTEGER_PATTERN}') THEN '{UNPARSEABLE}' "
            f"ELSE '{OUT_OF_RANGE}' END"
        )
    elif rule.kind == "datetime":
        failure = f"'{UNPARSEABLE}'"
    else:
        failure = f"'{TOO_LONG}'"
    return f"CASE WHEN {t} IS NULL THEN {missing} WHEN {v} IS NULL THEN {failure} END"
