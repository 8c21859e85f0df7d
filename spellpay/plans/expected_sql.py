"""DuckDB SQL stating what each query returns, over the raw tables as views.

The views are named after the stored tables: ``hes_episodes``,
``tariff_apc_1718`` and ``tariff_apc_1819``.  The statements are written
directly from the pricing rules with plain SQL (window functions, joins,
grouping), independently of the Spark plans, and the tests compare each
Spark query with its statement row for row.

The shared stages are common table expressions:

* ``cleaned`` / ``checked``: cells trimmed (blank is NULL), typed by regular
  expression and range checks, one error column per cell
* ``episodes``: the valid typed rows
* ``spells``: first and last episode by window functions, one row per code
* ``sheets`` / ``rate_rows``: the tagged sheets and their conversion
* ``priced``: spells joined to rates, classified and paid
"""

from __future__ import annotations

from spellpay.schemas import EPISODE_RULES, INTEGER_RANGES, SHEET_COLUMNS, CellRule

INTEGER_RE = "[+-]?[0-9]+"
NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
DATE_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
DATETIME_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
DUCK_TYPES = {"smallint": "SMALLINT", "tinyint": "SMALLINT", "bigint": "BIGINT"}


def _value(rule: CellRule) -> str:
    c = f'"{rule.name}"'
    if rule.kind in DUCK_TYPES:
        low, high = INTEGER_RANGES[rule.kind]
        return (
            f"CASE WHEN regexp_full_match({c}, '{INTEGER_RE}') "
            f"AND try_cast({c} AS HUGEINT) BETWEEN {low} AND {high} "
            f"THEN CAST({c} AS {DUCK_TYPES[rule.kind]}) END"
        )
    if rule.kind == "datetime":
        return (
            f"CASE WHEN regexp_full_match({c}, '{DATE_RE}') THEN try_strptime({c}, '%Y-%m-%d') "
            f"WHEN regexp_full_match({c}, '{DATETIME_RE}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
        )
    shown = f"upper({c})" if rule.upper else c
    return f"CASE WHEN length({c}) <= {rule.max_len} THEN {shown} END"


def _error(rule: CellRule) -> str:
    c = f'"{rule.name}"'
    missing = "NULL" if rule.nullable else "'missing'"
    if rule.kind in DUCK_TYPES:
        failure = (
            f"CASE WHEN NOT regexp_full_match({c}, '{INTEGER_RE}') THEN 'unparseable' "
            f"ELSE 'out_of_range' END"
        )
    elif rule.kind == "datetime":
        failure = "'unparseable'"
    else:
        failure = "'too_long'"
    return f"CASE WHEN {c} IS NULL THEN {missing} WHEN ({_value(rule)}) IS NULL THEN {failure} END"


def _checked_ctes() -> str:
    cleaned = ",\n    ".join(f"""nullif(trim("{r.name}"), '') AS "{r.name}\"""" for r in EPISODE_RULES)
    values = ",\n    ".join(f'{_value(r)} AS "{r.name}"' for r in EPISODE_RULES)
    errors = ",\n    ".join(f'{_error(r)} AS "err_{r.name}"' for r in EPISODE_RULES)
    first = "\n      ".join(
        f"WHEN \"err_{r.name}\" IS NOT NULL THEN {{'column': '{r.name}', 'reason': \"err_{r.name}\"}}"
        for r in EPISODE_RULES
    )
    count = " + ".join(f'CASE WHEN "err_{r.name}" IS NULL THEN 0 ELSE 1 END' for r in EPISODE_RULES)
    return f"""cleaned AS (
  SELECT hesid AS raw_hesid, spell AS raw_spell, epiorder AS raw_epiorder,
    {cleaned}
  FROM hes_episodes
),
typed AS (
  SELECT raw_hesid, raw_spell, raw_epiorder,
    {values},
    {errors}
  FROM cleaned
),
checked AS (
  SELECT *, CASE {first}
    END AS bad, {count} AS violations
  FROM typed
),
episodes AS (
  SELECT {", ".join(f'"{r.name}"' for r in EPISODE_RULES)} FROM checked WHERE violations = 0
)"""


CHECKED_EPISODES_CTES = _checked_ctes()

SPELLS_CTE = """spells AS (
  SELECT DISTINCT spell, hesid, HRGcode,
    first_value(admiage) OVER w AS admiage,
    first_value(admidate) OVER w AS spelstart,
    last_value(epiend) OVER w AS spelend,
    CAST(date_diff('day', CAST(first_value(admidate) OVER w AS DATE),
                   CAST(last_value(epiend) OVER w AS DATE)) AS INTEGER) AS speldur,
    first_value(admimeth) OVER w AS admimeth,
    first_value(classpat) OVER w AS classpat
  FROM episodes
  WINDOW w AS (PARTITION BY hesid, spell
               ORDER BY epiorder NULLS FIRST, epiend NULLS FIRST, admidate NULLS FIRST,
                        admimeth NULLS FIRST, admiage NULLS FIRST, classpat NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)"""


def _sheet_select(year: str, table: str) -> str:
    cols = ", ".join(f'"{stored}" AS {short}' for short, stored in SHEET_COLUMNS.items())
    return f"SELECT '{year}' AS sheet_year, {cols} FROM {table}"


SHEETS_CTE = f"""sheets AS (
  {_sheet_select("1718", "tariff_apc_1718")}
  UNION ALL
  {_sheet_select("1819", "tariff_apc_1819")}
)"""


def _money(cell: str) -> str:
    m = f"trim(replace(replace({cell}, '£', ''), ',', ''))"
    return f"CASE WHEN regexp_full_match({m}, '{NUMBER_RE}') THEN try_cast({m} AS DECIMAL(19,4)) END"


def _money_err(cell: str) -> str:
    m = f"trim(replace(replace({cell}, '£', ''), ',', ''))"
    return (
        f"CASE WHEN {cell} IS NULL THEN NULL WHEN NOT regexp_full_match({m}, '{NUMBER_RE}') THEN 'unparseable' "
        f"WHEN try_cast({m} AS DECIMAL(19,4)) IS NULL THEN 'out_of_range' END"
    )


def _gap(cell: str) -> str:
    return f"coalesce(trim({cell}) IN ('-', ''), false)"


def _filled_money(cell: str, filler: str) -> str:
    return f"CASE WHEN {_gap(cell)} THEN {filler} ELSE {_money(cell)} END"


def _filled_money_err(cell: str) -> str:
    return f"CASE WHEN NOT {_gap(cell)} THEN {_money_err(cell)} END"


def _trim(cell: str) -> str:
    t = f"trim({cell})"
    return (
        f"CASE WHEN regexp_full_match({t}, '{INTEGER_RE}') AND try_cast({t} AS HUGEINT) BETWEEN 0 AND 32767 "
        f"THEN CAST({t} AS SMALLINT) END"
    )


def _filled_trim(cell: str, filler: str) -> str:
    return f"CASE WHEN {_gap(cell)} THEN {filler} ELSE {_trim(cell)} END"


def _filled_trim_err(cell: str) -> str:
    t = f"trim({cell})"
    return (
        f"CASE WHEN {cell} IS NULL OR {_gap(cell)} THEN NULL "
        f"WHEN NOT regexp_full_match({t}, '{INTEGER_RE}') THEN 'unparseable' "
        f"WHEN ({_trim(cell)}) IS NULL THEN 'out_of_range' END"
    )


def _rate_select(corrected: bool, prefix: str = "") -> tuple[list[str], str]:
    """(select entries of the mode's rate value columns, expression of the first error)."""
    zero_money = "CAST(NULL AS DECIMAL(19,4))" if corrected else "CAST(0 AS DECIMAL(19,4))"
    zero_trim = "CAST(NULL AS SMALLINT)" if corrected else "CAST(0 AS SMALLINT)"
    own_dayc = _filled_money("dayc", zero_money)
    dayc_fallback = own_dayc if corrected else f"CASE WHEN sheet_year = '1819' THEN CAST(1 AS DECIMAL(19,4)) ELSE {own_dayc} END"
    dayc_err = f"CASE WHEN sheet_year = '1819' THEN NULL ELSE {_filled_money_err('dayc')} END"
    comb_ph = "coalesce(trim(combined) = '-', false)"
    outp_ph = "coalesce(trim(outp) = '-', false)"
    flag_no = "coalesce(lower(trim(ssem)) = 'no', false)"
    pct = "trim(replace(ssem_pct, '%', ''))"
    errors = [
        ("code", "CASE WHEN code IS NULL OR trim(code) = '' THEN 'missing' WHEN length(trim(code)) > 6 THEN 'too_long' END"),
        ("outp", f"CASE WHEN NOT {outp_ph} THEN {_money_err('outp')} END"),
        ("combined", f"CASE WHEN NOT {comb_ph} THEN {_money_err('combined')} END"),
        ("dayc", f"CASE WHEN {comb_ph} THEN {dayc_err} END"),
        ("oelec", f"CASE WHEN {comb_ph} THEN {_filled_money_err('oelec')} END"),
        ("trim_oe", _filled_trim_err("trim_oe")),
        ("nelec", _filled_money_err("nelec")),
        ("trim_ne", _filled_trim_err("trim_ne")),
        ("per_day", _filled_money_err("per_day")),
        ("ssem_pct", f"CASE WHEN NOT {flag_no} AND ssem_pct IS NOT NULL AND NOT regexp_full_match({pct}, '{NUMBER_RE}') THEN 'unparseable' END"),
        ("ssem_price", f"CASE WHEN NOT {flag_no} THEN {_filled_money_err('ssem_price')} END"),
    ]
    first = "CASE " + "\n      ".join(
        f"WHEN ({e}) IS NOT NULL THEN {{'column': '{n}', 'reason': ({e})}}" for n, e in errors
    ) + " END"
    entries = [
        f"CASE WHEN NOT {outp_ph} THEN {_money('outp')} END AS {prefix}trf_outp",
        f"CASE WHEN {comb_ph} THEN {dayc_fallback} ELSE {_money('combined')} END AS {prefix}trf_dayc",
        f"CASE WHEN {comb_ph} THEN {_filled_money('oelec', zero_money)} ELSE {_money('combined')} END AS {prefix}trf_oelec",
        f"{_filled_money('nelec', zero_money)} AS {prefix}trf_nelec",
        f"{_filled_trim('trim_oe', zero_trim)} AS {prefix}trim_oelec",
        f"{_filled_trim('trim_ne', zero_trim)} AS {prefix}trim_nelec",
        f"{_filled_money('per_day', zero_money)} AS {prefix}trim_pay",
        f"trim(ssem) AS {prefix}ssem_valid",
        f"CASE WHEN NOT {flag_no} THEN CASE WHEN regexp_full_match({pct}, '{NUMBER_RE}') THEN CAST({pct} AS DOUBLE) / 100 END END AS {prefix}ssem_pc",
        f"CASE WHEN NOT {flag_no} THEN {_filled_money('ssem_price', zero_money)} END AS {prefix}trf_ssem",
    ]
    return entries, first


RATE_VALUES = ("trf_outp", "trf_dayc", "trf_oelec", "trf_nelec", "trim_oelec", "trim_nelec", "trim_pay",
               "ssem_valid", "ssem_pc", "trf_ssem")


def rate_rows_cte(corrected: bool = False, both_modes: bool = False) -> str:
    """Converted sheet rows with their first error (``rate_rows``) and the accepted rows
    (``rate_card``).  With ``both_modes`` the corrected values follow as ``c_`` columns."""
    entries, first = _rate_select(corrected)
    bad = first
    extra = ""
    if both_modes:
        c_entries, _ = _rate_select(True, prefix="c_")
        entries = entries + c_entries
        extra = ", " + ", ".join(f"c_{v}" for v in RATE_VALUES)
    body = ",\n    ".join(entries)
    return f"""rate_rows AS (
  SELECT sheet_year, code AS raw_code, upper(trim(code)) AS HRGcode,
    CASE sheet_year WHEN '1718' THEN TIMESTAMP '2017-04-01' ELSE TIMESTAMP '2018-04-01' END AS dt_effect,
    CASE sheet_year WHEN '1718' THEN TIMESTAMP '2018-04-01' ELSE TIMESTAMP '2019-04-01' END AS dt_expire,
    {body},
    {bad} AS bad
  FROM sheets
),
rate_card AS (
  SELECT HRGcode, dt_effect, dt_expire, {", ".join(RATE_VALUES)}{extra}
  FROM rate_rows WHERE bad IS NULL
)"""


def _payment_sql(corrected: bool, prefix: str = "") -> tuple[str, str, str, str]:
    """(base_price, excess_days, long_stay_payment, final_payment) SQL over classed rows."""
    ssem_base = f"{prefix}trf_ssem" if corrected else f"{prefix}trf_oelec"
    flat = "spell_class IN ('daycase', 'outpatient')" + (" OR spell_class = 'ssem'" if corrected else "")
    base = (
        f"CASE spell_class WHEN 'daycase' THEN {prefix}trf_dayc WHEN 'outpatient' THEN {prefix}trf_outp "
        f"WHEN 'non-elective' THEN {prefix}trf_nelec WHEN 'ssem' THEN {ssem_base} ELSE {prefix}trf_oelec END"
    )
    excess = (
        f"CASE WHEN {flat} THEN 0 WHEN spell_class = 'non-elective' THEN "
        f"CASE WHEN speldur - {prefix}trim_nelec < 0 THEN 0 ELSE speldur - {prefix}trim_nelec END "
        f"ELSE CASE WHEN speldur - {prefix}trim_oelec < 0 THEN 0 ELSE speldur - {prefix}trim_oelec END END"
    )
    long_stay = f"CASE WHEN {flat} THEN CAST(0 AS DECIMAL(19,4)) ELSE CAST(({excess}) * {prefix}trim_pay AS DECIMAL(19,4)) END"
    final = f"CASE WHEN {flat} THEN {base} ELSE CAST(({base}) + ({excess}) * {prefix}trim_pay AS DECIMAL(19,4)) END"
    return base, excess, long_stay, final


REASON_SQL = """CASE WHEN NOT (admiage BETWEEN 0 AND 255) THEN 'age_out_of_range'
         WHEN NOT (speldur BETWEEN -32768 AND 32767) THEN 'stay_out_of_range'
         WHEN {final} IS NULL THEN 'null_payment' END"""

CLASS_SQL = """CASE
      WHEN coalesce(upper(trim(admimeth)) IN ('21','22','23','24','25','28','2A','2B','2C','2D'), false)
           AND coalesce(admiage < 19, false) AND coalesce(speldur < 2, false)
           AND coalesce(lower(trim(ssem_valid)) = 'yes', false) THEN 'ssem'
      WHEN coalesce(upper(trim(admimeth)) IN ('21','22','23','24','25','28','2A','2B','2C','2D'), false) THEN 'non-elective'
      WHEN coalesce(upper(trim(admimeth)) IN ('11','12','13'), false) AND coalesce(speldur = 0, false)
           AND coalesce(classpat = 2, false) THEN 'daycase'
      WHEN coalesce(upper(trim(admimeth)) IN ('11','12','13'), false) AND coalesce(speldur = 0, false) THEN 'outpatient'
      WHEN coalesce(upper(trim(admimeth)) IN ('11','12','13'), false) THEN 'ord-elective'
      ELSE 'other'
    END"""


def priced_cte(corrected: bool = False, by_period: bool = True, both_modes: bool = False) -> str:
    """Spells joined to rates (``matched``), classified and paid (``priced``)."""
    period = " AND r.dt_effect <= s.spelend AND s.spelend < r.dt_expire" if by_period else ""
    extra = ", " + ", ".join(f"r.c_{v}" for v in RATE_VALUES) if both_modes else ""
    base, excess, long_stay, final = _payment_sql(corrected)
    both = ""
    if both_modes:
        c_final = _payment_sql(True, prefix="c_")[3]
        both = f",\n    {c_final} AS c_final_payment"
    return f"""matched AS (
  SELECT s.*, r.dt_effect, r.dt_expire, r.trf_outp, r.trf_dayc, r.trf_oelec, r.trf_nelec,
         r.trim_oelec, r.trim_nelec, r.trim_pay, r.ssem_valid, r.ssem_pc, r.trf_ssem{extra}
  FROM spells s JOIN rate_card r ON s.HRGcode = r.HRGcode{period}
),
classed AS (
  SELECT *, {CLASS_SQL} AS spell_class
  FROM matched
),
paid AS (
  SELECT *,
    {base} AS base_price,
    {excess} AS excess_days,
    {long_stay} AS long_stay_payment,
    {final} AS final_payment{both}
  FROM classed
),
priced AS (
  SELECT *, {REASON_SQL.format(final="final_payment")} AS reason{", " + REASON_SQL.format(final="c_final_payment") + " AS c_reason" if both_modes else ""}
  FROM paid
)"""


def with_stages(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def pricing_stages(corrected: bool = False, *more: str, by_period: bool = True, both_modes: bool = False) -> str:
    """All stages up to ``priced`` (and ``recorded``), then any further stages."""
    return with_stages(
        CHECKED_EPISODES_CTES,
        SPELLS_CTE,
        SHEETS_CTE,
        rate_rows_cte(corrected, both_modes),
        priced_cte(corrected, by_period, both_modes),
        "recorded AS (SELECT * FROM priced WHERE reason IS NULL)",
        *more,
    )


EPISODE_COLUMN_LIST = ", ".join(f'"{r.name}"' for r in EPISODE_RULES)

SCAN_EPISODES_SQL = f"SELECT {EPISODE_COLUMN_LIST} FROM hes_episodes"

SCAN_RATE_SHEETS_SQL = with_stages(SHEETS_CTE) + "SELECT * FROM sheets"

CONFORM_EPISODES_SQL = with_stages(CHECKED_EPISODES_CTES) + "SELECT * FROM episodes"

QUARANTINE_INVALID_EPISODES_SQL = with_stages(CHECKED_EPISODES_CTES) + """SELECT raw_hesid, raw_spell, raw_epiorder,
  bad['column'] AS bad_column, bad['reason'] AS reason, CAST(violations AS INTEGER) AS violations
FROM checked WHERE violations > 0"""

BUILD_RATE_CARD_SQL = with_stages(SHEETS_CTE, rate_rows_cte()) + "SELECT * FROM rate_card"

RATE_SHEET_REJECTS_SQL = with_stages(SHEETS_CTE, rate_rows_cte()) + """SELECT sheet_year, raw_code AS code,
  bad['column'] AS bad_column, bad['reason'] AS reason
FROM rate_rows WHERE bad IS NOT NULL"""

BUILD_SPELLS_SQL = with_stages(CHECKED_EPISODES_CTES, SPELLS_CTE) + """SELECT spell, hesid, HRGcode, admiage,
  spelstart, spelend, speldur, admimeth, classpat FROM spells"""

PRICE_SPELLS_SQL = pricing_stages() + """SELECT spell, hesid, HRGcode, dt_effect, speldur, admiage,
  spell_class, final_payment FROM priced"""

CLASSIFY_SPELLS_SQL = pricing_stages() + "SELECT spell, hesid, HRGcode, dt_effect, spell_class FROM priced"

QUARANTINED_PAYMENTS_SQL = pricing_stages() + """SELECT spell, hesid, HRGcode, dt_effect, spell_class, reason
FROM priced WHERE reason IS NOT NULL"""

PAYMENT_DETAILS_SQL = pricing_stages() + """SELECT spell, hesid, HRGcode, dt_effect, spell_class, speldur,
  base_price, excess_days, long_stay_payment, final_payment FROM priced WHERE reason IS NULL"""

CALCULATE_PAYMENTS_SQL = pricing_stages() + "SELECT spell, hesid, final_payment FROM priced WHERE reason IS NULL"

CALCULATE_PAYMENTS_CORRECTED_SQL = (
    pricing_stages(corrected=True) + "SELECT spell, hesid, final_payment FROM priced WHERE reason IS NULL"
)

WRITE_CLUSTERED_SPELLS_SQL = BUILD_SPELLS_SQL

# Reports over the recorded payments and the matched rows.

PAYMENTS_BY_HRG_SQL = pricing_stages() + """SELECT HRGcode, dt_effect, count(*) AS payment_rows,
  count(DISTINCT (hesid, spell)) AS spells, CAST(sum(final_payment) AS DECIMAL(38,4)) AS total_payment,
  CAST(sum(final_payment) AS DOUBLE) / count(*) AS mean_payment
FROM recorded GROUP BY HRGcode, dt_effect"""

TOP_HRG_BY_PAYMENT_SQL = pricing_stages() + """SELECT dt_effect, CAST(rank AS INTEGER) AS rank, HRGcode, total_payment FROM (
  SELECT dt_effect, HRGcode, total_payment,
    row_number() OVER (PARTITION BY dt_effect ORDER BY total_payment DESC, HRGcode ASC) AS rank
  FROM (SELECT dt_effect, HRGcode, CAST(sum(final_payment) AS DECIMAL(38,4)) AS total_payment
        FROM recorded GROUP BY dt_effect, HRGcode))
WHERE rank <= 20"""

PAYMENTS_BY_DISCHARGE_MONTH_SQL = pricing_stages() + """SELECT CAST(date_trunc('month', spelend) AS DATE) AS discharge_month,
  spell_class, count(*) AS payment_rows, CAST(sum(final_payment) AS DECIMAL(38,4)) AS total_payment
FROM recorded GROUP BY 1, 2"""

ADMISSION_METHOD_PAYMENTS_SQL = pricing_stages() + """SELECT admimeth, spell_class, count(*) AS payment_rows,
  CAST(sum(final_payment) AS DECIMAL(38,4)) AS total_payment
FROM recorded GROUP BY 1, 2"""

PATIENT_PAYMENT_TOTALS_SQL = pricing_stages() + """SELECT hesid, count(DISTINCT spell) AS spells, count(*) AS payment_rows,
  CAST(sum(final_payment) AS DECIMAL(38,4)) AS total_payment
FROM recorded GROUP BY hesid"""

STAY_PAYMENT_TOTALS_SQL = pricing_stages() + """SELECT hesid, spell, count(*) AS payment_rows,
  count(DISTINCT HRGcode) AS codes, CAST(sum(final_payment) AS DECIMAL(38,4)) AS total_payment
FROM recorded GROUP BY hesid, spell"""

PAYMENT_BREAKDOWN_SQL = pricing_stages() + """SELECT spell_class, count(*) AS rows,
  CAST(sum(base_price) AS DECIMAL(38,4)) AS base_total, CAST(sum(excess_days) AS BIGINT) AS excess_days_total,
  CAST(sum(long_stay_payment) AS DECIMAL(38,4)) AS long_stay_total,
  CAST(sum(final_payment) AS DECIMAL(38,4)) AS payment_total
FROM recorded GROUP BY spell_class"""

LONG_STAY_EXCESS_BY_HRG_SQL = pricing_stages() + """SELECT HRGcode, dt_effect,
  count(*) FILTER (WHERE excess_days > 0) AS long_stay_rows,
  CAST(sum(excess_days) AS BIGINT) AS excess_days_total,
  CAST(sum(long_stay_payment) AS DECIMAL(38,4)) AS long_stay_total,
  CAST(sum(final_payment) AS DECIMAL(38,4)) AS payment_total,
  CASE WHEN sum(final_payment) <> 0
       THEN CAST(CAST(sum(long_stay_payment) AS DECIMAL(38,4)) AS DOUBLE)
            / CAST(CAST(sum(final_payment) AS DECIMAL(38,4)) AS DOUBLE) END AS long_stay_share
FROM recorded GROUP BY HRGcode, dt_effect
HAVING count(*) FILTER (WHERE excess_days > 0) > 0"""

SPELL_CLASS_MIX_SQL = pricing_stages() + """SELECT dt_effect, spell_class, matched_rows, recorded_rows,
  matched_rows / sum(matched_rows) OVER (PARTITION BY dt_effect) AS share
FROM (SELECT dt_effect, spell_class, count(*) AS matched_rows,
             count(*) FILTER (WHERE reason IS NULL) AS recorded_rows
      FROM priced GROUP BY dt_effect, spell_class)"""

LENGTH_OF_STAY_DISTRIBUTION_SQL = pricing_stages() + """SELECT spell_class, speldur, stays,
  sum(stays) OVER (PARTITION BY spell_class ORDER BY speldur) / sum(stays) OVER (PARTITION BY spell_class)
    AS cumulative_share
FROM (SELECT spell_class, speldur, count(*) AS stays
      FROM (SELECT DISTINCT hesid, spell, spell_class, speldur FROM priced) GROUP BY spell_class, speldur)"""

_STATUS_CTE = """spell_status AS (
  SELECT s.*,
    CASE WHEN NOT EXISTS (SELECT 1 FROM rate_card r WHERE r.HRGcode = s.HRGcode) THEN 'unknown_code'
         WHEN NOT EXISTS (SELECT 1 FROM priced p
                          WHERE p.hesid = s.hesid AND p.spell = s.spell AND p.HRGcode = s.HRGcode) THEN 'outside_periods'
         WHEN NOT EXISTS (SELECT 1 FROM priced p WHERE p.hesid = s.hesid AND p.spell = s.spell
                          AND p.HRGcode = s.HRGcode AND p.reason IS NULL) THEN 'quarantined'
         ELSE 'priced' END AS status
  FROM spells s
)"""

PRICING_COVERAGE_SQL = pricing_stages(False, _STATUS_CTE) + """SELECT st.status,
  (SELECT count(*) FROM spell_status x WHERE x.status = st.status) AS spell_rows,
  CASE st.status WHEN 'priced' THEN (SELECT count(*) FROM priced WHERE reason IS NULL)
                 WHEN 'quarantined' THEN (SELECT count(*) FROM priced WHERE reason IS NOT NULL)
                 ELSE 0 END AS payment_rows
FROM (VALUES ('priced'), ('quarantined'), ('outside_periods'), ('unknown_code')) AS st(status)"""

UNPRICED_SPELLS_SQL = pricing_stages(False, _STATUS_CTE) + """SELECT spell, hesid, HRGcode, spelend, status
FROM spell_status WHERE status <> 'priced'"""

PAYMENT_MODE_DIFFERENCES_SQL = pricing_stages(False, both_modes=True) + """SELECT spell, hesid, HRGcode, dt_effect, spell_class,
  final_payment AS as_written_payment, c_final_payment AS corrected_payment,
  CAST(c_final_payment - final_payment AS DECIMAL(20,4)) AS difference
FROM priced
WHERE admiage BETWEEN 0 AND 255 AND speldur BETWEEN -32768 AND 32767
  AND ((final_payment IS NULL) <> (c_final_payment IS NULL) OR final_payment <> c_final_payment)"""

PAYMENT_TOTALS_BY_MODE_SQL = pricing_stages(False, both_modes=True) + """SELECT m.mode,
  (SELECT count(*) FROM spells) AS spell_rows,
  (SELECT count(*) FROM priced) AS matched_rows,
  CASE m.mode WHEN 'as_written' THEN (SELECT count(*) FROM priced WHERE reason IS NULL)
              ELSE (SELECT count(*) FROM priced WHERE c_reason IS NULL) END AS priced_rows,
  CASE m.mode WHEN 'as_written' THEN (SELECT count(*) FROM priced WHERE reason IS NOT NULL)
              ELSE (SELECT count(*) FROM priced WHERE c_reason IS NOT NULL) END AS quarantined_rows,
  CASE m.mode WHEN 'as_written'
    THEN (SELECT coalesce(CAST(sum(final_payment) AS DECIMAL(38,4)), 0) FROM priced WHERE reason IS NULL)
    ELSE (SELECT coalesce(CAST(sum(c_final_payment) AS DECIMAL(38,4)), 0) FROM priced WHERE c_reason IS NULL)
  END AS total_payment
FROM (VALUES ('as_written'), ('corrected')) AS m(mode)"""

REPRICE_BY_BOTH_YEARS_SQL = pricing_stages(False, by_period=False) + """SELECT spell, hesid, HRGcode,
  CASE WHEN dt_effect = TIMESTAMP '2017-04-01' THEN '1718' WHEN dt_effect = TIMESTAMP '2018-04-01' THEN '1819' END
    AS sheet_year, spell_class, final_payment
FROM priced WHERE admiage BETWEEN 0 AND 255"""

RATE_CARD_YEAR_CHANGES_SQL = with_stages(SHEETS_CTE, rate_rows_cte(), """per_year AS (
  SELECT HRGcode, dt_effect, count(*) AS rows,
    CASE WHEN count(DISTINCT coalesce(CAST(trf_nelec AS VARCHAR), '<null>')) = 1 THEN min(trf_nelec) END AS nelec,
    CASE WHEN count(DISTINCT coalesce(CAST(trf_oelec AS VARCHAR), '<null>')) = 1 THEN min(trf_oelec) END AS oelec
  FROM rate_card GROUP BY HRGcode, dt_effect
)""") + """SELECT HRGcode,
  coalesce(max(rows) FILTER (WHERE dt_effect = TIMESTAMP '2017-04-01'), 0) AS rows_1718,
  coalesce(max(rows) FILTER (WHERE dt_effect = TIMESTAMP '2018-04-01'), 0) AS rows_1819,
  max(nelec) FILTER (WHERE dt_effect = TIMESTAMP '2017-04-01') AS trf_nelec_1718,
  max(nelec) FILTER (WHERE dt_effect = TIMESTAMP '2018-04-01') AS trf_nelec_1819,
  max(oelec) FILTER (WHERE dt_effect = TIMESTAMP '2017-04-01') AS trf_oelec_1718,
  max(oelec) FILTER (WHERE dt_effect = TIMESTAMP '2018-04-01') AS trf_oelec_1819,
  CAST(max(nelec) FILTER (WHERE dt_effect = TIMESTAMP '2018-04-01')
       - max(nelec) FILTER (WHERE dt_effect = TIMESTAMP '2017-04-01') AS DECIMAL(20,4)) AS nelec_change
FROM per_year GROUP BY HRGcode"""

# Data-quality reports.

_ERROR_UNION = "\nUNION ALL ".join(
    f"SELECT '{r.name}' AS column_name, \"err_{r.name}\" AS reason FROM checked WHERE \"err_{r.name}\" IS NOT NULL"
    for r in EPISODE_RULES
)

EPISODE_QUALITY_REPORT_SQL = with_stages(CHECKED_EPISODES_CTES) + f"""SELECT column_name, reason, count(*) AS failing_cells,
  count(*) / (SELECT count(*) FROM hes_episodes) AS failing_rows_share
FROM ({_ERROR_UNION}) GROUP BY column_name, reason"""

REPEATED_EPISODE_ROWS_SQL = f"""SELECT hesid, spell, epiorder, HRGcode, count(*) AS copies
FROM hes_episodes GROUP BY ALL HAVING count(*) > 1""".replace(
    "GROUP BY ALL", "GROUP BY " + EPISODE_COLUMN_LIST
)

_DISTINCT_EPISODES = f"distinct_episodes AS (SELECT DISTINCT {EPISODE_COLUMN_LIST} FROM episodes)"

MULTI_CODE_SPELLS_SQL = with_stages(CHECKED_EPISODES_CTES) + """SELECT hesid, spell,
  CAST(count(DISTINCT HRGcode) AS INTEGER) AS codes, list_sort(list(DISTINCT HRGcode)) AS code_list
FROM episodes GROUP BY hesid, spell HAVING count(DISTINCT HRGcode) > 1"""

EPISODE_ORDER_TIES_SQL = with_stages(CHECKED_EPISODES_CTES, _DISTINCT_EPISODES) + """SELECT hesid, spell, epiorder,
  count(*) AS episodes FROM distinct_episodes GROUP BY hesid, spell, epiorder HAVING count(*) > 1"""

NEGATIVE_STAYS_SQL = with_stages(CHECKED_EPISODES_CTES, SPELLS_CTE) + """SELECT spell, hesid, HRGcode, spelstart,
  spelend, speldur FROM spells WHERE speldur < 0"""

INCONSISTENT_SPELL_ATTRIBUTES_SQL = with_stages(CHECKED_EPISODES_CTES) + """SELECT * FROM (
  SELECT hesid, spell, 'admimeth' AS attribute,
    CAST(count(DISTINCT admimeth) + max(CASE WHEN admimeth IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS distinct_values
  FROM episodes GROUP BY hesid, spell
  UNION ALL
  SELECT hesid, spell, 'classpat', CAST(count(DISTINCT classpat) + max(CASE WHEN classpat IS NULL THEN 1 ELSE 0 END) AS INTEGER)
  FROM episodes GROUP BY hesid, spell
  UNION ALL
  SELECT hesid, spell, 'admidate', CAST(count(DISTINCT admidate) + max(CASE WHEN admidate IS NULL THEN 1 ELSE 0 END) AS INTEGER)
  FROM episodes GROUP BY hesid, spell
  UNION ALL
  SELECT hesid, spell, 'admiage', CAST(count(DISTINCT admiage) + max(CASE WHEN admiage IS NULL THEN 1 ELSE 0 END) AS INTEGER)
  FROM episodes GROUP BY hesid, spell
) WHERE distinct_values >= 2"""

EPISODE_COUNT_MISMATCH_SQL = with_stages(CHECKED_EPISODES_CTES, _DISTINCT_EPISODES) + """SELECT d.hesid, d.spell,
  d.declared, a.actual
FROM (SELECT DISTINCT hesid, spell, numepisodesinspell AS declared FROM distinct_episodes) d
JOIN (SELECT hesid, spell, count(*) AS actual FROM distinct_episodes GROUP BY hesid, spell) a
  ON d.hesid = a.hesid AND d.spell = a.spell
WHERE d.declared <> a.actual"""

DUPLICATE_RATE_ROWS_SQL = with_stages(SHEETS_CTE, rate_rows_cte()) + """SELECT HRGcode, dt_effect, count(*) AS rows,
  count(DISTINCT (HRGcode, dt_effect, dt_expire, trf_outp, trf_dayc, trf_oelec, trf_nelec, trim_oelec, trim_nelec,
                  trim_pay, ssem_valid, ssem_pc, trf_ssem)) = 1 AS identical
FROM rate_card GROUP BY HRGcode, dt_effect HAVING count(*) > 1"""


def _sheet_quality_select(column: str) -> str:
    if column in ("outp", "combined", "dayc", "oelec", "nelec", "per_day", "ssem_price"):
        converts = f"regexp_full_match(trim(replace(replace(cell, '£', ''), ',', '')), '{NUMBER_RE}')"
    elif column in ("trim_oe", "trim_ne"):
        converts = (
            f"(regexp_full_match(trim(cell), '{INTEGER_RE}') AND try_cast(trim(cell) AS HUGEINT) BETWEEN 0 AND 32767)"
        )
    elif column == "ssem_pct":
        converts = f"regexp_full_match(trim(replace(cell, '%', '')), '{NUMBER_RE}')"
    else:
        converts = "lower(trim(cell)) IN ('yes', 'no')"
    return f"""SELECT sheet_year, '{column}' AS column_name, count(*) AS cells,
    count(*) FILTER (WHERE cell IS NULL OR trim(cell) = '') AS nulls,
    count(*) FILTER (WHERE trim(cell) = '-') AS placeholders,
    count(*) FILTER (WHERE cell IS NOT NULL AND trim(cell) NOT IN ('', '-') AND NOT {converts}) AS unparseable
  FROM (SELECT sheet_year, {column} AS cell FROM sheets) GROUP BY sheet_year"""


RATE_SHEET_QUALITY_SQL = with_stages(SHEETS_CTE) + "\nUNION ALL\n".join(
    _sheet_quality_select(c) for c in SHEET_COLUMNS if c != "code"
)

UNKNOWN_HRG_CODES_SQL = with_stages(CHECKED_EPISODES_CTES, SHEETS_CTE, rate_rows_cte()) + """SELECT HRGcode,
  count(*) AS episode_rows, count(DISTINCT (hesid, spell)) AS spells
FROM episodes e WHERE NOT EXISTS (SELECT 1 FROM rate_card r WHERE r.HRGcode = e.HRGcode)
GROUP BY HRGcode"""

OVERLAPPING_SPELLS_SQL = with_stages(CHECKED_EPISODES_CTES, SPELLS_CTE, """stays AS (
  SELECT DISTINCT hesid, spell, spelstart, spelend FROM spells
)""") + """SELECT a.hesid, a.spell AS spell_a, b.spell AS spell_b,
  CAST(date_diff('day', CAST(greatest(a.spelstart, b.spelstart) AS DATE),
                        CAST(least(a.spelend, b.spelend) AS DATE)) AS INTEGER) AS overlap_days
FROM stays a JOIN stays b ON a.hesid = b.hesid AND a.spell < b.spell
WHERE a.spelstart < b.spelend AND b.spelstart < a.spelend"""

EPISODE_CONTINUITY_GAPS_SQL = with_stages(CHECKED_EPISODES_CTES, _DISTINCT_EPISODES) + """SELECT hesid, spell,
  epiorder_before, epiorder_after, gap_days FROM (
  SELECT hesid, spell,
    lag(epiorder) OVER w AS epiorder_before, epiorder AS epiorder_after,
    CAST(date_diff('day', CAST(lag(epiend) OVER w AS DATE), CAST(epistart AS DATE)) AS INTEGER) AS gap_days
  FROM distinct_episodes
  WINDOW w AS (PARTITION BY hesid, spell ORDER BY epiorder NULLS FIRST, epiend NULLS FIRST, admidate NULLS FIRST,
               admimeth NULLS FIRST, admiage NULLS FIRST, classpat NULLS FIRST, epistart NULLS FIRST)
) WHERE epiorder_before IS NOT NULL AND gap_days <> 0"""

UNFINISHED_EPISODE_SPELLS_SQL = pricing_stages(False, _DISTINCT_EPISODES) + """SELECT u.hesid, u.spell,
  u.unfinished_episodes,
  EXISTS (SELECT 1 FROM recorded r WHERE r.hesid = u.hesid AND r.spell = u.spell) AS priced
FROM (SELECT hesid, spell, count(*) AS unfinished_episodes FROM distinct_episodes
      WHERE epistat <> 3 GROUP BY hesid, spell) u"""

ADMISSION_START_MISMATCH_SQL = with_stages(CHECKED_EPISODES_CTES) + """SELECT hesid, spell, admidate, epistart,
  CAST(date_diff('day', CAST(admidate AS DATE), CAST(epistart AS DATE)) AS INTEGER) AS days
FROM (
  SELECT *, row_number() OVER (PARTITION BY hesid, spell
    ORDER BY epiorder NULLS FIRST, epiend NULLS FIRST, admidate NULLS FIRST, admimeth NULLS FIRST,
             admiage NULLS FIRST, classpat NULLS FIRST, epistart NULLS FIRST) AS position
  FROM episodes
) WHERE position = 1 AND CAST(admidate AS DATE) <> CAST(epistart AS DATE)"""

PREPROCESS_INPUTS_SQL = pricing_stages() + """SELECT 'episodes' AS table_name, count(*) AS row_count FROM episodes
UNION ALL SELECT 'rate_card', count(*) FROM rate_card"""

EMERGENCY_READMISSIONS_SQL = pricing_stages(False, """stays AS (
  SELECT DISTINCT hesid, spell, spelstart, spelend, admimeth FROM spells
)""", """pairs AS (
  SELECT r.hesid, r.spell, p.spell AS prior_spell, p.spelend AS prior_end,
         CAST(date_diff('day', CAST(p.spelend AS DATE), CAST(r.spelstart AS DATE)) AS INTEGER) AS days
  FROM stays r JOIN stays p ON r.hesid = p.hesid AND r.spell <> p.spell
  WHERE upper(trim(r.admimeth)) IN ('21','22','23','24','25','28','2A','2B','2C','2D')
    AND p.spelend <= r.spelstart
    AND date_diff('day', CAST(p.spelend AS DATE), CAST(r.spelstart AS DATE)) BETWEEN 0 AND 30
)""") + """SELECT hesid, spell, prior_spell, days AS days_since_discharge,
  (SELECT CAST(sum(final_payment) AS DECIMAL(38,4)) FROM recorded x WHERE x.hesid = q.hesid AND x.spell = q.spell)
    AS readmission_payment
FROM (SELECT *, row_number() OVER (PARTITION BY hesid, spell ORDER BY prior_end DESC, prior_spell DESC) AS position
      FROM pairs) q
WHERE position = 1"""

_STAY_PROVIDERS_CTE = """stay_providers AS (
  SELECT hesid, spell, min(code) AS code FROM (
    SELECT *, min(epiorder) OVER (PARTITION BY hesid, spell) AS first FROM (
      SELECT try_cast(trim(hesid) AS BIGINT) AS hesid, try_cast(trim(spell) AS BIGINT) AS spell,
        try_cast(trim(epiorder) AS BIGINT) AS epiorder, nullif(upper(trim(procode)), '') AS code
      FROM episode_providers)
    WHERE hesid IS NOT NULL AND spell IS NOT NULL AND epiorder IS NOT NULL)
  WHERE epiorder = first GROUP BY hesid, spell)"""

PAYMENTS_BY_PROVIDER_SQL = pricing_stages(False, _STAY_PROVIDERS_CTE) + """SELECT coalesce(code, 'unknown') AS provider_code,
  dt_effect, count(*) AS payment_rows, count(DISTINCT (r.hesid, r.spell)) AS spells,
  CAST(sum(final_payment) AS DECIMAL(38,4)) AS total_payment
FROM recorded r LEFT JOIN stay_providers p ON r.hesid = p.hesid AND r.spell = p.spell GROUP BY ALL"""

STAYS_BEYOND_TRIM_POINT_BY_HRG_SQL = pricing_stages(both_modes=True) + """SELECT HRGcode, dt_effect, trim_point,
  count(*) AS stays, count(*) FILTER (excess > 0) AS stays_beyond,
  count(*) FILTER (excess > 0) / count(*) AS share_beyond,
  CAST(median(excess) FILTER (excess > 0) AS DOUBLE) AS median_excess_days
FROM (
  SELECT HRGcode, dt_effect, hesid, spell,
    CASE spell_class WHEN 'non-elective' THEN 'trim_nelec' ELSE 'trim_oelec' END AS trim_point,
    max(speldur - CASE spell_class WHEN 'non-elective' THEN c_trim_nelec ELSE c_trim_oelec END) AS excess
  FROM priced WHERE spell_class NOT IN ('daycase', 'outpatient') GROUP BY ALL)
WHERE excess IS NOT NULL GROUP BY ALL"""


CONTINUOUS_STAYS_SQL = pricing_stages(False, _STAY_PROVIDERS_CTE, """stays AS (
  SELECT DISTINCT hesid, spell, CAST(spelstart AS DATE) AS a, greatest(CAST(spelstart AS DATE), CAST(spelend AS DATE)) AS b
  FROM spells
)""", """heads AS (
  SELECT hesid, a AS start_date, (SELECT min(n.a) FROM stays n WHERE n.hesid = s.hesid AND n.a > s.a AND NOT EXISTS (
    SELECT 1 FROM stays m WHERE m.hesid = n.hesid AND m.a < n.a AND m.b >= n.a)) AS next_start
  FROM stays s WHERE NOT EXISTS (SELECT 1 FROM stays m WHERE m.hesid = s.hesid AND m.a < s.a AND m.b >= s.a)
  GROUP BY ALL
)""") + """SELECT h.hesid, h.start_date, max(s.b) AS end_date, CAST(max(s.b) - h.start_date AS INTEGER) AS days,
  count(*) AS spells, count(DISTINCT p.code) AS providers, CAST(sum(t.total) AS DECIMAL(38,4)) AS total_payment
FROM heads h JOIN stays s ON s.hesid = h.hesid AND s.a >= h.start_date AND (h.next_start IS NULL OR s.a < h.next_start)
LEFT JOIN stay_providers p ON p.hesid = s.hesid AND p.spell = s.spell
LEFT JOIN (SELECT hesid, spell, sum(final_payment) AS total FROM recorded GROUP BY ALL) t ON t.hesid = s.hesid AND t.spell = s.spell
GROUP BY h.hesid, h.start_date"""

BEDS_OCCUPIED_BY_NIGHT_SQL = with_stages(CHECKED_EPISODES_CTES, SPELLS_CTE, """nights AS (
  SELECT hesid, spell, CAST(unnest(range(a, b, INTERVAL 1 DAY)) AS DATE) AS night FROM (
    SELECT DISTINCT hesid, spell, CAST(spelstart AS DATE) AS a, CAST(spelend AS DATE) AS b FROM spells)
)""", """under_way AS (
  SELECT n.hesid, n.spell, night, coalesce(max(epiorder) FILTER (CAST(epistart AS DATE) <= night), min(epiorder)) AS epiorder
  FROM nights n JOIN episodes e ON e.hesid = n.hesid AND e.spell = n.spell GROUP BY ALL
)""", """codes AS (
  SELECT try_cast(trim(hesid) AS BIGINT) AS hesid, try_cast(trim(spell) AS BIGINT) AS spell,
    try_cast(trim(epiorder) AS BIGINT) AS epiorder, min(nullif(upper(trim(procode)), '')) AS code
  FROM episode_providers GROUP BY ALL
)""") + """SELECT coalesce(code, 'unknown') AS provider_code, night, count(DISTINCT u.hesid) AS beds
FROM under_way u LEFT JOIN codes c ON c.hesid = u.hesid AND c.spell = u.spell AND c.epiorder = u.epiorder GROUP BY ALL"""

LIKELY_HRG_CODES_SQL = with_stages(CHECKED_EPISODES_CTES, SHEETS_CTE, rate_rows_cte(), """used AS (
  SELECT HRGcode, count(DISTINCT (hesid, spell)) AS spells FROM episodes GROUP BY HRGcode
)""", """pairs AS (
  SELECT u.HRGcode, r.HRGcode AS near_code, levenshtein(u.HRGcode, r.HRGcode) AS slips, coalesce(k.spells, 0) AS near_spells
  FROM used u CROSS JOIN (SELECT DISTINCT HRGcode FROM rate_card) r LEFT JOIN used k ON k.HRGcode = r.HRGcode
)""", """ranked AS (
  SELECT *, row_number() OVER (PARTITION BY HRGcode ORDER BY slips, near_spells DESC, near_code) AS place,
    count(*) OVER (PARTITION BY HRGcode) AS candidates
  FROM pairs WHERE slips <= 2
)""") + """SELECT u.HRGcode, u.spells, b.near_code AS likely_code, b.slips, coalesce(b.candidates, 0) AS candidates
FROM used u LEFT JOIN ranked b ON b.HRGcode = u.HRGcode AND b.place = 1
WHERE u.HRGcode NOT IN (SELECT HRGcode FROM rate_card)"""

FREQUENT_CODE_SEQUENCES_SQL = with_stages(CHECKED_EPISODES_CTES, SPELLS_CTE, """days AS MATERIALIZED (
  SELECT DISTINCT hesid, HRGcode AS code, CAST(spelstart AS DATE) AS day FROM spells
)""", """sequences AS (
  SELECT [code] AS codes, hesid FROM days
  UNION ALL SELECT [a.code, b.code], hesid FROM days a JOIN days b USING (hesid) WHERE a.day < b.day
  UNION ALL SELECT [a.code, b.code, c.code], hesid FROM days a JOIN days b USING (hesid) JOIN days c USING (hesid)
  WHERE a.day < b.day AND b.day < c.day
)""") + """SELECT codes, count(DISTINCT hesid) AS patients FROM sequences GROUP BY codes
HAVING patients >= greatest(2, ceil(0.005 * (SELECT count(DISTINCT hesid) FROM days)))"""

STAY_LENGTH_SURVIVAL_SQL = with_stages(CHECKED_EPISODES_CTES, SPELLS_CTE, """endings AS (
  SELECT hesid, spell, arg_max(epistat IS DISTINCT FROM 3, position) AS still_in FROM (
    SELECT *, row_number() OVER (PARTITION BY hesid, spell
      ORDER BY epiorder NULLS FIRST, epiend NULLS FIRST, admidate NULLS FIRST, admimeth NULLS FIRST,
               admiage NULLS FIRST, classpat NULLS FIRST, epistat IS DISTINCT FROM 3) AS position
    FROM episodes
  ) GROUP BY hesid, spell
)""", """stays AS (
  SELECT HRGcode, speldur, still_in FROM spells JOIN endings USING (hesid, spell) WHERE speldur >= 0
)""", """ends AS (
  SELECT HRGcode, speldur AS days, count(*) AS discharged FROM stays WHERE NOT still_in GROUP BY ALL
)""", """steps AS (
  SELECT e.*, (SELECT count(*) FROM stays s WHERE s.HRGcode = e.HRGcode AND s.speldur >= e.days) AS at_risk FROM ends e
)""") + """SELECT HRGcode, days, at_risk, discharged,
  product(1 - discharged / at_risk) OVER w AS share_longer,
  CASE WHEN at_risk > discharged THEN product(1 - discharged / at_risk) OVER w
    * sqrt(sum(CASE WHEN at_risk > discharged THEN discharged / (at_risk * (at_risk - discharged)) END) OVER w) END AS standard_error
FROM steps WINDOW w AS (PARTITION BY HRGcode ORDER BY days)"""
