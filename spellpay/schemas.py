"""Declared schemas of the raw inputs and of every table the jobs produce.

The raw episode extract is bound by position: its 34 columns must arrive in
exactly this order.  Each column carries the rule used to type and validate
its text: the target kind, whether a null is allowed and, for text, the
maximum length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class CellRule:
    """How one raw text cell is typed and checked."""

    name: str
    kind: str  # "smallint" | "tinyint" | "bigint" | "datetime" | "text"
    nullable: bool
    max_len: int | None = None
    upper: bool = False


# Episode columns in their declared (positional) order, with their rules.
EPISODE_RULES: tuple[CellRule, ...] = (
    CellRule("spell", "smallint", False),
    CellRule("epiorder", "smallint", False),
    CellRule("epistart", "datetime", False),
    CellRule("epiend", "datetime", False),
    CellRule("epitype", "tinyint", False),
    CellRule("sex", "tinyint", False),
    CellRule("bedyear", "smallint", False),
    CellRule("epidur", "smallint", True),
    CellRule("epistat", "tinyint", False),
    CellRule("spellbgin", "tinyint", True),
    CellRule("activage", "smallint", False),
    CellRule("admiage", "smallint", False),
    CellRule("admincat", "tinyint", False),
    CellRule("admincatst", "tinyint", True),
    CellRule("category", "tinyint", True),
    CellRule("dob", "datetime", False),
    CellRule("endage", "smallint", True),
    CellRule("ethnos", "text", False, 2),
    CellRule("hesid", "bigint", False),
    CellRule("leglcat", "tinyint", False),
    CellRule("lopatid", "bigint", False),
    CellRule("newnhsno", "bigint", False),
    CellRule("newnhsno_check", "text", False, 1),
    CellRule("startage", "smallint", True),
    CellRule("admidate", "datetime", False),
    CellRule("admimeth", "text", False, 2, upper=True),
    CellRule("admisorc", "smallint", False),
    CellRule("elecdate", "datetime", False),
    CellRule("elecdur", "smallint", True),
    CellRule("elecdur_calc", "smallint", True),
    CellRule("classpat", "tinyint", True),
    CellRule("diag_01", "text", True, 6),
    CellRule("numepisodesinspell", "smallint", False),
    CellRule("HRGcode", "text", False, 6, upper=True),
)

EPISODE_COLUMNS: tuple[str, ...] = tuple(r.name for r in EPISODE_RULES)

# Inclusive integer ranges of the declared integer kinds.
INTEGER_RANGES: dict[str, tuple[int, int]] = {
    "tinyint": (0, 255),
    "smallint": (-32768, 32767),
    "bigint": (-(2**63), 2**63 - 1),
}

_SPARK_KIND = {
    "smallint": T.ShortType(),
    "tinyint": T.ShortType(),
    "bigint": T.LongType(),
    "datetime": T.TimestampNTZType(),
    "text": T.StringType(),
}

RAW_EPISODE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in EPISODE_COLUMNS])

TYPED_EPISODE_SCHEMA = T.StructType(
    [T.StructField(r.name, _SPARK_KIND[r.kind], r.nullable) for r in EPISODE_RULES]
)

# Yearly price sheets: short name -> stored column name, in sheet order.
SHEET_COLUMNS: dict[str, str] = {
    "code": "hrg_code",
    "outp": "outpatient_procedure_tariff_gbp",
    "combined": "combined_day_case_ordinary_elective_spell_tariff_gbp",
    "dayc": "day_case_spell_tariff_gbp",
    "oelec": "ordinary_elective_spell_tariff_gbp",
    "trim_oe": "ordinary_elective_long_stay_trim_point_days",
    "nelec": "non_elective_spell_tariff_gbp",
    "trim_ne": "non_elective_long_stay_trim_point_days",
    "per_day": "per_day_long_stay_payment_gbp",
    "ssem": "reduced_short_stay_emergency_tariff_applicable",
    "ssem_pct": "pct_applied_reduced_short_stay_emergency_tariff",
    "ssem_price": "reduced_short_stay_emergency_tariff_gbp",
}
# The same columns under the headers of the published sheets, blanks included.
PUBLISHED_SHEET_COLUMNS: dict[str, str] = {
    "code": "HRG code",
    "outp": "Outpatient procedure tariff (£)",
    "combined": "Combined day case   ordinary elective spell tariff (£)",
    "dayc": "Day case spell tariff (£)",
    "oelec": "Ordinary elective spell tariff (£)",
    "trim_oe": "Ordinary elective long stay trim point (days)",
    "nelec": "Non-elective spell tariff (£)",
    "trim_ne": "Non-elective long stay trim point (days)",
    "per_day": "Per day long stay payment (for days exceeding trim point) (£)",
    "ssem": "Reduced short stay emergency tariff  applicable?",
    "ssem_pct": "% applied in calculation of reduced short stay emergency tariff ",
    "ssem_price": "Reduced short stay emergency tariff (£)",
}
SHEET_SHORT_NAMES: tuple[str, ...] = tuple(SHEET_COLUMNS)

MONEY = T.DecimalType(19, 4)

RATE_CARD_SCHEMA = T.StructType(
    [
        T.StructField("HRGcode", T.StringType(), False),
        T.StructField("dt_effect", T.TimestampNTZType(), False),
        T.StructField("dt_expire", T.TimestampNTZType(), False),
        T.StructField("trf_outp", MONEY, True),
        T.StructField("trf_dayc", MONEY, True),
        T.StructField("trf_oelec", MONEY, True),
        T.StructField("trf_nelec", MONEY, True),
        T.StructField("trim_oelec", T.ShortType(), True),
        T.StructField("trim_nelec", T.ShortType(), True),
        T.StructField("trim_pay", MONEY, True),
        T.StructField("ssem_valid", T.StringType(), True),
        T.StructField("ssem_pc", T.DoubleType(), True),
        T.StructField("trf_ssem", MONEY, True),
    ]
)

SPELL_COLUMNS: tuple[str, ...] = (
    "spell",
    "hesid",
    "HRGcode",
    "admiage",
    "spelstart",
    "spelend",
    "speldur",
    "admimeth",
    "classpat",
)

PAYMENT_COLUMNS: tuple[str, ...] = ("spell", "hesid", "final_payment")

# Reasons a cell or a priced row is rejected.
MISSING = "missing"
UNPARSEABLE = "unparseable"
OUT_OF_RANGE = "out_of_range"
TOO_LONG = "too_long"
