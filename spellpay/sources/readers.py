"""Readers for the raw inputs: the episode extract and the yearly price sheets.

Both are read as text exactly as received; typing is the conform step's job.
Inputs are passed in as paths (Parquet by default, or CSV with a header) or as
DataFrames, never looked up by a fixed name.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from spellpay.schemas import EPISODE_COLUMNS, RAW_EPISODE_SCHEMA, SHEET_COLUMNS


class SchemaMismatch(ValueError):
    """A source does not have the declared columns."""


@dataclass(frozen=True)
class RatePeriod:
    """One yearly price sheet and the discharge interval [effective, expires) it prices.

    ``day_case_fallback_one`` reproduces a sheet whose day-case price falls back
    to the constant 1 (instead of the sheet's own day-case cell) when the
    combined price is the '-' placeholder.
    """

    label: str
    effective: str
    expires: str
    day_case_fallback_one: bool = False


# The two tariff years priced by default: labels, effective dates and the
# year whose day-case fallback is the constant 1.
DEFAULT_PERIODS: tuple[RatePeriod, ...] = (
    RatePeriod("1718", "2017-04-01", "2018-04-01"),
    RatePeriod("1819", "2018-04-01", "2019-04-01", day_case_fallback_one=True),
)

EPISODE_TABLE = "hes_episodes"
SHEET_TABLES = {"1718": "tariff_apc_1718", "1819": "tariff_apc_1819"}


def table_path(data_dir: str, table: str) -> str:
    """Location of a Parquet table stored as <data_dir>/<table>.parquet."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _load(spark: SparkSession, source: str | DataFrame, fmt: str, csv_schema=None) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    if fmt == "parquet":
        return spark.read.parquet(source)
    if fmt == "csv":
        # Cells are kept exactly as received: no trimming, no type inference.
        reader = (
            spark.read.option("header", True)
            .option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
        if csv_schema is not None:
            reader = reader.schema(csv_schema)
        return reader.csv(source)
    if fmt == "table":
        return spark.table(source)
    raise ValueError(f"unsupported format {fmt!r}")


def bind_episode_columns(df: DataFrame) -> DataFrame:
    """Bind a raw extract to the 34 declared columns by position, as text.

    Fails when the source has another column count, or when it carries the
    declared names in a different order (a positional bind would then mix
    columns up).
    """
    if len(df.columns) != len(EPISODE_COLUMNS):
        raise SchemaMismatch(
            f"episode extract has {len(df.columns)} columns, expected {len(EPISODE_COLUMNS)}"
        )
    lowered = [c.lower() for c in df.columns]
    declared = [c.lower() for c in EPISODE_COLUMNS]
    if sorted(lowered) == sorted(declared) and lowered != declared:
        raise SchemaMismatch("episode extract has the declared columns in another order")
    return df.selectExpr(
        *[f"CAST(`{src}` AS STRING) AS `{dst}`" for src, dst in zip(df.columns, EPISODE_COLUMNS)]
    )


def scan_episodes(spark: SparkSession, source: str | DataFrame, fmt: str = "parquet") -> DataFrame:
    """The raw episode extract: 34 text columns in declared order, values unchanged."""
    df = _load(spark, source, fmt, csv_schema=RAW_EPISODE_SCHEMA if fmt == "csv" else None)
    return bind_episode_columns(df)


def select_sheet_columns(df: DataFrame, sheet_year: str, headers: dict[str, str] = SHEET_COLUMNS) -> DataFrame:
    """The twelve priced columns of one sheet by exact name, renamed to short names."""
    missing = [name for name in headers.values() if name not in df.columns]
    if missing:
        raise SchemaMismatch(f"sheet {sheet_year} lacks columns {missing}")
    return df.selectExpr(
        f"'{sheet_year}' AS sheet_year",
        *[f"CAST(`{stored}` AS STRING) AS {short}" for short, stored in headers.items()],
    )


def scan_rate_sheets(
    spark: SparkSession,
    sheets: dict[str, str | DataFrame],
    fmt: str = "parquet",
    headers: dict[str, str] = SHEET_COLUMNS,
) -> DataFrame:
    """All sheets as one text table with a sheet_year tag; repeated rows are kept.

    headers maps the short names to the sheets' own; ``schemas.PUBLISHED_SHEET_COLUMNS`` fits
    sheets as downloaded.
    """
    frames = [select_sheet_columns(_load(spark, src, fmt), year, headers) for year, src in sheets.items()]
    return reduce(DataFrame.unionByName, frames)


def default_sheet_sources(data_dir: str) -> dict[str, str]:
    """Sheet year -> path of the two yearly sheets stored under data_dir."""
    return {year: table_path(data_dir, table) for year, table in SHEET_TABLES.items()}


def read_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw extract stored as Parquet under data_dir."""
    return scan_episodes(spark, table_path(data_dir, EPISODE_TABLE))


def read_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw sheets stored as Parquet under data_dir, tagged with their year."""
    return scan_rate_sheets(spark, default_sheet_sources(data_dir))
