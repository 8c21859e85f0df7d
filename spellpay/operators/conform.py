"""Typing and validating the raw episode extract against its declared schema.

Every cell is trimmed (a blank cell is NULL) and converted by its column's
rule.  A row is valid when every cell converts and no required cell is NULL.
Invalid rows are never silently dropped: they are quarantined with the first
failing column, its reason and the number of failing cells, or, in strict
mode, the run fails.

All checks are column expressions over one projection of the scan, so the
whole step is a single narrow (shuffle-free) stage.
"""

from __future__ import annotations

import itertools


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellpay.functions import cell_sql
from spellpay.schemas import EPISODE_COLUMNS, EPISODE_RULES

ERROR_PREFIX = "_err_"


class InvalidRows(ValueError):
    """Strict mode found rows that break the declared schema."""


TEXT_PREFIX = "_txt_"
# Observation names must be unique within a query plan.
_OBSERVATIONS = itertools.count()


def check_episodes(raw: DataFrame) -> DataFrame:
    """Typed columns, their cleaned text (``_txt_<name>``) and the row's ``_valid`` flag.

    The validity flag is one compact conjunction over the typed values, so a
    filter on it stays small after Catalyst pushes it into the scan stage.
    The detailed reasons are computed by :func:`with_errors` only for the
    rows that need them.  The raw hesid, spell and epiorder text is kept for
    the quarantine report.
    """
    cleaned = raw.selectExpr(
        "hesid AS raw_hesid",
        "spell AS raw_spell",
        "epiorder AS raw_epiorder",
        *[f"{cell_sql.cleaned_sql(r.name)} AS `{TEXT_PREFIX}{r.name}`" for r in EPISODE_RULES],
    )
    typed = cleaned.selectExpr(
        "*", *[f"{cell_sql.value_sql(r, TEXT_PREFIX + r.name)} AS `{r.name}`" for r in EPISODE_RULES]
    )
    valid = " AND ".join(cell_sql.ok_sql(r, r.name, TEXT_PREFIX + r.name) for r in EPISODE_RULES)
    # The row counts are published as observed metrics of the run.  Observing
    # here also keeps Catalyst from inlining all 34 checks into one filter
    # predicate below this projection: as a projection Spark splits them into
    # small generated methods, which ran about three times faster.
    return typed.withColumn("_valid", F.expr(valid)).observe(
        f"episode_checks_{next(_OBSERVATIONS)}",
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~F.col("_valid"), F.lit(1))).alias("invalid_rows"),
    )


def with_errors(checked: DataFrame) -> DataFrame:
    """Adds ``_err_<name>`` per cell, ``_bad`` (first failing column and reason) and
    ``_violations`` (number of failing cells)."""
    explained = checked.selectExpr(
        "*",
        *[f"{cell_sql.error_sql(r, TEXT_PREFIX + r.name, r.name)} AS `{ERROR_PREFIX}{r.name}`" for r in EPISODE_RULES],
    )
    first = ", ".join(
        f"CASE WHEN `{ERROR_PREFIX}{r.name}` IS NOT NULL "
        f"THEN named_struct('column', '{r.name}', 'reason', `{ERROR_PREFIX}{r.name}`) END"
        for r in EPISODE_RULES
    )
    count = " + ".join(
        f"CASE WHEN `{ERROR_PREFIX}{r.name}` IS NULL THEN 0 ELSE 1 END" for r in EPISODE_RULES
    )
    return explained.selectExpr("*", f"coalesce({first}) AS _bad", f"{count} AS _violations")


def valid_episodes(checked: DataFrame) -> DataFrame:
    """The 34 typed columns of the rows that pass every check."""
    return checked.where(F.col("_valid")).select(*EPISODE_COLUMNS)


def invalid_episodes(checked: DataFrame) -> DataFrame:
    """One row per invalid input row: raw keys, first failing column, reason, count."""
    return with_errors(checked.where(~F.col("_valid"))).select(
        "raw_hesid",
        "raw_spell",
        "raw_epiorder",
        F.col("_bad.column").alias("bad_column"),
        F.col("_bad.reason").alias("reason"),
        F.col("_violations").cast("int").alias("violations"),
    )


def conform_episodes(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Typed valid episodes.  In strict mode any invalid row fails the run instead.

    The strict check is an ``assert_true`` inside the filter, so it fires on
    the same pass that produces the rows and cannot be pruned away.
    """
    checked = check_episodes(raw)
    if strict:
        checked = checked.where(
            F.assert_true(
                F.col("_valid"),
                F.concat(F.lit("invalid episode row, hesid "), F.coalesce(F.col("raw_hesid"), F.lit("NULL"))),
            ).isNull()
        )
    return valid_episodes(checked)
