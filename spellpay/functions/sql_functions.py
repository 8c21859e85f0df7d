"""The stay classifier as a SQL function, for users who price with Spark SQL.

``register(spark)`` defines the temporary function
``spell_class(admimeth, admiage, classpat, speldur, ssem_valid)``.  It is a
SQL function (a single ``CASE`` expression), so Catalyst inlines it into the
query like any built-in expression; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from spellpay.functions.classify import (
    DAY_CASE_CLASS,
    EMERGENCY_METHODS,
    PLANNED_METHODS,
    SHORT_STAY_DAYS,
    UNDER_AGE,
)


def _in_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def spell_class_sql() -> str:
    emergency = f"coalesce(upper(trim(admimeth)) IN ({_in_list(EMERGENCY_METHODS)}), false)"
    planned = f"coalesce(upper(trim(admimeth)) IN ({_in_list(PLANNED_METHODS)}), false)"
    return f"""CREATE OR REPLACE TEMPORARY FUNCTION spell_class(
    admimeth STRING, admiage INT, classpat INT, speldur INT, ssem_valid STRING)
  RETURNS STRING
  RETURN CASE
    WHEN {emergency} AND coalesce(admiage < {UNDER_AGE}, false) AND coalesce(speldur < {SHORT_STAY_DAYS}, false)
         AND coalesce(lower(trim(ssem_valid)) = 'yes', false) THEN 'ssem'
    WHEN {emergency} THEN 'non-elective'
    WHEN {planned} AND coalesce(speldur = 0, false) AND coalesce(classpat = {DAY_CASE_CLASS}, false) THEN 'daycase'
    WHEN {planned} AND coalesce(speldur = 0, false) THEN 'outpatient'
    WHEN {planned} THEN 'ord-elective'
    ELSE 'other'
  END"""


def register(spark: SparkSession) -> None:
    """Define the temporary SQL function ``spell_class`` in this session."""
    spark.sql(spell_class_sql())
