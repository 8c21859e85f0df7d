"""Joining up dated intervals of one patient that overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def overlapping_runs(intervals: DataFrame, keys: tuple[str, ...], *more: Column) -> DataFrame:
    """One row (keys, first, until) for each run of intervals [first, until) that share a date, also through others.

    more are aggregates over the intervals that begin on one date; over a run, numbers are added up and sets united.

    However many intervals a key has, they are combined by their first date before the shuffle, so what one task
    puts in order is at most a row for each calendar date.
    """
    days = intervals.groupBy(*keys, "first").agg(F.max("until").alias("until"), *more)
    extra = [(f.name, f.dataType.typeName()) for f in days.schema.fields if f.name not in (*keys, "first", "until")]
    order = Window.partitionBy(*keys).orderBy("first")
    reached = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = days.withColumn("_new", F.coalesce(F.col("first") >= reached, F.lit(True)).cast("int")).withColumn(
        "_run", F.sum("_new").over(order)
    )
    united = [
        (F.array_distinct(F.flatten(F.collect_list(name))) if kind == "array" else F.sum(name)).alias(name) for name, kind in extra
    ]
    return numbered.groupBy(*keys, "_run").agg(F.min("first").alias("first"), F.max("until").alias("until"), *united).drop("_run")
