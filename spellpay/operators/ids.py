"""Dense surrogate keys 1..n without funnelling rows through one partition.

A global ``row_number()`` would sort every row in a single task.  Instead the
rows keep their partitioning: each row gets its position inside its partition,
a tiny per-partition count table (one row per partition) is turned into
cumulative offsets, and the offset is added back.  Only the per-partition
counts cross a partition boundary, so the cost is one extra pass of the input,
which must be deterministic (a file scan and narrow transformations are).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() keeps the partition index in the upper 31 bits
# and the row's position within its partition in the lower 33 bits.
_ROW_BITS = 33


def with_dense_ids(df: DataFrame, name: str) -> DataFrame:
    """df with a first column ``name`` holding distinct integers 1..n."""
    tagged = df.withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright(F.col("_mid"), _ROW_BITS)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    # One row per partition: bounded by the partition count, never by the data.
    numbered = tagged.join(F.broadcast(offsets), "_part").select(
        (
            F.col("_offset")
            + (F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS))
            + F.lit(1)
        ).alias(name),
        *[F.col(f"`{c}`") for c in df.columns],
    )
    return numbered
