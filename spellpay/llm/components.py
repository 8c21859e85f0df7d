"""Connected components of a graph held as a table of links.

Large-star links every larger neighbour of a node to the smallest node around
it, small-star every smaller one; alternating them turns each component into a
star around its smallest node in a logarithmic number of passes.  Each pass is a
map-side combined minimum and a join, and is written to shared storage, so links
never reach the driver and a lost executor repeats one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spellpay.llm.storage import written


def _smallest_around(links: DataFrame) -> DataFrame:
    """Add to links (node, other) the least of the node and all its others as ``least``."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least, "node").withColumn("least", F.least("node", "least"))


def large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    around = _smallest_around(both).where("other > node")
    return around.select(F.col("other").alias("node"), F.col("least").alias("other")).where("node <> other")


def small_star(links: DataFrame) -> DataFrame:
    """links must point from the larger node to the smaller one, as large_star leaves them."""
    around = _smallest_around(links)
    ends = F.explode(F.array("node", "other")).alias("node")
    return around.select(ends, F.col("least").alias("other")).where("node <> other").distinct()


def connected_components(links: DataFrame, location: str) -> DataFrame:
    """(node, component) for every linked node but each component's smallest, which is its name.

    links has the columns ``node`` and ``other``; direction, repeats and links of
    a node to itself do not matter.  An empty table gives an empty one.
    """
    links = links.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    )
    before, turn = None, 0
    while True:
        seen = Observation()
        starred = small_star(large_star(links)).observe(
            seen,
            F.count(F.lit(1)).alias("links"),
            F.sum(F.xxhash64("node", "other").cast("decimal(20,0)")).alias("content"),
        )
        links = written(starred, f"{location}/turn={turn}")
        after = seen.get
        if after == before or not after["links"]:
            return links.withColumnRenamed("other", "component")
        before, turn = after, turn + 1
