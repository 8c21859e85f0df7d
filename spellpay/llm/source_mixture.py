"""Mix sources to target weights by fitting each source's word budget exactly.

Each source's target is its weight's share of all words, at most three times what the
source has; what that leaves over goes to the other sources by weight.  A source gives
every document as many whole times as the target allows.  The rest of the target is a
subset-sum problem over document lengths: each length gives its share, and bounded-
knapsack dynamic programming over the counts of lengths fills the words still missing.
Which documents of a length are taken is decided by a seeded hash of doc_id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spellpay.llm.storage import documents, run_location, written

WEIGHTS = (1.0, 2.0, 3.0)
MOST_COPIES = 3
#: Words of a budget left to dynamic programming, or twice the longest document if that is more.
LAST_WORDS = 1 << 16
#: Sums that dynamic programming tells apart at a time, which bounds its memory and time.
MOST_SUMS = 1 << 18
#: Documents of one source and length that are ranked together, about.
RANKED_TOGETHER = 4096


def fill(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many items of each length to take so that their sum comes as near below budget as can be.

    Bounded-knapsack dynamic programming; bit v of a whole number says that sum v can be reached.
    """
    taken, budget = np.zeros(len(lengths), np.int64), int(min(budget, (lengths * counts).sum()))
    last = np.full(budget + 1, -1, np.int64)
    mask, reached = (1 << (budget + 1)) - 1, 1
    for kind, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist(), strict=True)):
        front = reached
        for _ in range(count if length else 0):
            front = (front << length) & mask & ~reached
            if not front:
                break
            reached |= front
            bits = np.frombuffer(front.to_bytes(budget // 8 + 1, "little"), np.uint8)
            last[np.flatnonzero(np.unpackbits(bits, bitorder="little")[: budget + 1])] = kind
        if reached >> budget & 1:
            break
    at = reached.bit_length() - 1
    while at:
        taken[last[at]] += 1
        at -= int(lengths[last[at]])
    return taken


def fill_in_steps(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """fill() for a budget of any size: while it is large, words are counted in coarser units, each length rounded up.

    The sum never exceeds the budget, and what rounding leaves over is filled in finer units.
    """
    taken = np.zeros(len(lengths), np.int64)
    while True:
        unit = max(1, -(-budget // MOST_SUMS))
        more = fill(-(-lengths // unit), counts - taken, budget // unit)
        taken += more
        budget -= int((lengths * more).sum())
        if unit == 1 or not more.any():
            return taken


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take for a budget of words below the sum of all.

    Each length first gives the budget's share of its documents, rounded down, then lengths in a
    fixed random order give one more, until few words are missing; fill_in_steps() finds those.
    """
    total = int((lengths * counts).sum())
    if budget <= 0 or not total:
        return np.zeros(len(lengths), np.int64)
    taken = np.minimum(np.floor(counts * (budget / total)).astype(np.int64), counts)
    missing = budget - int((lengths * taken).sum())
    order = np.random.default_rng(0).permutation(len(lengths))
    order = order[taken[order] < counts[order]]
    more = order[np.cumsum(lengths[order]) <= missing - max(LAST_WORDS, 2 * int(lengths.max()))]
    taken[more] += 1
    missing -= int(lengths[more].sum())
    taken[order] += fill_in_steps(lengths[order], (counts - taken)[order], missing)
    return taken


def _plan(source: pd.DataFrame) -> pd.DataFrame:
    """The copies and extra documents of each length of one source."""
    source = source.sort_values("size")
    target, whole = source["target"].iloc[0], int(source["source_size"].iloc[0])
    copies = min(MOST_COPIES, int(target // whole)) if whole else 0
    budget = 0 if copies == MOST_COPIES else round(target - copies * whole)
    extra = fit_budget(source["size"].to_numpy(np.int64), source["docs"].to_numpy(np.int64), budget)
    return source.assign(copies=copies, extra=extra)[["source", "size", "docs", "source_size", "target", "copies", "extra"]]


def source_targets(sizes: DataFrame, weights: tuple[float, ...], location: str) -> DataFrame:
    """(source, source_size, target) from rows (source, size): one row for each source."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = written(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight), location
    )
    most = MOST_COPIES * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        full = F.col("weight") * level >= most
        held, free = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        raised = (total - (held or 0)) / free if free else level
        if raised <= level:
            return sources.select("source", "source_size", F.least(most.cast("double"), F.col("weight") * level).alias("target"))
        level = raised


def mix_sources(
    docs: DataFrame, location: str, weights: tuple[float, ...] = WEIGHTS, seed: int = 1
) -> DataFrame:
    """(doc_id, size, source_size, target, copies, taken) for each row of docs (doc_id, text, source).

    size counts words between white space, copies is how often the mix takes the document and
    taken the words that this gives.  Sources are ordered by name, the null source last, and
    get the weights in turn.  A text without words is taken as often as every document of its
    source.  Equal input and seed give an equal mix.
    """
    sizes = written(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        ),
        f"{location}/sizes",
    )
    targets = source_targets(sizes, weights, f"{location}/sources")
    lengths = sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs"))
    named = lengths.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    plan = written(
        named.groupBy("source").applyInPandas(
            _plan, "source string, size long, docs long, source_size long, target double, copies long, extra long"
        ),
        f"{location}/plan",
    )
    of = plan.withColumnsRenamed({"source": "name", "size": "length"})
    drawn = F.xxhash64("doc_id", F.lit(seed))
    slots = F.ceil(F.col("docs") / RANKED_TOGETHER)
    placed = (
        sizes.join(of, F.col("source").eqNullSafe(F.col("name")) & (F.col("size") == F.col("length")))
        .withColumns({"drawn": drawn, "slot": F.pmod(drawn, slots)})
    )
    group = ("source", "size")
    # Only lengths of many documents have more than one slot.
    held = placed.where(slots > 1).groupBy(*group, "slot").agg(F.count(F.lit(1)).alias("held"))
    before = held.select(
        F.col("source").alias("name_"),
        F.col("size").alias("length_"),
        F.col("slot").alias("slot_"),
        (F.sum("held").over(Window.partitionBy(*group).orderBy("slot")) - F.col("held")).alias("before"),
    )
    ranked = placed.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group, "slot").orderBy("drawn", "doc_id"))
    ).join(
        before,
        F.col("source").eqNullSafe(F.col("name_")) & (F.col("size") == F.col("length_")) & (F.col("slot") == F.col("slot_")),
        "left",
    )
    copies = F.col("copies") + (F.col("rank") + F.coalesce("before", F.lit(0)) <= F.col("extra")).cast("long")
    return ranked.select("doc_id", "size", "source_size", "target", copies.alias("copies")).withColumn(
        "taken", F.col("size") * F.col("copies")
    )


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents of a data folder to the default source weights."""
    return mix_sources(documents(spark, data_dir), run_location(spark, "source_mixture"))
