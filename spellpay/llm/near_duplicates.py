"""Near-duplicate documents: groups linked by word-shingle similarity.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles is 0.75 or more; groups are the connected components of those links.

1. Each document gets 256 universal-hash minima of its set.  Documents with equal
   sets are collapsed first, however many copies there are.
2. Bands of seven minima each give bucket keys.  Each bucket ties its members to its
   smallest one; the components of these ties are candidate clusters.  Ties only
   decide which documents meet, so nothing is lost by not listing pairs.
3. Inside a cluster a breadth-first search compares each reached document with
   those not reached yet: minima first, then the full sets.  A cluster above a
   size bound is cut into blocks, and each two blocks are searched together.
4. Components of the confirmed links are the result.

A linked pair shares no band with a probability of about one in ten thousand at
a similarity of exactly 0.75, and far less above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spellpay.llm.components import connected_components
from spellpay.llm.storage import documents, run_location, written
from spellpay.llm.text import Words, batches, mix

SHINGLE_WORDS = 5
#: Least similarity of linked documents, as a fraction of whole numbers.
SIMILARITY = (75, 100)
MINIMA, BANDS, BAND_ROWS = 256, 72, 7
#: Pairs whose minima agree less often are not compared in full: over five standard deviations below 0.75.
LEAST_AGREEMENT = 0.6
#: Shingles of a cluster's block; two blocks are held in memory at a time.
BLOCK_SHINGLES = 1 << 20

_RNG = np.random.default_rng(7)
_FACTORS = _RNG.integers(0, 1 << 32, MINIMA, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RNG.integers(0, 1 << 32, MINIMA, dtype=np.uint32)
_BAND_MEMBERS = np.stack([_RNG.permutation(MINIMA)[:BAND_ROWS] for _ in range(BANDS)])
_PLACES = _RNG.integers(0, 1 << 63, max(BAND_ROWS, SHINGLE_WORDS), dtype=np.uint64) | np.uint64(1)
_BAND_SALTS = _RNG.integers(0, 1 << 63, BANDS, dtype=np.uint64)


def shingle_sets(words: Words) -> Iterator[np.ndarray]:
    """Each text's set of shingle hashes, sorted; a text of fewer words is one shingle, one without words has none."""
    hashes, count = words.hashes, max(0, len(words.hashes) - SHINGLE_WORDS + 1)
    runs = np.zeros(count, np.uint64)
    for place in range(SHINGLE_WORDS):
        runs += hashes[place : place + count] * _PLACES[place]
    runs = mix(runs)
    for first, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if end - first >= SHINGLE_WORDS:
            yield np.unique(runs[first : end - SHINGLE_WORDS + 1])
        elif end > first:
            short = hashes[first:end] * _PLACES[: end - first]
            yield mix(short.sum(keepdims=True) + np.uint64(end - first))
        else:
            yield runs[:0]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash function over a set that is not empty."""
    values, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 1024):
        np.minimum(least, (values[at : at + 1024, None] * _FACTORS + _SHIFTS).min(0), out=least)
    return least


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """The bucket keys (rows, BANDS) of signatures (rows, MINIMA)."""
    keys = np.zeros((len(signatures), BANDS), np.uint64)
    for place in range(BAND_ROWS):
        keys += signatures[:, _BAND_MEMBERS[:, place]].astype(np.uint64) * _PLACES[place]
    return mix(keys + _BAND_SALTS)


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _sketch(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        for first, last, words in batches(part.column(1)):
            sets = list(shingle_sets(words))
            full = np.array([len(s) > 0 for s in sets])
            signatures = np.stack([minima(s) if len(s) else np.zeros(MINIMA, np.uint32) for s in sets])
            keys = _longs(band_keys(signatures[full]).ravel())
            offsets = np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)
            sums = [(s.sum(), mix(s).sum()) if len(s) else (0, 0) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0).slice(first, last - first),
                    pa.array([len(s) for s in sets], pa.int64()),
                    _longs(np.array([s[0] for s in sums], np.uint64)),
                    _longs(np.array([s[1] for s in sums], np.uint64)),
                    pa.ListArray.from_arrays(pa.array(offsets), keys),
                ],
                ["id", "n_shingles", "set_a", "set_b", "bands"],
            )


def _tie_locally(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie the documents of a batch that share a band key; pass on each key with its smallest document only.

    However many documents hold a key, a task sends one of them per batch.
    """
    for part in parts:
        ids = part.column(0).to_numpy()
        keys = part.column(1).flatten().to_numpy()
        ids = np.repeat(ids, BANDS)
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        least = ids[new][np.cumsum(new) - 1]
        ties = np.unique(np.stack([ids, least])[:, ids != least], axis=1)
        yield pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([pa.nulls(ties.shape[1], pa.int64()), pa.array(keys[new])]),
                pa.array(np.concatenate([ties[0], ids[new]])),
                pa.array(np.concatenate([ties[1], ids[new]])),
            ],
            ["key", "node", "other"],
        )


def linked_groups(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the position of the first set that confirmed links lead to."""
    group = np.arange(len(sets))
    if len(sets) < 2:
        return group
    least, whole = SIMILARITY
    sizes = np.array([len(s) for s in sets])
    signatures = np.stack([minima(s) for s in sets])
    waiting = np.arange(len(sets))
    while len(waiting):
        root, waiting = waiting[0], waiting[1:]
        reached = [root]
        while reached and len(waiting):
            at = reached.pop()
            agree = (signatures[waiting] == signatures[at]).mean(1) >= LEAST_AGREEMENT
            linked = np.zeros(len(waiting), bool)
            for k in np.flatnonzero(agree):
                other = sets[waiting[k]]
                found = np.searchsorted(sets[at], other)
                shared = int((sets[at][np.minimum(found, sizes[at] - 1)] == other).sum())
                linked[k] = whole * shared >= least * (sizes[at] + len(other) - shared)
            group[waiting[linked]] = root
            reached += waiting[linked].tolist()
            waiting = waiting[~linked]
    return group


def _confirm(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search each unit of rows (unit, id, text), which come sorted by unit."""

    def links(unit: list[tuple[int, np.ndarray]]) -> list[tuple[int, int]]:
        group = linked_groups([s for _, s in unit])
        return [(unit[i][0], unit[g][0]) for i, g in enumerate(group) if i != g]

    unit, name = [], None
    for part in parts:
        found = []
        names, ids = part.column(0).to_pylist(), part.column(1).to_pylist()
        for first, _, words in batches(part.column(2)):
            for row, shingles in enumerate(shingle_sets(words), first):
                if names[row] != name:
                    found += links(unit)
                    unit, name = [], names[row]
                if len(shingles):
                    unit.append((ids[row], shingles))
        yield _links_batch(found)
    yield _links_batch(links(unit))


def _links_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["node", "other"]
    )


def near_duplicates(docs: DataFrame, location: str) -> DataFrame:
    """One row (doc_id, n_shingles, component_id, kept) for each row of docs.

    docs needs ``doc_id`` and ``text``; other columns are ignored.  component_id is the
    smallest doc_id in the document's group and kept marks that document.  A null,
    empty or blank text has no shingles and is a group of its own.  Rows that share
    a doc_id count as one document with the links of all their texts.  Intermediate
    tables go to location, a new folder on shared storage.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketches = written(
        texts.mapInArrow(_sketch, "id long, n_shingles long, set_a long, set_b long, bands array<long>"),
        f"{location}/sketches",
    )
    some = sketches.where("n_shingles > 0")
    same = written(some.groupBy("set_a", "set_b").agg(F.min("id").alias("first"), F.first("bands").alias("bands")),
                   f"{location}/sets")
    keyed = written(
        same.where("first is not null").select("first", "bands").mapInArrow(_tie_locally, "key long, node long, other long"),
        f"{location}/keys",
    )
    across = keyed.where("key is not null").select(
        "node", F.min("node").over(Window.partitionBy("key")).alias("other")
    )
    ties = keyed.where("key is null").select("node", "other").unionByName(across.where("node <> other")).distinct()
    clusters = connected_components(ties, f"{location}/clusters")
    members = clusters.unionByName(clusters.select(F.col("component").alias("node"), "component").distinct())

    sizes = sketches.groupBy(F.col("id").alias("node")).agg(F.max("n_shingles").alias("n"))
    sized = members.join(sizes, "node")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    placed = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    others = F.expr("if(blocks = 1, array(0L), filter(sequence(0L, blocks - 1), x -> x <> block))")
    units = placed.withColumn("with", F.explode(others)).select(
        F.col("node").alias("id"),
        F.xxhash64("component", F.least("block", "with"), F.greatest("block", "with")).alias("unit"),
    )
    together = texts.join(units, "id").select("unit", "id", "text").repartition("unit").sortWithinPartitions("unit", "id")
    links = written(together.mapInArrow(_confirm, "node long, other long"), f"{location}/links")
    groups = connected_components(links, f"{location}/groups")

    named = same.join(groups, same["first"] == groups["node"], "left").select(
        "set_a", "set_b", F.coalesce("component", "first").alias("component")
    )
    return sketches.join(named, ["set_a", "set_b"], "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near duplicates among all documents of a data folder."""
    return near_duplicates(documents(spark, data_dir), run_location(spark, "near_duplicates"))
