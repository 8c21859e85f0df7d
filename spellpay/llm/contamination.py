"""Find passages of a benchmark in training documents and the word spans to remove.

Every window of 13 consecutive words of a benchmark item is a phrase; a shorter item
is one phrase.  Each shard of documents gets an FM-index over its words, in which all
phrases are searched backwards at once.

Words that no phrase holds cannot be part of an occurrence, and neither can a run of
other words shorter than the shortest phrase.  Such words enter the index as a single
mark between runs, which changes no result and keeps the index small.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellpay.llm.fm_index import FmIndex
from spellpay.llm.storage import documents
from spellpay.llm.text import ALPHANUMERIC, batches

WINDOW_WORDS = 13
#: An index is built when this many words are to be indexed, or at the end of a task's rows.
SHARD_WORDS = 1 << 20
#: Benchmark text whose phrases are sent to the tasks together; those of a larger benchmark are searched one part after another.
PHRASE_BYTES = 4 << 20
#: An index is also built when this many bytes of text wait for the next part's search.
WAITING_BYTES = 16 << 20
SPANS = "array<struct<first:long,end:long>>"


class Phrases(NamedTuple):
    """Distinct windows of benchmark items as rows of word numbers, filled up with zeros on the left."""

    vocabulary: np.ndarray
    windows: np.ndarray
    items: list[list[str]]

    @property
    def lengths(self) -> np.ndarray:
        return (self.windows > 0).sum(1)


def phrases(items: pa.Table) -> Phrases:
    """The windows of a table (item_id, text) of one chunk or more."""
    vocabulary, found = np.zeros(0, np.uint64), {}
    table = items.combine_chunks()
    for batch in table.to_batches():
        names = batch.column(0).to_pylist()
        for first, _, words in batches(batch.column(1), ALPHANUMERIC):
            vocabulary = np.union1d(vocabulary, words.hashes)
            for row, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True), first):
                for at in range(a, max(a + 1, b - WINDOW_WORDS + 1) if b > a else a):
                    window = words.hashes[at : min(b, at + WINDOW_WORDS)]
                    found.setdefault(window.tobytes(), set()).add(names[row])
    windows = np.zeros((len(found), WINDOW_WORDS), np.int64)
    for row, window in enumerate(found):
        numbers = np.searchsorted(vocabulary, np.frombuffer(window, np.uint64)) + 2
        windows[row, -len(numbers) :] = numbers
    return Phrases(vocabulary, windows, [sorted(x for x in names if x is not None) for names in found.values()])


class Shard:
    """Documents whose words are gathered for one index."""

    def __init__(self, sought: Phrases):
        self.sought, self.lengths = sought, sought.lengths
        self.shortest = int(self.lengths.min()) if len(self.lengths) else 1
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(sought.vocabulary & np.uint64(len(self.seen) - 1)).astype(np.int64)] = True
        self.clear()

    def clear(self) -> None:
        self.rows, self.counts, self.symbols, self.places, self.words, self.held = [], [], [], [], 0, 0

    def add(self, rows: pa.RecordBatch, hashes: np.ndarray, bounds: np.ndarray) -> None:
        """Add documents by the hashes of their words; rows are given back with the report."""
        vocabulary = self.sought.vocabulary
        maybe = np.flatnonzero(self.seen[(hashes & np.uint64(len(self.seen) - 1)).astype(np.int64)])
        numbers = np.searchsorted(vocabulary, hashes[maybe])
        known = vocabulary[np.minimum(numbers, len(vocabulary) - 1)] == hashes[maybe] if len(vocabulary) else maybe < 0
        places, numbers = maybe[known], numbers[known] + 2
        if len(places):
            document = np.searchsorted(bounds, places, "right")
            new = np.concatenate([[True], (np.diff(places) > 1) | (np.diff(document) > 0)])
            run = np.cumsum(new) - 1
            long = np.bincount(run)[run] >= self.shortest
            # A mark (1) goes before each run that stays.
            self.symbols.append(np.insert(numbers[long], np.flatnonzero(new[long]), 1))
            self.places.append(np.insert(places[long], np.flatnonzero(new[long]), -1) + self.words)
            self.held += len(self.symbols[-1])
        self.rows.append(rows)
        self.counts.append(np.diff(bounds))
        self.words += len(hashes)

    def report(self) -> pa.RecordBatch:
        """The gathered rows with their n_words, spans and items; they are then forgotten."""
        counts = np.concatenate(self.counts)
        ends = np.cumsum(counts)
        edges = np.zeros(self.words + 1, np.int64)
        items: list[set[str]] = [set() for _ in counts]
        if self.held and len(self.sought.windows):
            index, places = FmIndex(np.concatenate(self.symbols)), np.concatenate(self.places)
            first, end = index.search(self.sought.windows)
            many = end - first
            window = np.repeat(np.arange(len(first)), many)
            rows = np.arange(len(window)) - np.repeat(np.cumsum(many) - many, many) + first[window]
            at = places[index.locate(rows)]
            np.add.at(edges, at, 1)
            np.add.at(edges, at + self.lengths[window], -1)
            pairs = np.unique(np.stack([np.searchsorted(ends, at, "right"), window]), axis=1)
            for document, k in pairs.T.tolist():
                items[document].update(self.sought.items[k])
        hit = np.concatenate([np.cumsum(edges)[:-1] > 0, [False]])
        # Spans of adjoining documents stay apart.
        change = np.flatnonzero(np.diff(np.concatenate([[False], hit])) != 0)
        spans: list[list[dict[str, int]]] = [[] for _ in counts]
        for a, b in zip(change[::2].tolist(), change[1::2].tolist(), strict=True):
            document = int(np.searchsorted(ends, a, "right"))
            while a < b:
                start, stop = int(ends[document] - counts[document]), min(b, int(ends[document]))
                if stop > a:
                    spans[document].append({"first": a - start, "end": stop - start})
                a, document = stop, document + 1
        rows = pa.Table.from_batches(self.rows).combine_chunks()
        batch = pa.RecordBatch.from_arrays(
            [
                *(c.chunk(0) for c in rows.columns),
                pa.array(counts, pa.int64()),
                pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
                pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            ],
            [*rows.column_names, "n_words", "spans", "items"],
        )
        self.clear()
        return batch


def _search(docs: DataFrame, sought: Phrases, part: int, last: bool) -> DataFrame:
    """docs (doc_id, text and what earlier parts found) with n_words and this part's spans and items; the last part drops the text."""
    kept = [c for c in docs.columns if c != "n_words" and not (last and c == "text")]
    text = docs.columns.index("text")

    def shards(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, waiting = Shard(sought), 0
        for rows in parts:
            for first, end, words in batches(rows.column(text), ALPHANUMERIC):
                own = rows.slice(first, end - first)
                waiting += 0 if last else own.column(text).nbytes
                shard.add(own.select(kept), words.hashes, words.bounds)
                if shard.held >= SHARD_WORDS or shard.words >= 16 * SHARD_WORDS or waiting >= WAITING_BYTES:
                    yield shard.report().rename_columns(names)
                    waiting = 0
        if shard.rows:
            yield shard.report().rename_columns(names)

    names = [*kept, "n_words", f"spans_{part}", f"items_{part}"]
    types = dict(docs.dtypes) | {"n_words": "long", f"spans_{part}": SPANS, f"items_{part}": "array<string>"}
    return docs.mapInArrow(shards, ", ".join(f"{n} {types[n]}" for n in names))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, spans, items, contaminated) for each row of docs (doc_id, text).

    benchmark holds (item_id, text).  Words are runs of letters, digits and non-ASCII
    characters, compared without regard to A-Z case.  spans are the word ranges inside
    occurrences of phrases, n_hit their words, and items the ids, as sorted text, of the benchmark
    items that occur; a null id is left out.  A document is contaminated if a twentieth of
    its words or more are hit.  A null or empty text has no words and is clean, and
    such an item has no phrases.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // PHRASE_BYTES) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    found = docs
    for k in range(parts):
        found = _search(found, phrases(items.where(part == k).toArrow()), k, k == parts - 1)
    spans, names = ([f"{c}_{k}" for k in range(parts)] for c in ("spans", "items"))
    if parts > 1:
        result = found.select(
            "doc_id", "n_words", F.array_sort(F.concat(*spans)).alias("spans"), F.array_sort(F.array_distinct(F.concat(*names))).alias("items")
        )
    else:
        result = found.select("doc_id", "n_words", F.col(spans[0]).alias("spans"), F.col(names[0]).alias("items"))
    hit = F.expr(
        "aggregate(spans, named_struct('end', 0L, 'n', 0L), (a, s) -> named_struct('end', greatest(a.end, s.end),"
        " 'n', a.n + greatest(0L, s.end - greatest(a.end, s.first))), a -> a.n)"
    )
    return result.withColumn("n_hit", hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all documents of a data folder for its benchmark; items are given as a digest."""
    found = find_contamination(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
