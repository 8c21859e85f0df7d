"""Document quality from random-indexing word vectors and a small neural network.

A word's vector is the sum of fixed sparse random vectors of the words beside it, over the
whole corpus.  A document is the mean and mean square of its words' vectors and
the likeness of neighbouring ones; a network of two
layers, fitted to a bounded sample of labelled documents, turns that into a probability, which
a temperature calibrates.  Punctuation marks are words of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellpay.llm.storage import documents, fold, share
from spellpay.llm.text import Words, batches, byte_classes

#: Words are hashed to this many vectors of this many numbers.
WORD_SLOTS, SIZE = 1 << 13, 32
#: Labelled documents that the network is fitted on, about.
SAMPLE = 12_000
HELD_OUT_FOLDS, HELD_OUT_FOLD = 3, 1
HIDDEN = 24

MARKED = byte_classes(b" \t\n\v\f\r", bytes(b for b in range(33, 127) if not chr(b).isalnum()))
_RNG = np.random.default_rng(11)
#: Each slot's random vector: a plus and a minus one.
_PLUS, _MINUS = _RNG.integers(0, SIZE, (2, WORD_SLOTS))


def _slots(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(51)).astype(np.int64)


def _gather_contexts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each slot's sum of the random vectors of neighbouring words, over a task's texts."""
    total = np.zeros(WORD_SLOTS * SIZE)
    for part in parts:
        for _, _, words in batches(part.column(0), MARKED):
            slots, rows = _slots(words), words.rows()
            together = rows[1:] == rows[:-1]
            left, right = slots[:-1][together], slots[1:][together]
            for word, beside in ((left, right), (right, left)):
                total += np.bincount(word * SIZE + _PLUS[beside], minlength=len(total))
                total -= np.bincount(word * SIZE + _MINUS[beside], minlength=len(total))
    columns = [pa.array(np.arange(WORD_SLOTS)), *map(pa.array, total.reshape(WORD_SLOTS, SIZE).T)]
    yield pa.RecordBatch.from_arrays(columns, ["slot", *(f"v{k}" for k in range(SIZE))])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all word slots from every text of docs."""
    names = [f"v{k}" for k in range(SIZE)]
    sums = (
        docs.select("text")
        .mapInArrow(_gather_contexts, ", ".join(["slot long", *(f"{v} double" for v in names)]))
        .groupBy("slot").agg(*(F.sum(v).alias(v) for v in names))
        .toArrow()  # WORD_SLOTS rows
    )
    vectors = np.zeros((WORD_SLOTS, SIZE), np.float32)
    if sums.num_rows:
        vectors[sums.column("slot").to_numpy()] = np.stack([sums.column(v).to_numpy() for v in names], 1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(words: Words, vectors: np.ndarray) -> np.ndarray:
    """Mean and mean square of each text's word vectors, how alike neighbours are, and its length on a log scale."""
    lengths = np.diff(words.bounds)
    result = np.zeros((len(lengths), 2 * SIZE + 2), np.float32)
    some = np.flatnonzero(lengths)
    if len(some):
        own, starts = vectors[_slots(words)], words.bounds[some]
        result[some, :SIZE] = np.add.reduceat(own, starts)
        result[some, SIZE:-2] = np.add.reduceat(own * own, starts)
        alike = np.append(np.einsum("ij,ij->i", own[:-1], own[1:]), 0)
        alike[words.bounds[some + 1] - 1] = 0
        result[some, -2] = np.add.reduceat(alike, starts)
        result[some, :-1] /= lengths[some, None]
    result[:, -1] = np.log1p(lengths) / 10
    return result


class Network(NamedTuple):
    shift: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        first, bias, second, last = self.layers
        return np.tanh((inputs - self.shift) / self.scale @ first + bias) @ second + last

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs) / self.temperature, -30, 30)))


def fit_network(inputs: np.ndarray, labels: np.ndarray, turns: int = 60) -> Network:
    """Fit by Adam on log loss with a fixed seed; a fifth is kept apart for the temperature."""
    rng, apart = np.random.default_rng(5), np.arange(len(labels)) % 5 == 0
    x, y = inputs[~apart].astype(float), labels[~apart].astype(float)
    shift, scale = x.mean(0), x.std(0) + 1e-3
    layers = [rng.normal(0, 0.1, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.1, HIDDEN), np.zeros(1)]
    means, squares, step = [0.0] * 4, [0.0] * 4, 0
    x = (x - shift) / scale
    for batch in (b for _ in range(turns) for b in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64))):
        hidden = np.tanh(x[batch] @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -30, 30))) - y[batch]) / len(batch)
        back = error[:, None] * layers[2] * (1 - hidden**2)
        step += 1
        for k, gradient in enumerate((x[batch].T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True))):
            gradient = gradient + 1e-4 * layers[k]
            means[k] = 0.9 * means[k] + 0.1 * gradient
            squares[k] = 0.999 * squares[k] + 0.001 * gradient**2
            layers[k] = layers[k] - 0.003 * means[k] / (1 - 0.9**step) / (np.sqrt(squares[k] / (1 - 0.999**step)) + 1e-8)
    network = Network(shift, scale, tuple(layers))
    logits, kept = network.logits(inputs[apart]), labels[apart]
    grid = np.geomspace(0.25, 8, 40)
    losses = [np.logaddexp(0, np.where(kept > 0, -logits, logits) / t).mean() for t in grid]
    return network._replace(temperature=float(grid[int(np.argmin(losses))]))


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, Network | None]:
    """(word vectors, network) from docs (doc_id, text) and labels (doc_id, quality).

    Only the folds that are not held out teach the network; without rows of both labels there is none.
    """
    vectors = word_vectors(docs)
    usable = labels.where((fold("doc_id", HELD_OUT_FOLDS) != HELD_OUT_FOLD) & F.col("quality").isin(0, 1))
    sample = usable.where(share("doc_id") < SAMPLE / max(1, usable.count())).select("doc_id", "quality")

    def pool(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first, last, words in batches(part.column(2), MARKED):
                own = [part.column(k).slice(first, last - first) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([*own, pa.array(pooled(words, vectors).tolist())], ["doc_id", "quality", "inputs"])

    rows = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # about SAMPLE rows
        .select("doc_id", F.col("quality").cast("int").alias("quality"), "text")
        .mapInArrow(pool, "doc_id long, quality int, inputs array<double>")
        .toPandas().sort_values("doc_id")
    )
    if rows["quality"].nunique() < 2:
        return vectors, None
    return vectors, fit_network(np.stack(rows["inputs"]), rows["quality"].to_numpy())


def score_quality(docs: DataFrame, vectors: np.ndarray, network: Network | None) -> DataFrame:
    """(doc_id, score, predicted) for each row of docs (doc_id, text).

    score is the probability of label 1 and predicted 1 from a half on.  A null or empty text is
    scored as one without words.  Without a network every score is a half.
    """

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first, last, words in batches(part.column(1), MARKED):
                found = network.scores(pooled(words, vectors)) if network else np.full(last - first, 0.5)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).slice(first, last - first), pa.array(found, pa.float64())], ["doc_id", "score"]
                )

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, vectors: np.ndarray, network: Network | None) -> DataFrame:
    """The rows of docs, with all their columns, whose text scores a half or more; without a network all rows."""
    if network is None:
        return docs
    text = docs.columns.index("text")

    def good(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first, last, words in batches(part.column(text), MARKED):
                yield part.slice(first, last - first).filter(pa.array(network.scores(pooled(words, vectors)) >= 0.5))

    return docs.mapInArrow(good, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents of a data folder, learning from the labels of two thirds of them."""
    docs = documents(spark, data_dir)
    found = score_quality(docs, *train(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    held_out = F.coalesce(fold("doc_id", HELD_OUT_FOLDS) == HELD_OUT_FOLD, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
