"""Keep or drop documents by statistics of their texts: two fixed rules and boosted trees.

The trees are fitted to a bounded sample of labelled documents.  More symbols, repeated lines
or repeated words can only lower a document's score, whatever the sample says.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellpay.llm.boosted_trees import Trees, fit_trees
from spellpay.llm.storage import documents, share
from spellpay.llm.text import slices
from spellpay.llm.text_statistics import characters, count_texts

SYMBOLS = characters("#*$%&|<>")
#: A document of fewer words is dropped.
LEAST_WORDS = 50
#: So is one of whose words more than this percentage lie in repeated windows of three.
MOST_REPEATED = 50
#: Labelled documents that the trees are fitted to, about.
SAMPLE = 12_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the trees see, and whether it may only raise (1) or lower (-1) the score.
INPUTS = {
    "log_words": 0, "letters_per_word": 0, "distinct": 0, "words_per_line": 0, "upper": 0, "digits": 0, "punctuation": 0,
    "symbols": -1, "repeated_lines": -1, "repeated_words": -1,
}


def _inputs(n: dict[str, np.ndarray]) -> np.ndarray:
    words, chars, lines = (np.maximum(n[k], 1) for k in ("n_words", "n_chars", "n_lines"))
    return np.stack([
        np.log1p(n["n_words"]), n["word_chars"] / words, n["n_distinct"] / words, n["n_words"] / lines,
        n["n_upper"] / chars, n["n_digits"] / chars, n["n_punctuation"] / chars,
        n["n_symbols"] / chars, n["n_dup_lines"] / lines, n["n_repeat_words"] / words,
    ], 1)


def _counted(parts: Iterator[pa.RecordBatch], text: int) -> Iterator[tuple[pa.RecordBatch, dict[str, np.ndarray]]]:
    for part in parts:
        for first, last in slices(part.column(text)):
            rows = part.slice(first, last - first)
            yield rows, count_texts(rows.column(text), SYMBOLS)


def train(docs: DataFrame, labels: DataFrame) -> Trees | None:
    """Trees that score quality, from docs (doc_id, text) and labels (doc_id, quality).

    About SAMPLE labelled documents are used; without rows of both labels there is nothing to learn.
    """
    usable = labels.where(F.col("quality").isin(0, 1))
    sample = usable.where(share("doc_id") < SAMPLE / max(1, usable.count())).select("doc_id", F.col("quality").cast("int").alias("quality"))

    def measure(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, n in _counted(parts, 2):
            yield pa.RecordBatch.from_arrays([*rows.columns[:2], pa.array(list(_inputs(n)), pa.list_(pa.float64()))], ["doc_id", "quality", "inputs"])

    rows = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # about SAMPLE rows
        .select(F.col("doc_id").cast("long").alias("doc_id"), "quality", "text")
        .mapInArrow(measure, "doc_id long, quality int, inputs array<double>")
        .toPandas().sort_values("doc_id")
    )
    if rows["quality"].nunique() < 2:
        return None
    return fit_trees(np.stack(rows["inputs"]), rows["quality"].to_numpy(), np.array(list(INPUTS.values())))


def apply_rules(docs: DataFrame, trees: Trees | None) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, score, kept) for each row of docs.

    docs needs ``doc_id`` and ``text``.  Counts are of words, characters in words, symbols, lines that
    repeat an earlier one, and words in windows of three that occur more than once.  base_failed tells that a fixed
    rule drops the document; kept is false then, else the trees' score must be a half or more.  A null or empty text has
    no words and fails.  Without trees only the fixed rules count, and every score is a half.
    """

    def check(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, n in _counted(parts, 1):
            failed = (n["n_words"] < LEAST_WORDS) | (100 * n["n_repeat_words"] > MOST_REPEATED * n["n_words"])
            scores = trees.scores(_inputs(n)) if trees else np.full(len(failed), 0.5)
            kept = ~failed & (scores >= 0.5)
            columns = [rows.column(0), *(pa.array(n[c], pa.int64()) for c in COUNTS), *map(pa.array, (failed, scores, kept))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS, "base_failed", "score", "kept"])

    counts = ", ".join(f"{c} long" for c in COUNTS)
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return found.mapInArrow(check, f"doc_id long, {counts}, base_failed boolean, score double, kept boolean")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rules to all documents of a data folder, learning from its labels."""
    docs = documents(spark, data_dir)
    return apply_rules(docs, train(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
