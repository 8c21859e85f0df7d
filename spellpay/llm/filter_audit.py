"""How text filters interact: what each would remove in every order, where they overlap, what they cost.

Each document fails or passes five filters.  Per source, the documents are counted by these
five outcomes, which is a 2x2x2x2x2 tensor; so are those of good quality and toxic ones.
Whatever an order of filters keeps or removes at a step is a contraction of the tensor that
selects pass, fail or all along each axis, so the documents are read once for all 120 orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellpay.llm.storage import documents, run_location, written
from spellpay.llm.text import slices
from spellpay.llm.text_statistics import characters, count_texts

FILTERS = "ABCDE"
#: A document under this many words fails A.
LEAST_WORDS = 50
#: One whose distinct words are below this percentage of its words fails B.
LEAST_DISTINCT = 65
#: One with more than this percentage of capital letters fails C.
MOST_UPPER = 5
#: One that holds any of these characters fails D.
SYMBOLS = characters("#$%&*|")

#: Each filter's place in each order, and the orders by name.
ORDERS = np.array(list(permutations(range(len(FILTERS)))))
ORDER_NAMES = ["".join(FILTERS[k] for k in order) for order in ORDERS]
PASS, FAIL, ALL = range(3)
_SELECT = np.array([[1, 0], [0, 1], [1, 1]])
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
RESULT = "part string, filter_order string, step int, " + ", ".join(f"{m} long" for m in MEASURES)


def _check_texts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, part, two text hashes, text) with the text replaced by the outcomes of A to D, one bit each."""
    for part in parts:
        for first, last in slices(part.column(4)):
            rows = part.slice(first, last - first)
            n = count_texts(rows.column(4), SYMBOLS)
            fails = (
                n["n_words"] < LEAST_WORDS,
                100 * n["n_distinct"] < LEAST_DISTINCT * n["n_words"],
                100 * n["n_upper"] > MOST_UPPER * n["n_chars"],
                n["n_symbols"] > 0,
            )
            outcome = sum(f.astype(np.int32) << (len(FILTERS) - 1 - k) for k, f in enumerate(fails))
            yield pa.RecordBatch.from_arrays([*rows.columns[:4], pa.array(outcome)], ["doc_id", "part", "text_a", "text_b", "outcome"])


def audit_orders(counts: np.ndarray) -> dict[str, np.ndarray]:
    """The measures (orders, steps) from three tensors: all documents, good ones and toxic ones."""
    # One contraction gives every choice of pass, fail or all along the five axes.
    chosen = np.einsum("mabcde,va,wb,xc,yd,ze->mvwxyz", counts, *[_SELECT] * len(FILTERS))
    steps = np.arange(len(FILTERS))
    place = np.argsort(ORDERS, axis=1)
    # For order o and step s, the selection along each axis: filters up to s pass, later ones take all.
    kept = np.where(place[:, None] <= steps[:, None], PASS, ALL)
    here = place[:, None] == steps[:, None]
    removed = np.where(here, FAIL, kept)
    alone = np.where(here, FAIL, PASS)
    whole = np.where(here, FAIL, ALL)

    def counted(measure: int, selection: np.ndarray) -> np.ndarray:
        return chosen[(measure, *np.moveaxis(selection, -1, 0))]

    gone = counted(0, removed)
    shapley = np.bincount(ORDERS.ravel(), gone.ravel(), len(FILTERS)).astype(np.int64)
    found = (
        counted(0, kept), gone, counted(0, whole) - gone, counted(0, alone), counted(1, removed), counted(2, removed), shapley[ORDERS]
    )
    return dict(zip(MEASURES, found, strict=True))


def _audit_part(rows: pd.DataFrame) -> pd.DataFrame:
    counts = np.zeros((3, 2 ** len(FILTERS)), np.int64)
    counts[:, rows["outcome"]] = rows[["docs", "good", "toxic"]].to_numpy().T
    found = audit_orders(counts.reshape(3, *[2] * len(FILTERS)))
    return pd.DataFrame({
        "part": rows["part"].iloc[0],
        "filter_order": np.repeat(ORDER_NAMES, len(FILTERS)),
        "step": np.tile(np.arange(1, len(FILTERS) + 1), len(ORDERS)),
        **{m: v.ravel() for m, v in found.items()},
    })


def audit_filters(docs: DataFrame, labels: DataFrame, location: str) -> DataFrame:
    """One row for each source (``part``), order of the filters and step, with these counts of documents.

    kept: left after the step; removed: by the step's filter; redundant: those that fail the filter
    but were removed before; unique_fails: those that fail no other filter; good_lost and toxic_lost: removed ones
    labelled so; shapley: what the filter removes, summed over all orders.

    docs needs ``doc_id``, ``text`` and ``source``, labels ``doc_id``, ``quality`` and ``toxic``.
    Filters A to D look at a text's words and characters; E fails copies, that is documents with the text
    of a smaller doc_id anywhere.  A null text is an empty one, a null source the empty name.  A
    document without an id is never a copy and has no labels; rows that share an id are no copies of
    each other, and one label for an id suffices.  Without documents there are no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.coalesce("source", F.lit("")).alias("part"),
            F.xxhash64(text).alias("text_a"),
            F.xxhash64(F.lit(1), text).alias("text_b"),
            "text",
        ).mapInArrow(_check_texts, "doc_id long, part string, text_a long, text_b long, outcome int"),
        f"{location}/outcomes",
    )
    # Joined by text and id together, so copies of one text don't meet in one task.
    originals = rows.groupBy("text_a", "text_b").agg(F.min("doc_id").alias("doc_id")).withColumn("original", F.lit(1))
    marked = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    copy = (F.col("doc_id").isNotNull() & F.col("original").isNull()).cast("int")
    counts = (
        rows.join(originals, ["doc_id", "text_a", "text_b"], "left")
        .join(marked, "doc_id", "left")
        .groupBy("part", (F.col("outcome") + copy).alias("outcome"))
        .agg(F.count(F.lit(1)).alias("docs"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")))
    )
    return counts.groupBy("part").applyInPandas(_audit_part, RESULT)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the filters over all documents of a data folder, with its labels."""
    return audit_filters(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"), run_location(spark, "filter_audit"))
