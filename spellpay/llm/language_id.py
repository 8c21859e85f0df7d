"""Language identification by sparse multinomial logistic regression on character n-grams.

Runs of one to three characters are hashed to features, weighted by TF-IDF.  Document frequencies
come from all training documents; the weights are fitted by follow-the-regularised-leader with
an elastic-net penalty on a bounded sample of them, and a temperature then calibrates the
probabilities on a part of the sample that was kept apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellpay.llm.storage import documents, fold, share
from spellpay.llm.text import slices, utf8

FEATURES, LONGEST = 1 << 14, 3
#: Texts featured together.
ROWS = 256
#: Documents that weights are fitted on, about, with as many of each language; their features are held in memory.
SAMPLE = 3200
HELD_OUT_FOLDS = 5
UNDETERMINED = "und"

#: ASCII letters in lower case, everything else in ASCII as a space.
_LETTERS = np.full(128, ord(" "), np.uint32)
for _case in (ord("a"), ord("A")):
    _LETTERS[_case : _case + 26] = np.arange(ord("a"), ord("z") + 1)


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first byte, code point) of each character of UTF-8 bytes."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    points = data[at].astype(np.uint32)
    wide = np.flatnonzero(points >= 0xC0)
    more = 1 + (points[wide] >= 0xE0) + (points[wide] >= 0xF0)
    values = points[wide] & (0x3F >> more).astype(np.uint32)
    for step in range(1, 4):
        longer = more >= step
        following = data[np.minimum(at[wide[longer]] + step, len(data) - 1)] & 0x3F
        values[longer] = values[longer] << np.uint32(6) | following
    points[wide] = values
    return at, points


def counts(texts: pa.Array) -> np.ndarray:
    """(rows, FEATURES) counts of hashed n-grams."""
    data, bounds = utf8(texts)
    at, codes = code_points(data)
    plain = codes < len(_LETTERS)
    codes[plain] = _LETTERS[codes[plain]]
    rows = np.searchsorted(bounds, at, "right") - 1
    found, grams = np.zeros(len(texts) * FEATURES, np.int64), np.zeros(len(codes), np.uint32)
    for size in range(1, LONGEST + 1):
        n = len(codes) - size + 1
        if n <= 0:
            break
        grams = grams[:n] * np.uint32(16777619) + codes[size - 1 :]
        slots = (grams + np.uint32(size)) * np.uint32(2654435761) >> np.uint32(18)
        inside = rows[:n] == rows[size - 1 :]
        found += np.bincount((rows[:n] * FEATURES + slots)[inside], minlength=len(found))
    return found.reshape(len(texts), FEATURES)


def featured(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, counts) of a column of any size in blocks of bounded size."""
    for first, last in slices(texts):
        for at in range(first, last, ROWS):
            yield at, counts(texts.slice(at, min(ROWS, last - at)))


class Model(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def inputs(self, found: np.ndarray) -> np.ndarray:
        """Unit vectors of square-root counts times inverse document frequency."""
        weighted = np.sqrt(found, dtype=np.float32) * self.idf
        return weighted / np.maximum(np.sqrt(np.einsum("ij,ij->i", weighted, weighted)), 1e-9)[:, None]

    def probabilities(self, found: np.ndarray) -> np.ndarray:
        return softmax(self.inputs(found) @ self.weights / self.temperature)


def softmax(values: np.ndarray) -> np.ndarray:
    values = np.exp(values - values.max(1, keepdims=True))
    return values / values.sum(1, keepdims=True)


def fit_weights(
    inputs: np.ndarray, labels: np.ndarray, rows: np.ndarray, kinds: int, rate: float = 1.0, sparse: float = 0.02, ridge: float = 0.01, turns: int = 4
) -> np.ndarray:
    """Follow the regularised leader over these rows of inputs: weights whose gradients stay small are exactly zero."""
    lead, squares = np.zeros((inputs.shape[1], kinds)), np.zeros((inputs.shape[1], kinds))
    weights, rng = np.zeros_like(lead), np.random.default_rng(0)
    for batch in (b for _ in range(turns) for b in np.array_split(rng.permutation(rows), max(1, len(rows) // 32))):
        errors = softmax(inputs[batch] @ weights)
        errors[np.arange(len(batch)), labels[batch]] -= 1
        gradient = inputs[batch].T @ errors
        grown = squares + gradient**2
        lead += gradient - (np.sqrt(grown) - np.sqrt(squares)) / rate * weights
        squares = grown
        shrunk = np.sign(lead) * np.maximum(np.abs(lead) - sparse, 0)
        weights = -shrunk / ((1 + np.sqrt(squares)) / rate + ridge)
    return weights


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of logits, from a fixed grid, with the least log loss."""
    grid = np.geomspace(0.05, 5, 60)
    losses = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(losses))]) if len(labels) else 1.0


def _document_frequencies(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, texts = np.zeros(FEATURES, np.int64), 0
    for part in parts:
        for _, found in featured(part.column(0)):
            total += np.count_nonzero(found, axis=0)
            texts += len(found)
    kept = np.append(total, texts)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(kept)], ["feature", "texts"])


def train(labelled: DataFrame) -> Model | None:
    """Fit a model to rows (doc_id, text, lang); None if no row has a text and a language."""
    labelled = labelled.where("text is not null and lang is not null")
    rows = labelled.groupBy("lang").count().collect()  # one row for each language
    if not rows:
        return None
    languages, idf = sorted(r["lang"] for r in rows), np.zeros(FEATURES + 1)
    for feature, texts in (
        labelled.select("text").mapInArrow(_document_frequencies, "feature long, texts long")
        .groupBy("feature").agg(F.sum("texts")).collect()
    ):
        idf[feature] = texts
    idf = (np.log((1 + idf[-1]) / (1 + idf[:-1])) + 1).astype(np.float32)
    wanted = F.create_map(*(F.lit(x) for r in rows for x in (r["lang"], SAMPLE / len(rows) / r["count"])))
    sample = labelled.where(share("doc_id") < wanted[F.col("lang")]).select("doc_id", "lang", "text").toArrow().sort_by("doc_id").combine_chunks()
    model = Model(languages, idf, np.zeros((FEATURES, len(languages))), 1.0)
    inputs = np.zeros((sample.num_rows, FEATURES), np.float32)
    for first, found in featured(sample.column("text").combine_chunks()):
        inputs[first : first + len(found)] = model.inputs(found)
    labels = np.searchsorted(languages, sample.column("lang").to_pylist()) if len(inputs) else np.zeros(0, int)
    apart = np.arange(len(labels)) % 5 == 0
    weights = fit_weights(inputs, labels, np.flatnonzero(~apart), len(languages))
    return model._replace(weights=weights.astype(np.float32), temperature=fit_temperature(inputs[apart] @ weights, labels[apart]))


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of docs (doc_id, text).

    A text that is null or has no letter, and every text if there is no model, is undetermined
    with a score of 0.  Otherwise score is the calibrated probability of the language.
    """

    def predict(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first, found in featured(part.column(1)):
                texts = part.column(1).slice(first, len(found)).to_pylist()
                lettered = [model is not None and any(map(str.isalpha, text or "")) for text in texts]
                names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
                if model is not None:
                    chances = model.probabilities(found)
                    names = [model.languages[k] if ok else UNDETERMINED for k, ok in zip(chances.argmax(1), lettered, strict=True)]
                    scores = np.where(lettered, np.minimum(chances.max(1), 1.0), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).slice(first, len(found)), pa.array(names), pa.array(scores, pa.float64())],
                    ["doc_id", "lang_pred", "score"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of all documents of a data folder, learning from four fifths of them."""
    docs, held_out = documents(spark, data_dir), F.coalesce(fold("doc_id", HELD_OUT_FOLDS) == 0, F.lit(True))
    found = identify(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
