"""The corpus pipeline's stages keep exactly the right rows, also without usable ids, on rows made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from spellpay.llm import contamination

RANDOM = random.Random(8)


def text(words: int, mark: str = "") -> str:
    return " ".join("".join(RANDOM.choices("abcdefghij", k=5)) + mark for _ in range(words))


PASSAGE, COPIED = text(40), text(80)
#: (doc_id, text, source, copy): ids are missing or repeated, and column names are those that stages use inside.
ROWS = [
    (None, COPIED, "a", "1"), (None, text(80), "a", "2"), (5, COPIED, "b", "3"), (5, text(80), "b", "4"), (5, f"{text(30)} {PASSAGE}", "a", "5"),
    (None, PASSAGE, None, "6"), (7, None, "b", "7"), (8, None, "b", "8"), (None, "", "a", "9"), (9, text(60), "a", "10"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([("q1", PASSAGE)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    labelled = [(k, text(60, "#" if k % 2 else ""), k % 2 == 0) for k in range(100, 400)]
    spark.createDataFrame([(k, int(good), 0) for k, _, good in labelled], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, [(k, t, "a", str(k)) for k, t, _ in labelled]


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, copy string").repartition(3)


def kept(frame) -> list[str]:
    return sorted((r["copy"] for r in frame.collect()), key=int)


def test_stages_keep_the_right_rows(spark, folder):
    path, labelled = folder
    docs = table(spark, ROWS)
    without_copies = kept(corpus_pipeline.drop_copies(spark, docs, path))
    assert without_copies in (["1", *map(str, (2, 4, 5, 6, 7, 8, 9, 10))], [*map(str, (2, 3, 4, 5, 6, 7, 8, 9, 10))])
    assert kept(corpus_pipeline.drop_contaminated(spark, docs, path)) == [*map(str, (1, 2, 3, 4, 7, 8, 9, 10))]
    mixed = corpus_pipeline.mix_sources(spark, docs, path)
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= set(ROWS)
    assert all(kept(mixed).count(str(k)) <= 3 for k in range(1, 11)) and mixed.count() >= 7
    good = corpus_pipeline.drop_low_quality(spark, table(spark, labelled + [(None, labelled[0][1], None, "1"), (None, labelled[1][1], None, "2")]), path)
    assert kept(good) == ["1", *(str(k) for k in range(100, 400, 2))]


def test_unique_ids_leave_the_smallest_of_a_group(spark, folder):
    docs = table(spark, [(4, COPIED, "a", "4"), (2, COPIED, "a", "2"), (3, COPIED.upper(), "a", "3")])
    assert kept(corpus_pipeline.drop_copies(spark, docs, folder[0])) == ["2"]


def test_empty_documents(spark, folder):
    docs = table(spark, ROWS).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder[0]).count() == 0


def test_a_benchmark_searched_in_parts_gives_the_same_rows(spark, monkeypatch):
    items = spark.createDataFrame([(f"q{k}", text(20)) for k in range(12)] + [("q3", "one two"), (None, "three")], "item_id string, text string")
    passages = [r["text"] for r in items.collect()]
    rows = [(k % 5 or None, f"{text(9)} {passages[k % 14]} {passages[(k + 3) % 14]} {text(k)}", "a", "") for k in range(30)]
    docs = table(spark, rows + rows[:6] + [(1, None, "a", ""), (2, "", "a", "")])
    whole = sorted(map(str, contamination.find_contamination(docs, items).collect()))
    monkeypatch.setattr(contamination, "PHRASE_BYTES", 600)
    merged = contamination.find_contamination(docs, items)
    found = merged.collect()
    assert len(merged.schema) == 6 and len(found) == len(whole) == 38

    def hits(row):  # neighbouring spans of different parts are not joined
        return row["doc_id"], row["n_words"], row["n_hit"], row["items"], row["contaminated"]

    monkeypatch.undo()
    assert sorted(map(str, map(hits, found))) == sorted(map(str, map(hits, contamination.find_contamination(docs, items).collect())))
