"""Corpus operators against brute-force versions and exact round trips, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
import tempfile
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from spellpay.llm import (
    chat_format,
    contamination,
    language_id,
    language_model,
    near_duplicates,
    personal_data,
    quality_classifier,
    source_mixture,
    token_files,
    weighted_fingerprints,
    word_packing,
)
from spellpay.llm.fm_index import FmIndex
from spellpay.llm.ngram_trie import EliasFano

LETTERS = random.Random(3)
VOCABULARY = ["".join(LETTERS.choices("abcdefgh", k=5)) for _ in range(300)]


def words(count: int, seed: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=count)


BASE = words(200, 1)
#: Null, empty, blank, short, non-ASCII, very long, equal and nearly equal texts.
TEXTS = {
    0: None, 1: "", 2: " \n\t", 3: "one", 4: "One", 5: "é Σας <|endoftext|>, x.", 6: " ".join(words(30_000, 2)),
    7: " ".join(BASE), 8: " ".join(BASE), 9: " ".join(BASE[:-8]), 10: " ".join(BASE[:100] + words(100, 5)), 11: "a b c d",
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, None if k == 3 else f"s{k % 3}", "clash") for k, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id string").repartition(3)


def location() -> str:
    return tempfile.mkdtemp(prefix="corpus-test-") + "/new"


def test_packing_round_trip():
    rng = np.random.default_rng(0)
    for values in ([], [0], [1] * 100, rng.integers(0, 70_000, 5000), [2**64 - 1, 5, 2**60, 2**60 - 1]):
        values = np.array(values, np.uint64)
        assert (word_packing.unpack(*word_packing.pack(values), len(values)) == values).all()


def test_token_files_round_trip(spark, docs):
    definition, path = token_files.tokenizer_text(), location()
    token_files.write_token_files(docs, path, definition, 2)
    tokenizer, start = Tokenizer.from_str(definition), 0
    for row in sorted(token_files.read_token_files(spark, path).collect()):
        assert row["ids"] == tokenizer.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert row["start"] == start
        start += row["n_tokens"]
    token_files.write_token_files(docs.limit(0), empty := location(), definition, 2)
    assert token_files.read_token_files(spark, empty).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_agrees_with_tokenizer(name):
    texts = [
        None, "", " a  b\n\n", "É Σας İstanbul ŒUVRE ǅ ſt ẞ K Å naïve!!! don't it's, 3.5% x... <|endoftext|>. ЙОГ",
        "a\tb c d\u0301 \u0301x ﬁ ½ 東京。 \ufb2aa", "'s! ''. -- ,, Don't. DON'T", " ".join(words(3000, 6)),
    ]
    definition = token_files.tokenizer_text(name=name)
    encoder, tokenizer = token_files.WordEncoder(definition), Tokenizer.from_str(definition)
    encoder.KNOWN_WORDS = 20
    for _ in range(2):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
        assert found == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_near_duplicates(docs):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(docs, location()).collect()}
    assert {k: v[1] for k, v in found.items()} == {k: {4: 3, 8: 7, 9: 7}.get(k, k) for k in TEXTS}
    assert [found[k][0] for k in (0, 1, 2, 3, 11)] == [0, 0, 0, 1, 1]
    assert near_duplicates.near_duplicates(docs.limit(0), location()).count() == 0


def test_links_reach_through_chains():
    sets = [np.arange(k, k + 100, dtype=np.uint64) * np.uint64(2**40 + 12345) for k in range(0, 100, 10)]
    assert near_duplicates.linked_groups(sets).tolist() == [0] * 10
    assert near_duplicates.linked_groups([sets[0], sets[5]]).tolist() == [0, 1]


def test_fm_index_finds_all_places():
    text = np.random.default_rng(1).integers(1, 4, 300)
    index, patterns = FmIndex(text), np.array([[0, 0, 1], [3, 2, 1], [0, 3, 3], [0, 0, 9]])
    for pattern, first, end in zip(patterns, *index.search(patterns), strict=True):
        sought = pattern[pattern > 0]
        expected = [i for i in range(len(text)) if text[i : i + len(sought)].tolist() == sought.tolist()]
        assert sorted(index.locate(np.arange(first, end)).tolist()) == expected


def test_contamination(spark, docs):
    passage = " ".join(BASE[20:40]).upper()
    items = spark.createDataFrame([(1, passage), (2, "B, c"), (3, None), (4, "absent words")], "item_id long, text string")
    found = {r["doc_id"]: r for r in contamination.find_contamination(docs, items).collect()}
    assert {k for k, r in found.items() if r["contaminated"]} == {7, 8, 9, 10, 11}
    assert found[7]["items"] == ["1"] and found[7]["n_hit"] == 20 and tuple(found[7]["spans"][0]) == (20, 40)
    assert found[11]["items"] == ["2"] and found[11]["n_hit"] == 2 and found[0]["n_words"] == 0


def test_mixture_fills_budgets(docs):
    found = source_mixture.mix_sources(docs, location()).toPandas()
    assert len(found) == len(TEXTS) and (found["taken"] <= 3 * found["size"]).all()
    lengths, counts = np.array([3, 5, 7]), np.array([4, 2, 1])
    for budget in range(30):
        taken = source_mixture.fill(lengths, counts, budget)
        sums = {3 * a + 5 * b + 7 * c for a in range(5) for b in range(3) for c in range(2)}
        assert (taken <= counts).all() and (taken * lengths).sum() == max(s for s in sums if s <= budget)


def test_elias_fano():
    values = np.sort(np.random.default_rng(2).integers(0, 10**6, 500))
    coded, sought = EliasFano.of(values), np.arange(0, 1_100_000, 997)
    assert (coded[np.arange(500)] == values).all()
    assert (coded.successor(sought) == np.searchsorted(values, sought)).all()


def test_language_model(docs):
    found = {r["doc_id"]: r for r in language_model.score_documents(docs, location()).collect()}
    assert {k: r["n_tokens"] for k, r in found.items()} == {k: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) + 1 for k, t in TEXTS.items()}
    assert found[7]["score"] == pytest.approx(found[8]["score"]) and all(r["score"] < 0 for r in found.values())


def test_language_model_keeps_rare_words_and_ngrams(docs, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_BYTES", 20_000, raising=False)
    found = {r["doc_id"]: r for r in language_model.score_documents(docs, location()).collect()}
    texts = {k: ["<", *re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), t or "")), ">"] for k, t in TEXTS.items()}
    learned = [texts[k] for k, r in found.items() if not r["held_out"]]
    grams = {n: Counter(tuple(t[i : i + n]) for t in learned for i in range(len(t) - n + 1)) for n in (1, 2, 3)}
    contexts = {n: Counter() for n in (2, 3)}
    followers = {n: Counter(gram[:-1] for gram in grams[n]) for n in (2, 3)}
    for n in (2, 3):
        for gram, count in grams[n].items():
            contexts[n][gram[:-1]] += count
    tokens = sum(len(t) - 1 for t in learned)

    def probability(gram):
        if len(gram) == 1:
            return (grams[1][gram] + 0.1) / (tokens + 0.1 * len(grams[1]))
        lower, context = probability(gram[1:]), contexts[len(gram)][gram[:-1]]
        return (max(grams[len(gram)][gram] - 0.5, 0) + 0.5 * followers[len(gram)][gram[:-1]] * lower) / context if context else lower

    for k, text in texts.items():
        expected = sum(np.log10(probability(tuple(text[max(0, i - 2) : i + 1]))) for i in range(1, len(text)))
        assert found[k]["score"] == pytest.approx(expected, rel=1e-6), k
        assert found[k]["train_tokens"] == tokens


def test_fingerprints_estimate_jaccard(docs):
    prints = {r["doc_id"]: r["samples"] for r in weighted_fingerprints.fingerprints(docs, ("doc_id",), 256).collect()}
    assert prints[7] == prints[8] and prints[0] == prints[1] == [] and len(prints[6]) == 256
    same = np.mean([a == b for a, b in zip(prints[7], prints[10], strict=True)])
    a, b = (np.array([t.split().count(w) for w in VOCABULARY]) for t in (TEXTS[7], TEXTS[10]))
    assert abs(same - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.12


def test_personal_data_patterns():
    text = "a.b@c.de, 300.1.1.1 10.0.0.1 or 4111 1111 1111 1111 and +1 (415) 555-2671"
    assert [text[a:b] for _, a, b in personal_data.plain_spans(text)] == ["a.b@c.de", "10.0.0.1", "4111 1111 1111 1111", "+1 (415) 555-2671"]
    assert personal_data.plain_spans("1" * 50_000 + "x" * 50_000) == []
    assert personal_data.reconcile([("ip", 0, 5), ("ip", 3, 12), ("card", 12, 14)]) == [("ip", 3, 12), ("card", 12, 14)]


def test_personal_data_tagger_learns(spark):
    rng = random.Random(4)
    rows = [(k, f"{' '.join(words(6, k))} +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} {' '.join(words(6, -k))}") for k in range(300)]
    tagger = personal_data.train(spark.createDataFrame(rows, "doc_id long, text string"))
    held_out = [f"{' '.join(words(5, 900 + k))} (415) 555-{1000 + k} {words(1, k)[0]}" for k in range(40)]
    found = [spans for _, spans in personal_data.all_spans(held_out, tagger)]
    assert sum(any(kind == "phone" for kind, _, _ in spans) for spans in found) >= 30
    assert personal_data.train(spark.createDataFrame([(1, None)], "doc_id long, text string")) is None


def test_chat_round_trip(spark):
    texts = ["\\### Assistant: </turn> ok", "", None, "\\\\<turn> é", "<|endoftext|>"]
    assert all(chat_format.unescape(chat_format.escape(t or "")) == (t or "") for t in texts)
    turns = spark.createDataFrame(
        [(k % 2, k, role, t) for k, t in enumerate(texts) for role in ("assistant",)], "conv_id long, turn long, role string, text string"
    )
    found = {r["conv_id"]: r for r in chat_format.format_conversations(turns, token_files.tokenizer_text(name="byte_bpe_50k.json"), location()).collect()}
    assert {k: (r["n_turns"], r["loss_chars"]) for k, r in found.items()} == {
        0: (3, len(texts[0]) + len(texts[4])), 1: (2, len(texts[3]))
    }


def test_language_identification(spark, docs):
    kinds = {"xx": "abcde", "yy": "pqrst"}
    rows = [(k, "".join(random.Random(k).choices(kinds[lang] + " ", k=60)), lang) for k in range(200) for lang in [["xx", "yy"][k % 2]]]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "abcd ecba"), (2, "pqrs tsrq"), (3, "12 + 3"), (4, None)], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language_id.identify(asked, model).collect()} == {1: "xx", 2: "yy", 3: "und", 4: "und"}
    assert {r["lang_pred"] for r in language_id.identify(docs, None).collect()} == {"und"}


def test_quality_classifier(spark):
    rows = [(k, " ".join(words(40, k)) if k % 2 else " | ".join(words(40, k)), k % 2) for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = quality_classifier.score_quality(table, *quality_classifier.train(table.drop("quality"), table.drop("text"))).toPandas()
    assert (scored["predicted"] == scored["doc_id"] % 2).mean() > 0.95
    vectors, network = quality_classifier.train(table.drop("quality"), table.drop("text").limit(0))
    assert network is None and quality_classifier.pooled(quality_classifier.Words(np.zeros(0, np.uint64), np.zeros(2, int)), vectors).shape[0] == 1
