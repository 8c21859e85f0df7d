"""Corpus operators against plain-Python versions of what they return, on rows made up for the tests.

Every table holds null, empty and repeated texts, and columns named like those of the results.
"""

from __future__ import annotations

import hashlib
import random
import re
import tempfile
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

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
)

DOCS = "doc_id long, text string, source string, size string, spans string, component string, id string, n_words string"
ODD_TEXTS = [None, "", " \n\t ", "one", "One", "é", " ", "x" * 100_000]


def location() -> str:
    return tempfile.mkdtemp(prefix="definition-test-") + "/new"


def table(spark, texts, sources=(None,)):
    rows = [(k, t, sources[k % len(sources)], *["clash"] * 5) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda found: found[0].lower(), text or "")


def check_digit_right(number: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(number))):
        total += digit if place % 2 == 0 else sum(divmod(2 * digit, 10))
    return total % 10 == 0


def spans_by_pattern(text: str) -> list[tuple[str, int, int]]:
    def digits(found: str) -> str:
        return re.sub("[^0-9]", "", found)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(part) <= 255 for part in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 13 <= len(digits(x)) <= 19 and check_digit_right(digits(x))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, right) in kinds.items() for m in re.finditer(pattern, text) if right(m[0])]


def test_personal_data_patterns(spark):
    rng = random.Random(1)
    parts = ["a", "@", ".", "-", " ", "+", "(", ")", "1", "25", "255", "256", "0", "é", "٣", "4111 1111 1111 1111", "10.0.0.1", "a.b@c-d.ef", "+44 20 7946 0000"]
    texts = ODD_TEXTS[:-1] + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(3000)]
    found = personal_data.find_personal_data(table(spark, texts + texts[:9]), None).collect()
    assert len(found) == len(texts) + 9
    for row in found:
        text = (texts + texts[:9])[row["doc_id"]] or ""
        assert [tuple(s) for s in row["plain"]] == spans_by_pattern(text), text
        assert row["spans"] == row["plain"]


def personal_text(rng: random.Random) -> str:
    """Words around one made-up address or number of each kind, in random order."""
    card = "4" + "".join(rng.choices("0123456789", k=14))
    card += next(d for d in "0123456789" if check_digit_right(card + d))
    found = [
        f"{rng.choice(['ann', 'bo', 'kim'])}.{rng.randrange(99)}@mail{rng.randrange(9)}.example.com",
        ".".join(str(rng.randrange(256)) for _ in range(4)),
        card,
        f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}",
    ]
    rng.shuffle(found)
    # A number beside another would make one longer number for the patterns.
    return " ".join(word for one in found for word in (*rng.choices(["the", "of", "call", "or", "12", "3.5", "year"], k=8), "to", one, "and"))


def test_tagger_finds_forms_that_patterns_miss(spark):
    rng = random.Random(7)
    tagger = personal_data.train(table(spark, ODD_TEXTS + [personal_text(rng) for _ in range(400)]))
    asked = [personal_text(rng) for _ in range(100)]
    changed = [personal_data.rewritten(text, personal_data.plain_spans(text)) for text in asked]
    assert all(text[s[1] : s[2]].count("@") == (s[0] == "email") for text, own in changed for s in own)
    missed = [set(own) - set(personal_data.plain_spans(text)) for text, own in changed]
    found = [set(spans) for _, spans in personal_data.all_spans([text for text, _ in changed], tagger)]
    for kind in personal_data.KINDS:
        sought = [{s for s in own if s[0] == kind} for own in missed]
        assert sum(map(len, sought)) >= 90
        assert sum(len(a & b) for a, b in zip(sought, found, strict=True)) >= 0.8 * sum(map(len, sought)), kind
    untouched = list(personal_data.all_spans(asked, tagger))
    assert sum(len(spans) - len(plain) for plain, spans in untouched) <= 4


def targets_by_definition(sizes: dict[str | None, int], weights=(1, 2, 3)) -> dict[str | None, float]:
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % 3] for k, s in enumerate(ordered)}
    held: set = set()
    while True:
        free = [s for s in ordered if s not in held]
        left = sum(sizes.values()) - 3 * sum(sizes[s] for s in held)
        target = {s: 3.0 * sizes[s] for s in held} | {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s for s in free if target[s] > 3 * sizes[s]}
        if not above:
            return target
        held |= above


def test_mixture_meets_targets(spark):
    rng = random.Random(2)
    sources = ["big"] * 12 + ["a", "É", "z", None]
    texts = ODD_TEXTS + [" ".join(["w"] * rng.choice([1, 2, 3, 7, 50, 400])) for _ in range(900)]
    docs = table(spark, texts, sources)
    found = source_mixture.mix_sources(docs, location()).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(len(texts)))
    size = {k: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, t in enumerate(texts)}
    whole, taken = Counter(), Counter()
    for row in found:
        source = sources[row["doc_id"] % len(sources)]
        whole[source] += size[row["doc_id"]]
        taken[source] += row["taken"]
        assert row["size"] == size[row["doc_id"]] and row["taken"] in {row["size"] * k for k in range(4)}
    expected = targets_by_definition(whole)
    for row in found:
        source = sources[row["doc_id"] % len(sources)]
        assert row["target"] == pytest.approx(expected[source]) and row["source_size"] == whole[source]
    assert all(abs(taken[s] - expected[s]) <= 1 for s in expected)
    assert sorted(source_mixture.mix_sources(docs.repartition(5), location()).collect()) == sorted(found)


def test_contamination_marks_words_of_phrases(spark, monkeypatch):
    rng = random.Random(3)
    items = {str(k): " ".join(rng.choices("abcde", k=rng.choice([0, 1, 3, 12, 13, 14, 40]))) for k in range(30)}
    items |= {"none": None, "again": items["29"]}
    texts = ODD_TEXTS + [
        ", ".join(rng.choices("abcdefgh", k=rng.randint(0, 30)) + items[str(rng.randrange(30))].upper().split() + rng.choices("fgh", k=rng.randint(0, 90)))
        for _ in range(150)
    ]
    docs = table(spark, texts)
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))

    def expected(text):
        own, hit, names = words(text), set(), set()
        for name, item in items.items():
            phrase = words(item)
            width = min(13, len(phrase))
            sought = {tuple(phrase[k : k + width]) for k in range(len(phrase) - width + 1)} if phrase else set()
            for at in range(len(own) - width + 1):
                if tuple(own[at : at + width]) in sought:
                    hit.update(range(at, at + width))
                    names.add(name)
        return len(own), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(own)

    for most in (contamination.PHRASE_BYTES, 300):
        monkeypatch.setattr(contamination, "PHRASE_BYTES", most)
        found = contamination.find_contamination(docs, benchmark).collect()
        assert len(found) == len(texts)
        for row in found:
            assert (row["n_words"], row["n_hit"], row["items"], row["contaminated"]) == expected(texts[row["doc_id"]]), texts[row["doc_id"]]


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 400])
def test_near_duplicates_link_what_is_alike(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    rng = random.Random(4)
    names = [f"w{k}" for k in range(500)]
    texts = list(ODD_TEXTS)
    for _ in range(25):
        base = rng.choices(names, k=rng.choice([4, 5, 6, 30, 120]))
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(names)
            texts.append("  ".join(copy) if rng.random() < 0.5 else " ".join(copy).upper())

    def shingles(text):
        own = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        return {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()

    sets = [shingles(text) for text in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(table(spark, texts), location()).collect()}
    assert {k: r["component_id"] for k, r in found.items()} == dict(enumerate(group))
    assert all(r["n_shingles"] == len(sets[k]) and r["kept"] == (group[k] == k) for k, r in found.items())


def test_chats_are_read_back_whole(spark):
    # Made-up turns that look like the template's own marks.
    texts = ["\\### Assistant: </turn> ok", "", None, "\\\\ </turn>\n", "<|endoftext|> é", "a" * 50_000]
    roles = ["user", "assistant", None, "system"]
    rng = random.Random(5)
    turns = [(conv, turn, rng.choice(roles), rng.choice(texts), "clash") for conv in range(40) for turn in range(rng.randint(1, 9))]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, ids string").repartition(4)
    found = chat_format.format_conversations(rows, token_files.tokenizer_text(name="byte_bpe_50k.json"), location()).collect()
    assert len(found) == 40
    for row in found:
        own = [(role or "", text or "") for conv, _, role, text, _ in turns if conv == row["conv_id"]]
        learned = "".join(text for role, text in own if role == "assistant")
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
        assert (row["n_turns"], row["loss_chars"]) == (len(own), len(learned))


def test_quality_is_learned_from_other_documents(spark):
    rng = random.Random(6)
    kinds = [[f"{c}{k}" for k in range(60)] for c in "uv"]
    texts = [" ".join(rng.choices(kinds[k % 2] + ["and", "of"], k=60)) for k in range(600)] + ODD_TEXTS
    docs = table(spark, texts)
    labels = spark.range(600).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("quality"))
    apart = quality_classifier.fold("doc_id", quality_classifier.HELD_OUT_FOLDS) == quality_classifier.HELD_OUT_FOLD
    turned = labels.withColumn("quality", F.when(apart, 1 - F.col("quality")).otherwise(F.col("quality")))
    scored = [
        {r["doc_id"]: r["score"] for r in quality_classifier.score_quality(docs, *quality_classifier.train(docs, given)).collect()}
        for given in (labels, turned)
    ]
    assert scored[0] == pytest.approx(scored[1]) and len(scored[0]) == len(texts)
    held_out = [r["doc_id"] for r in labels.where(apart).collect()]
    assert sum((scored[0][k] >= 0.5) == k % 2 for k in held_out) >= 0.95 * len(held_out)
    assert all(0 <= score <= 1 for score in scored[0].values())


def test_empty_tables(spark):
    docs = table(spark, ["a"]).limit(0)
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    turns = docs.select(F.col("doc_id").alias("conv_id"), F.lit(1).alias("turn"), F.lit("user").alias("role"), "text")
    items = docs.select(F.col("doc_id").alias("item_id"), "text")
    results = [
        personal_data.find_personal_data(docs, personal_data.train(docs)),
        source_mixture.mix_sources(docs, location()),
        contamination.find_contamination(docs, items),
        language_model.score_documents(docs, location()),
        weighted_fingerprints.fingerprints(docs, ("doc_id",), 16),
        language_id.identify(docs, language_id.train(docs.withColumn("lang", F.lit("en")))),
        chat_format.format_conversations(turns, token_files.tokenizer_text(name="byte_bpe_50k.json"), location()),
        quality_classifier.score_quality(docs, *quality_classifier.train(docs, labels)),
    ]
    assert [df.count() for df in results] == [0] * len(results)
    assert {r["contaminated"] for r in contamination.find_contamination(table(spark, ["a b", None]), items).collect()} == {False}
