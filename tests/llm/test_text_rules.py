"""Text statistics, rules, filter audit and spelling variants against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import random
import re
import tempfile
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from spellpay.llm import filter_audit, language_id, quality_rules, source_mixture, spelling_variants
from spellpay.llm.boosted_trees import fit_trees
from spellpay.llm.storage import written
from spellpay.llm.text_statistics import count_texts

RANDOM = random.Random(4)
SPACE = r"[^\x20\x09-\x0D]+"


def location() -> str:
    return tempfile.mkdtemp(prefix="corpus-test-") + "/new"


def made_up_text(size: int) -> str:
    vocabulary = ["ab", "Ab", "née", "x#", "$5", "東京", "QUITE", "<b>", "1984", "end.", "a b"]
    return "".join(RANDOM.choice(vocabulary) + RANDOM.choice([" ", " ", " ", "\n", "\r\n", "\n\n", "\t"]) for _ in range(size))


TEXTS = [None, "", " \n ", "a", "a\na\n a\na", "a a a a", "a b c a b c a b", "\n\na b\n\na b\n", "A a A a A a", *(made_up_text(n) for n in (3, 10, 60, 60, 400, 9000))]
TEXTS += ["plain words go on and on without a stop " * 3, TEXTS[-1], TEXTS[-2]]


def brute_counts(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(SPACE, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    lines = [line for line in text.split("\n") if re.search(SPACE, line)]
    return {
        "n_words": len(words), "n_chars": len(text), "word_chars": sum(map(len, words)), "n_distinct": len(set(words)),
        "n_repeat_words": len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}),
        "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)), "n_upper": len(re.findall("[A-Z]", text)),
        "n_digits": len(re.findall("[0-9]", text)), "n_punctuation": len(re.findall(r"[!-/:-@\[-`{-~]", text)),
    }


def test_counts_equal_brute_force():
    found = count_texts(pa.array(TEXTS), quality_rules.SYMBOLS)
    for row, text in enumerate(TEXTS):
        assert {k: int(v[row]) for k, v in found.items()} == brute_counts(text), text
    assert all(len(v) == 0 for v in count_texts(pa.array([], pa.string()), quality_rules.SYMBOLS).values())


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, [None, "", "s1", "s2"][k % 4], "clash", "clash") for k, t in enumerate(TEXTS)]
    # Repeated and missing ids.
    rows += [(None, "a", "s1", "", ""), (None, "a", "s1", "", ""), (3, "a", "s2", "", ""), (30, "a", None, "", "")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, part string, n_words string").repartition(3)


def test_filter_audit_equals_filtering_in_every_order(spark, docs):
    labels = spark.createDataFrame([(k, k % 2, int(k % 3 == 0)) for k in range(12)] + [(None, 1, 1), (12, None, None)], "doc_id long, quality int, toxic int")
    marks = {r["doc_id"]: (r["quality"], r["toxic"]) for r in labels.collect() if r["doc_id"] is not None}
    rows = docs.collect()
    fails = []
    for row in rows:
        n, text = brute_counts(row["text"]), row["text"] or ""
        fails.append((
            n["n_words"] < 50, 100 * n["n_distinct"] < 65 * n["n_words"], 100 * n["n_upper"] > 5 * len(text), bool(re.search(r"[#$%&*|]", text)),
            row["doc_id"] is not None and any(o["doc_id"] is not None and o["doc_id"] < row["doc_id"] and (o["text"] or "") == text for o in rows),
        ))
    expected = set()
    for part in {r["source"] or "" for r in rows}:
        own = [(f, marks.get(r["doc_id"], (0, 0))) for r, f in zip(rows, fails, strict=True) if (r["source"] or "") == part]
        steps, removed_in_all = [], Counter()
        for order in permutations(range(5)):
            left = own
            for step, k in enumerate(order, 1):
                gone, left = [x for x in left if x[0][k]], [x for x in left if not x[0][k]]
                removed_in_all[k] += len(gone)
                steps.append((order, step, k, len(left), len(gone), sum(x[0][k] for x in own) - len(gone),
                              sum(x[0][k] and sum(x[0]) == 1 for x in own), sum(x[1][0] == 1 for x in gone), sum(x[1][1] == 1 for x in gone)))
        expected |= {(part, "".join("ABCDE"[i] for i in order), step, *rest, removed_in_all[k]) for order, step, k, *rest in steps}
    found = [tuple(r) for r in filter_audit.audit_filters(docs, labels, location()).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert filter_audit.audit_filters(docs.limit(0), labels.limit(0), location()).count() == 0


def edits(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point makes a into b."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def test_keys_of_words_are_joined_by_shuffle(spark, capsys):
    words = written(spark.createDataFrame([("letter", 9), ("leter", 3)], "word string, n long"), location())
    spelling_variants.near_words(words).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_spelling_variants_equal_brute_force(spark):
    stems = ["".join(RANDOM.choices("abé", k=k)) for k in (4, 5, 6, 7, 8, 9, 12) for _ in range(25)]
    text = " ".join(w.upper() if RANDOM.random() < 0.2 else w for w in stems for _ in range(RANDOM.choice([1, 3, 4, 7, 20])))
    texts = [None, "", "1 2 3", text, text[: len(text) // 2], "colour, colour colour-color color color color color color color! coloor coloor coloor"]
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    counts = Counter(w for t in lowered for w in re.findall("[a-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if edits(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    found = {r["word"]: tuple(r)[1:] for r in spelling_variants.spelling_variants(docs, location()).collect()}
    assert found == {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}
    assert found["coloor"][:2] == ("color", "color") and any(root(w) != (form[w] or w) for w in counts)
    assert spelling_variants.spelling_variants(docs.limit(0), location()).count() == 0


def test_long_texts_are_cut_between_runs(monkeypatch):
    monkeypatch.setattr(spelling_variants, "PIECE", 5)
    text = "one two, threeeeeeeeee four  .. five"
    parts = [text[a:b] for a, b in spelling_variants.pieces(text)]
    assert "".join(parts) == text and [w for p in parts for w in spelling_variants.RUN.findall(p)] == spelling_variants.RUN.findall(text)


def test_trees_learn_and_keep_their_direction():
    rng = np.random.default_rng(2)
    inputs = rng.random((3000, 3))
    labels = ((inputs[:, 0] < 0.6) ^ (rng.random(3000) < 0.05) | (inputs[:, 1] > 0.9)).astype(int)
    trees = fit_trees(inputs[:2000], labels[:2000], np.array([-1, 1, 0]))
    assert ((trees.scores(inputs[2000:]) > 0.5) == labels[2000:]).mean() > 0.9
    steps = np.linspace(-0.1, 1.1, 200)
    for other in rng.random((30, 3)):
        for feature, sign in ((0, -1), (1, 1)):
            line = np.tile(other, (200, 1))
            line[:, feature] = steps
            assert (sign * np.diff(trees.logits(line)) >= -1e-9).all()
    assert np.isfinite(fit_trees(np.zeros((4, 3)), np.array([0, 1, 1, 1]), np.zeros(3)).scores(np.ones((2, 3)))).all()


def test_quality_rules(spark, docs):
    def rows(ids, quality):
        stop = " # # #" if quality == 0 else ""
        return [(k, " ".join(f"{RANDOM.choice('abcdefgh')}{RANDOM.randrange(900)}{stop}" for _ in range(60)), quality) for k in ids]

    made = spark.createDataFrame(rows(range(100, 300), 1) + rows(range(300, 500), 0), "doc_id long, text string, quality int")
    model = quality_rules.train(made, made.where("doc_id % 2 = 0"))
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.apply_rules(made, model).collect()}
    assert np.mean([kept[k] == (k < 300) for k in range(101, 500, 2)]) > 0.95
    for found in quality_rules.apply_rules(docs, model).collect():
        if found["doc_id"] is not None and found["doc_id"] < len(TEXTS) and found["doc_id"] != 3:
            n = brute_counts(TEXTS[found["doc_id"]])
            assert [found[c] for c in quality_rules.COUNTS] == [n[c] for c in quality_rules.COUNTS]
            assert found["base_failed"] == (n["n_words"] < 50 or 100 * n["n_repeat_words"] > 50 * n["n_words"])
            assert not (found["base_failed"] and found["kept"])
    assert quality_rules.train(made, made.where("quality = 1")) is None
    unlearned = quality_rules.apply_rules(docs, None).collect()
    assert len(unlearned) == docs.count() and all(r["kept"] != r["base_failed"] for r in unlearned)
    assert quality_rules.apply_rules(docs.limit(0), model).count() == 0


def test_code_points_and_ngrams_are_those_of_the_text():
    text = "aé東🙂z\x00ß"
    at, points = language_id.code_points(np.frombuffer(text.encode(), np.uint8))
    assert points.tolist() == list(map(ord, text)) and at.tolist() == [len(text[:k].encode()) for k in range(len(text))]
    found = language_id.counts(pa.array(["東京都", None, "Ab", "ab", "都京東"]))
    assert found.sum(1).tolist() == [6, 0, 3, 3, 6] and (found[2] == found[3]).all() and (found[0] != found[4]).any()


def test_budgets_are_met_beside_very_long_texts(monkeypatch):
    monkeypatch.setattr(source_mixture, "LAST_WORDS", 50)
    monkeypatch.setattr(source_mixture, "MOST_SUMS", 400)
    rng = np.random.default_rng(1)
    for _ in range(40):
        lengths = np.unique(np.concatenate([rng.integers(1, 60, 12), rng.integers(3_000, 90_000, 3)]))
        counts = np.where(lengths < 60, 300, rng.integers(1, 4, len(lengths)))
        budget = int(rng.integers(1, (lengths * counts).sum()))
        taken = source_mixture.fit_budget(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        missing = budget - int((lengths * taken).sum())
        # What is missing is less than any text left over, or the short ones are used up.
        assert missing >= 0 and (missing < 60 or (taken == counts)[lengths < 60].all())
