"""Find e-mail and IP addresses, card numbers and phone numbers in texts.

Patterns with checks find the plain forms.  A character tagger finds forms that the patterns miss:
it is trained on the patterns' findings and on the same texts with each finding rewritten as people
write it to keep it from being copied, or out of habit (REWRITTEN).  It reads
overlapping windows around every digit and @, without which no such data can be written; the
windows' findings are reconciled over the whole text, and only add to the patterns' own.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellpay.llm.sequence_tagger import Tagger, codes
from spellpay.llm.storage import documents, share
from spellpay.llm.text import slices

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 64, 32
#: Documents whose findings train the tagger, about.
SAMPLE_DOCUMENTS = 8000
#: Windows of one document that train the tagger: at most so many with a finding, and as many without.
WINDOWS_EACH = 16
#: Windows tagged at a time.
TOGETHER = 1024

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_TRIGGER = re.compile(r"[0-9@]")
#: A form of each kind that its pattern misses, made from one that it finds.
REWRITTEN: dict[str, Callable[[str], str]] = {
    "email": lambda found: found.replace("@", " @ "),
    "ip": lambda found: found.replace(".", "[.]"),
    "card": lambda found: ".".join(re.findall("[0-9]{1,4}", _digits(found))),
    "phone": lambda found: re.sub(r"^\+[0-9]+[ .-]", "", found),
}

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = (int(d) * (1 + place % 2) for place, d in enumerate(reversed(digits)))
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def valid(kind: str, text: str) -> bool:
    """Whether a finding of a kind can be what it looks like."""
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)
    number = _digits(text)
    if kind == "card":
        return 13 <= len(number) <= 19 and luhn(number)
    return kind == "email" or 9 <= len(number) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with what may stand around it, from left to right, in time that grows with the text only."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def plain_spans(text: str) -> list[Span]:
    """(kind, start, end) by pattern, by kind and start; those of a kind do not overlap."""
    spans: list[Span] = [("email", a, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
            spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return spans


def windows(text: str) -> list[int]:
    """Starts of the windows that hold a digit or @; each place is in two."""
    starts: set[int] = set()
    for found in _TRIGGER.finditer(text):
        last = found.start() // STRIDE * STRIDE
        starts.update((max(0, last - STRIDE), last))
    return sorted(starts)


def _padded(text: str) -> np.ndarray:
    found = codes(text)
    return np.concatenate([found, np.zeros(-len(found) % STRIDE + WINDOW, np.int64)])


def _tags(spans: list[Span], length: int) -> np.ndarray:
    """0 outside, 1 + 2k where a span of kind k begins and 2 + 2k inside it."""
    tags = np.zeros(length, np.int64)
    for kind, start, end in spans:
        tags[start:end] = 2 + 2 * KINDS.index(kind)
        tags[start] -= 1
    return tags


def rewritten(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """The text with each of its spans in the form that patterns miss, and where they are then."""
    pieces, moved, length, done = [], [], 0, 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start >= done:
            form = REWRITTEN[kind](text[start:end])
            length += start - done
            moved.append((kind, length, length + len(form)))
            pieces += [text[done:start], form]
            length, done = length + len(form), end
    return "".join([*pieces, text[done:]]), moved


def examples(text: str, seed: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows of codes and tags from a text, and again with its findings rewritten; of a long text a random few."""
    spans, rng = plain_spans(text), np.random.default_rng(seed)
    for version, own in ((text, spans), *([rewritten(text, spans)] if spans else [])):
        found = _padded(version)
        tags, starts = _tags(own, len(found)), np.array(windows(version), np.int64)
        marked = np.array([tags[at : at + WINDOW].any() for at in starts], bool)
        for some in (starts[marked], starts[~marked]):
            for at in rng.permutation(some)[:WINDOWS_EACH]:
                yield found[at : at + WINDOW], tags[at : at + WINDOW]


def reconcile(found: list[Span]) -> list[Span]:
    """The findings of all windows that do not overlap and cover the most characters together."""
    found = sorted(set(found), key=lambda s: (s[2], s[1]))
    ends, best = [s[2] for s in found], [0]
    for _, start, end in found:
        best.append(max(best[-1], best[int(np.searchsorted(ends, start, "right"))] + end - start))
    kept, at = [], len(found)
    while at:
        if best[at] == best[at - 1]:
            at -= 1
        else:
            kept.append(found[at - 1])
            at = int(np.searchsorted(ends, found[at - 1][1], "right"))
    return kept[::-1]


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """What the tagger finds in each text, reconciled over its windows; a finding cut by a window's edge is left to the next."""
    places = [(row, at) for row, text in enumerate(texts) for at in windows(text)]
    padded = {row: _padded(texts[row]) for row in {row for row, _ in places}}
    found: list[list[Span]] = [[] for _ in texts]
    for first in range(0, len(places), TOGETHER):
        some = places[first : first + TOGETHER]
        for (row, at), tags in zip(some, tagger.tag(np.stack([padded[r][a : a + WINDOW] for r, a in some])), strict=True):
            kinds = (tags + 1) // 2
            edges = np.flatnonzero((np.diff(kinds, prepend=0, append=0) != 0) | np.append(tags % 2 == 1, False))
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                whole = (start > 0 or at == 0) and (end < WINDOW or at + end >= len(texts[row]))
                if kinds[start] and whole and at + end <= len(texts[row]):
                    found[row].append((KINDS[kinds[start] - 1], at + start, at + end))
    return [reconcile(own) for own in found]


def all_spans(texts: list[str], tagger: Tagger | None) -> Iterator[tuple[list[Span], list[Span]]]:
    """(plain spans, all spans) of each text."""
    more = tagged_spans(texts, tagger) if tagger else [[] for _ in texts]
    for text, added in zip(texts, more, strict=True):
        plain = plain_spans(text)
        taken = np.zeros(len(text) + 1 if added else 0, bool)
        for _, start, end in plain if added else []:
            taken[start:end] = True
        new = [
            (kind, a, b) for kind, a, b in added
            if not taken[a:b].any() and valid(kind, text[a:b]) and (kind != "email" or "@" in text[a + 1 : b - 1])
            and not (text[a - 1 : a].isalnum() or text[b : b + 1].isalnum())
        ]
        yield plain, sorted(plain + new, key=lambda s: (KINDS.index(s[0]), s[1]))


def train(docs: DataFrame) -> Tagger | None:
    """A tagger from a sample of docs (doc_id, text); None if the patterns find nothing there."""

    def gather(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                own = list(examples(text, abs(doc_id or 0)))
                if own:
                    columns = [pa.array([doc_id] * len(own), pa.int64()), *(pa.array([x[k].astype(np.int16) for x in own]) for k in (0, 1))]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "codes", "tags"])

    sample = docs.where(share("doc_id") < SAMPLE_DOCUMENTS / max(1, docs.count())).where(F.col("text").rlike("[0-9@]"))
    rows = sample.select(F.col("doc_id").cast("long"), "text").mapInArrow(gather, "doc_id long, codes array<short>, tags array<short>").toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    tags = np.stack(rows["tags"]) if len(rows) else np.zeros((0, WINDOW), int)
    if not tags.any():
        return None
    tagger = Tagger(1 + 2 * len(KINDS))
    tagger.fit(np.stack(rows["codes"]), tags)
    return tagger


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """(doc_id, plain, spans) for each row of docs (doc_id, text).

    Both are arrays of (kind, start, end) in code points, by kind and then start: plain has what
    the patterns find and spans everything.  A null or empty text has none.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def find(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first, last in slices(part.column(1)):
                texts = [text or "" for text in part.column(1).slice(first, last - first).to_pylist()]
                both = list(all_spans(texts, tagger))
                columns = [
                    pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in own[k]] for own in both], pa.list_(span))
                    for k in (0, 1)
                ]
                yield pa.RecordBatch.from_arrays([part.column(0).slice(first, last - first), *columns], ["doc_id", "plain", "spans"])

    kind = "array<struct<kind:string,start:long,end:long>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, f"doc_id long, plain {kind}, spans {kind}")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in all documents of a data folder; plain findings are counted and digested."""
    docs = documents(spark, data_dir)

    def written_out(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return find_personal_data(docs, train(docs)).select(
        "doc_id",
        *(F.expr(f"cast(size(filter(plain, s -> s.kind = '{kind}')) as bigint) as n_{kind}") for kind in KINDS),
        F.sha2(written_out("plain"), 256).alias("base_sha256"),
        written_out("spans").alias("spans"),
    )
