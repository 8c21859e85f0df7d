"""Format conversations for training on the assistant's words, at the level of tokens.

Each turn is assembled as: the turn mark, the role's tokens, the text mark, the text's tokens,
the end mark.  Marks are reserved token ids beyond the tokenizer's own, so no text can produce
one.  Where the marks' written forms occur in a text they are escaped, so the written form of a
conversation can be parsed too.  The loss mask covers the texts of the assistant's turns.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spellpay.llm.storage import written
from spellpay.llm.text import slices

MARKS = ("<turn>", "<text>", "</turn>")
ASSISTANT = "assistant"
#: Strings that must not stand in a text unescaped: the marks, and headings that other chat formats use.
CONTROLS = re.compile(r"(\\*)(</?turn>|<text>|### (?:User|Assistant|System):|<\|endoftext\|>)")
#: Text that is encoded at a time, or one longer turn, and turns that are decoded at a time.
TOGETHER_BYTES, TOGETHER_TURNS = 1 << 18, 512
TURN_SCHEMA = "conv_id long, turn long, ids array<int>, loss array<boolean>"


def escape(text: str) -> str:
    """Put a backslash before each control string and double those that stood there."""
    return CONTROLS.sub(lambda m: m[1] * 2 + "\\" + m[2], text)


def unescape(text: str) -> str:
    return CONTROLS.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)


_tokenizers: dict[int, Tokenizer] = {}


def _tokenizer(definition: str) -> Tokenizer:
    key = zlib.crc32(definition.encode())
    if key not in _tokenizers:
        _tokenizers[key] = Tokenizer.from_str(definition)
        _tokenizers[key].encode_special_tokens = True
    return _tokenizers[key]


def format_turns(turns: DataFrame, definition: str) -> DataFrame:
    """(conv_id, turn, ids, loss) of rows (conv_id, turn, role, text), each turn by itself.

    definition is that of a tokenizer that gives back every text exactly, such as byte-level
    BPE.  A null role or text is an empty one.
    """

    def assemble(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        turn, text, end = range(tokenizer.get_vocab_size(), tokenizer.get_vocab_size() + 3)
        for part in parts:
            for first, last in slices(part.column(3), TOGETHER_BYTES):
                rows = part.slice(first, last - first)
                roles, texts = ([x or "" for x in rows.column(k).to_pylist()] for k in (2, 3))
                encoded = tokenizer.encode_batch([escape(x) for x in roles + texts], add_special_tokens=False)
                ids, masks = [], []
                for role, a, b in zip(roles, encoded[: len(roles)], encoded[len(roles) :], strict=True):
                    ids.append(np.array([turn, *a.ids, text, *b.ids, end], np.int32))
                    edges = np.zeros(len(ids[-1]), np.int8)
                    if role == ASSISTANT:
                        edges[len(a.ids) + 2] += 1
                        edges[-1] -= 1
                    masks.append(np.cumsum(edges) > 0)
                columns = [rows.column(0), rows.column(1), pa.array(ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))]
                yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turn", "ids", "loss"])

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    return rows.mapInArrow(assemble, TURN_SCHEMA)


class _Digest:
    """What is read back of one conversation, turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss, self.chars = conv_id, 0, 0, 0
        self.all, self.learned = hashlib.sha256(), hashlib.sha256()

    def add(self, role: str, text: str, learned: str, chars: int) -> None:
        self.turns, self.loss, self.chars = self.turns + 1, self.loss + len(learned), self.chars + chars
        self.all.update(f"{role}\n{text}\n".encode())
        self.learned.update(learned.encode())

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss, self.learned.hexdigest(), self.chars


def read_back(formatted: DataFrame, definition: str) -> DataFrame:
    """One row for each conversation of what its formatted turns say, in the order of turn.

    A conversation's turns stream through one task, which keeps running digests only, so
    a very long conversation needs no more memory than a short one.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [field.split()[0] for field in schema.split(", ")]

    def digest(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, current = _tokenizer(definition), None
        _, mark, _ = range(tokenizer.get_vocab_size(), tokenizer.get_vocab_size() + 3)
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)

        for part in (whole.slice(at, TOGETHER_TURNS) for whole in parts for at in range(0, len(whole), TOGETHER_TURNS)):
            done, pieces = [], []
            for ids, loss in zip(part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True):
                at = ids.index(mark)
                pieces += [ids[1:at], ids[at + 1 : -1], [i for i, on in zip(ids, loss, strict=True) if on]]
            texts = tokenizer.decode_batch(pieces, skip_special_tokens=False)
            for row, conv_id in enumerate(part.column(0).to_pylist()):
                role, text, learned = texts[3 * row : 3 * row + 3]
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = _Digest(conv_id)
                current.add(unescape(role), unescape(text), unescape(learned), len(role) + len(text) + sum(map(len, MARKS)))
            yield batch(done)
        yield batch([current.row()] if current else [])

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "ids").mapInArrow(digest, schema)


def format_conversations(turns: DataFrame, definition: str, location: str) -> DataFrame:
    """Write all conversations in their training format to location and return what is read back."""
    return read_back(written(format_turns(turns, definition), location), definition)
