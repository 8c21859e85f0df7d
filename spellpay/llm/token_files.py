"""Token-id files: documents encoded once, packed, and read back by block.

A data set is a folder of Parquet files in doc_id order.  Each row is a block of
whole documents: their ids and token counts, the packed token ids, and the block's
position among the tokens of its file, so any block can be decoded alone.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from spellpay.llm.storage import documents, run_location
from spellpay.llm.text import slices
from spellpay.llm.word_packing import pack, unpack

#: A block ends with the document that brings it to this many tokens.
BLOCK_TOKENS = 1 << 16
BLOCK_SCHEMA = (
    "shard int, start long, doc_ids array<long>, counts array<long>, words array<long>, escaped array<long>"
)
TOKENIZER_FILE = "word_bpe_49k.json"


class WordEncoder:
    """Encodes texts, word by word where a tokenizer marks the ends of words.

    Such a tokenizer drops white space and never joins words across it, so known words are looked up
    and it sees each new one once.  Any other tokenizer gets whole texts.
    """

    #: Words kept; beyond that only those of the texts at hand stay.
    KNOWN_WORDS = 1_000_000
    #: New words encoded as one text.
    TOGETHER = 1000
    #: Lower-case letters that no normalisation changes, and marks that are encoded apart from letters before them.
    LETTERS = re.compile("[a-z\u00df-\u00f6\u00f8-\u017f\u0430-\u045f]+")
    MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}
        rules = json.loads(tokenizer_json)
        suffix = rules["model"].get("end_of_word_suffix")
        self.by_word = bool(suffix)
        if self.by_word:
            rules |= {"normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "WhitespaceSplit"}}
            self.letters_only = Tokenizer.from_str(json.dumps(rules))
            as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
            wide = filter(self.LETTERS.fullmatch, map(chr, range(128, 0x460)))
            self.byte_letters = {ord(letter): as_bytes.pre_tokenize_str(letter)[0][0] for letter in wide}
            self.ends_word = np.zeros(max(rules["model"]["vocab"].values()) + 1, bool)
            self.ends_word[[number for piece, number in rules["model"]["vocab"].items() if piece.endswith(suffix)]] = True

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit little-endian integers; none for a null text."""
        if not self.by_word:
            return [_id_bytes(found.ids) for found in self.tokenizer.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)]
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        own = set().union(*split)
        new = own.difference(self.known)
        if len(self.known) + len(new) > self.KNOWN_WORDS:
            self.known = {word: self.known[word] for word in own.difference(new)}
        self._learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _learn(self, new: set[str]) -> None:
        if not new:
            return
        words = list(new)
        stems = [word.rstrip(self.MARKS) for word in words]
        letters = " ".join(stems).lower().split(" ")
        plain = set(filter(self.LETTERS.fullmatch, set(letters)))
        ends = [word[len(stem) :] for word, stem in zip(words, stems, strict=True)]
        others = {word for word, low in zip(words, letters, strict=True) if low not in plain}
        sought = list(plain.difference(self.known))
        for first in range(0, len(sought), self.TOGETHER):
            some = sought[first : first + self.TOGETHER]
            joined = " ".join(some).translate(self.byte_letters)
            ids = np.array(self.letters_only.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
            cuts, packed = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist(), ids.tobytes()
            self.known.update(zip(some, (packed[a:b] for a, b in zip([0, *cuts[:-1]], cuts, strict=True)), strict=True))
        whole = list(others.union(ends).difference(self.known))
        for word, found in zip(whole, self.tokenizer.encode_batch_fast(whole, add_special_tokens=False), strict=True):
            self.known[word] = _id_bytes(found.ids)
        known = self.known
        for word, low, end in zip(words, letters, ends, strict=True):
            if low in plain:
                known[word] = known[low] + known[end] if end else known[low]


def _id_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


_encoders: dict[int, WordEncoder] = {}


def _encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's encoder for a tokenizer, kept from task to task."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders.clear()
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def _longs(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def _blocks(parts: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, end = _encoder(tokenizer_json), np.array([end_id], "<u4").tobytes()
    shard, start = TaskContext.get().partitionId(), 0
    ids, encoded, held = [], [], 0

    def block() -> pa.RecordBatch:
        words, escaped = pack(np.frombuffer(b"".join(encoded), "<u4"))
        row = [shard, start, ids, [len(e) // 4 for e in encoded], _longs(words), _longs(escaped)]
        kinds = [pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 4]
        return pa.RecordBatch.from_arrays(
            [pa.array([v], kind) for v, kind in zip(row, kinds, strict=True)],
            ["shard", "start", "doc_ids", "counts", "words", "escaped"],
        )

    for part in parts:
        for first, last in slices(part.column(1)):
            texts = part.column(1).slice(first, last - first).to_pylist()
            for doc_id, found in zip(part.column(0).slice(first, last - first).to_pylist(), encoder.encode(texts), strict=True):
                ids.append(doc_id)
                encoded.append(found + end)
                held += len(encoded[-1]) // 4
                if held >= BLOCK_TOKENS:
                    yield block()
                    start, ids, encoded, held = start + held, [], [], 0
    if ids:
        yield block()


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode docs (doc_id, text) to a new folder of token files in ascending doc_id order.

    Each document is followed by end_id; a null or empty text is end_id alone.  Rows that
    share a doc_id are all kept, side by side, and those without one come first.
    """
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(lambda parts: _blocks(parts, tokenizer_json, end_id), BLOCK_SCHEMA).write.parquet(path)


def _read(spark: SparkSession, path: str, column: str, kind: str, value: Callable[[np.ndarray], object]) -> DataFrame:
    """(doc_id, start, n_tokens, column) with value(ids) of each document."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    files = blocks.groupBy("shard").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)).alias("tokens"))
    # One row for each file of the data set.
    before = files.select(
        "shard", (F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")).alias("before")
    )
    arrow_kind = {"long": pa.int64(), "array<long>": pa.list_(pa.int64())}[kind]

    def decode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row in range(part.num_rows):
                before, start = (part.column(k)[row].as_py() for k in ("before", "start"))
                doc_ids, counts, words, escaped = (part.column(k)[row].values for k in ("doc_ids", "counts", "words", "escaped"))
                counts = counts.to_numpy()
                words, escaped = (x.to_numpy().view(np.uint64) for x in (words, escaped))
                ends = np.cumsum(counts)
                ids = np.split(unpack(words, escaped, int(ends[-1])), ends[:-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        doc_ids,
                        pa.array(before + start + ends - counts),
                        pa.array(counts),
                        pa.array([value(x) for x in ids], arrow_kind),
                    ],
                    ["doc_id", "start", "n_tokens", column],
                )

    return blocks.join(F.broadcast(before), "shard").mapInArrow(
        decode, f"doc_id long, start long, n_tokens long, {column} {kind}"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids); start counts the tokens of all documents before it."""
    return _read(spark, path, "ids", "array<long>", lambda ids: ids.astype(np.int64))


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """As read_token_files, with the CRC-32 of the ids as 32-bit little-endian integers in their place."""
    return _read(spark, path, "ids_crc32", "long", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))


def tokenizer_text(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A tokenizer's definition from a folder, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def encode_documents(docs: DataFrame, end_id: int = 2) -> DataFrame:
    """Write docs as token files on shared storage and return the digests read back from them."""
    path = run_location(docs.sparkSession, "token_files")
    write_token_files(docs, path, tokenizer_text(), end_id)
    return read_token_digests(docs.sparkSession, path)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents of a data folder to token files and check them by reading them back."""
    return encode_documents(documents(spark, data_dir))
