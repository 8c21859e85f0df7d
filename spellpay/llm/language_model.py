"""Score documents with a word n-gram language model learned from the same corpus.

The model keeps every word, pair and triple of the training documents, so it grows with the
corpus; no task and not the driver ever holds more than a part of it.

1. Documents are taken in blocks.  Each block sends its distinct triples, with their counts
   in training documents, to shards by a hash of the first two words.
2. Each shard builds a trie of its triples and sends back the counts of those asked for.  The
   count of a pair is that of all triples it begins, so it is known there too.
3. The shards' sums for each first word meet in shards by word, which answer the blocks.
4. Each block joins the answers to its texts and adds up their probabilities.

Probabilities are interpolated with absolute discounting, down to smoothed word counts.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellpay.llm.ngram_trie import NgramTrie
from spellpay.llm.storage import documents, fold, run_location, written
from spellpay.llm.text import batches, mix, number_distinct

#: Bytes of text in a block of documents, and for each shard of the model.
BLOCK_BYTES, SHARD_BYTES = 13 << 20, 9 << 20
#: Bytes of messages that a task passes on at a time.
SENT_TOGETHER = 1 << 20
#: Tokens whose probabilities are worked out at a time, or one longer text.
PIECE_TOKENS = 1 << 18
#: Added to each count in the unigram baseline.
ADDED = 0.1
DISCOUNT = 0.5
#: Stand for the start and the end of a text, and for what follows the end.  A start is as frequent as an end.
EDGE_HASH, AFTER_HASH = 1, 2
HELD_OUT_FOLDS = 10
#: Bits of a word's hash that are kept and sent: of 100 million words, about one pair shares a hash.
HASH_BITS = 52
TEXTS, TRIPLES, COUNTS, WORDS, ASKED = range(5)
#: A packed message to a block or shard from another.
MESSAGE = "to long, sender long, kind int, data binary"


def _pack(*arrays: np.ndarray) -> bytes:
    """Whole numbers in as few bytes as the greatest needs, with their first bytes together, and so on, compressed."""
    parts = []
    for array in arrays:
        narrow = np.ascontiguousarray(array, np.min_scalar_type(array.max(initial=0)))
        parts.append((narrow.dtype.str, narrow.shape, narrow.reshape(-1).view(np.uint8).reshape(-1, narrow.itemsize).T.tobytes()))
    data = pickle.dumps(parts, 5)
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpack(data: bytes) -> list[np.ndarray]:
    parts = pickle.loads(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True))
    return [
        np.ascontiguousarray(np.frombuffer(flat, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(shape)
        for kind, shape, flat in parts
    ]


def _steps(values: np.ndarray) -> np.ndarray:
    """Differences of growing values, which pack better; _sums() undoes it."""
    return np.diff(values.astype(np.uint64), prepend=np.uint64(0))


def _sums(steps: np.ndarray) -> np.ndarray:
    return np.cumsum(steps, dtype=np.uint64)


def _messages(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ([],) * 4
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["to", "sender", "kind", "data"])


class Block(NamedTuple):
    """Texts end to end as numbers of distinct words; each starts and ends with the edge."""

    words: np.ndarray
    flat: np.ndarray
    starts: np.ndarray
    ids: np.ndarray
    has_id: np.ndarray
    training: np.ndarray

    def key(self) -> int:
        """A hash of the texts and ids in their order."""
        places = mix(np.arange(len(self.flat), dtype=np.uint64) + np.uint64(1))
        ids = mix(self.ids.view(np.uint64) + places[self.starts])
        return int((mix(self.words[self.flat] ^ places).sum(dtype=np.uint64) + ids.sum(dtype=np.uint64)).view(np.int64))

    def word_shards(self, shards: int) -> tuple[np.ndarray, np.ndarray]:
        """The order of the distinct words by shard, and the bounds of the shards."""
        return _by_shard(self.words, shards)

    def triples(self, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(place of each distinct triple, number of the triple at each token, order by shard and first word, bounds).

        A token's triple is the word before it, itself and the next word.
        """
        tokens = self.tokens()
        hashes = self.words[self.flat]
        contexts = self._contexts(hashes[tokens - 1], hashes[tokens])
        hashes = np.append(hashes[1:], np.uint64(AFTER_HASH))
        hashes[self.starts - 1] = AFTER_HASH
        hashes = hashes[tokens]
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes += contexts
        del contexts
        first, numbers = number_distinct(mix(hashes))
        at = tokens[first]
        del hashes, tokens
        contexts = self._contexts(self.words[self.flat[at - 1]], self.words[self.flat[at]])
        return at, numbers, *_by_shard(contexts, shards, self.flat[at - 1])

    @staticmethod
    def _contexts(before: np.ndarray, words: np.ndarray) -> np.ndarray:
        """A hash of each word and the one before it, whose array is used up."""
        before *= np.uint64(0x9E3779B97F4A7C15)
        before += words
        return mix(before)

    def tokens(self) -> np.ndarray:
        """Places of all words and ends."""
        inside = np.ones(len(self.flat), bool)
        inside[self.starts] = False
        return np.flatnonzero(inside)


def _by_shard(hashes: np.ndarray, shards: int, within: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The order by shard, and by the numbers within it, and the bounds of the shards."""
    shard = (mix(hashes) % np.uint64(shards)).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(np.bincount(shard, minlength=shards))])
    shard <<= 32
    shard += within
    return np.argsort(shard, kind="stable"), bounds


def _blocks(parts: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Blocks of rows (id, text, training)."""
    held, size = [], 0
    for part in parts:
        for first, last, words in batches(part.column(1)):
            rows = part.slice(first, last - first)
            held.append((words, rows.column(0), rows.column(2)))
            size += rows.column(1).nbytes
            if size >= BLOCK_BYTES:
                size = 0
                yield _block(held)
    if held:
        yield _block(held)


def _block(held: list) -> Block:
    """The block of these texts, which leave the list: they take as much memory as the block."""
    lengths = np.concatenate([np.diff(words.bounds) for words, _, _ in held]) + 2
    starts = np.cumsum(lengths) - lengths
    flat = np.zeros(lengths.sum(), np.uint64)
    flat[starts] = flat[starts + lengths - 1] = EDGE_HASH
    flat[flat == 0] = np.concatenate([words.hashes for words, _, _ in held]) >> np.uint64(64 - HASH_BITS)
    ids, training = (pa.concat_arrays([x[k] for x in held]) for k in (1, 2))
    held.clear()
    first, numbers = number_distinct(flat)
    return Block(
        flat[first], numbers, starts, ids.fill_null(0).to_numpy(zero_copy_only=False),
        ids.is_valid().to_numpy(zero_copy_only=False), training.to_numpy(zero_copy_only=False),
    )


def _send_triples(parts: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Each block's distinct triples to the shards of their first two words."""
    for block in _blocks(parts):
        yield from _triple_messages(block, shards)


def _triple_messages(block: Block, shards: int) -> Iterator[pa.RecordBatch]:
    key, (at, numbers, order, bounds) = block.key(), block.triples(shards)
    lengths = np.diff(block.starts, append=len(block.flat)) - 1
    counts = np.bincount(numbers, np.repeat(block.training, lengths), len(at)).astype(np.int32)[order]
    del numbers
    at = at[order]
    del order
    after = np.append(block.flat[1:], np.int32(0))
    after[block.starts - 1] = len(block.words)
    words, local = np.append(block.words, np.uint64(AFTER_HASH)), np.zeros(len(block.words) + 1, np.int64)
    triples = np.stack([block.flat[at - 1], block.flat[at], after[at]])
    del at, after
    rows, size = [], 0
    for shard in np.flatnonzero(np.diff(bounds)).tolist():
        own = slice(bounds[shard], bounds[shard + 1])
        seen = np.zeros(len(words), bool)
        seen[triples[:, own]] = True
        used = np.flatnonzero(seen)
        local[used] = np.arange(len(used))
        rows.append((shard, key, TRIPLES, _pack(_steps(words[used]), _steps(local[triples[0, own]]), local[triples[1:, own]], counts[own])))
        size += len(rows[-1][-1])
        if size >= SENT_TOGETHER:
            yield _messages(rows)
            rows, size = [], 0
    yield _messages(rows)


def _send_texts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block to itself, to meet the answers."""
    for block in _blocks(parts):
        ids = block.ids.view(np.uint64)
        yield _messages([(block.key(), 0, TEXTS, _pack(_steps(block.words), block.flat, _steps(block.starts), ids, block.has_id, block.training))])


def _ask_words(parts: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Each block's distinct words to their shards."""
    for block in _blocks(parts):
        key, (order, bounds) = block.key(), block.word_shards(shards)
        words = block.words[order]
        yield _messages([(k, key, ASKED, _pack(_steps(words[bounds[k] : bounds[k + 1]]))) for k in np.flatnonzero(np.diff(bounds)).tolist()])


def _count_triples(messages: pa.Table, shards: int) -> pa.Table:
    """A shard's answers to the blocks, and its sums for each first word to the shards by word."""
    shard, senders = messages["to"][0].as_py(), messages["sender"].to_pylist()
    words, first, others, counts = zip(*(_unpack(x.as_py()) for x in messages["data"]), strict=True)
    sent = np.concatenate([_sums(x) for x in words])
    places, numbers = number_distinct(sent)
    distinct, offsets = sent[places], np.cumsum([0, *map(len, words)])
    triples = np.concatenate(
        [numbers[offset + np.vstack([_sums(a), b]).astype(np.int64)] for offset, a, b in zip(offsets, first, others, strict=False)], 1
    )
    del words, first, others
    bounds, counts = np.cumsum([0, *map(len, counts)]), np.concatenate(counts).astype(np.int64)
    learned = counts > 0
    trie = NgramTrie(len(distinct), triples[:, learned], counts[learned])
    pair_nodes, nodes = np.empty((2, len(counts)), np.int32)
    pair_nodes[learned], nodes[learned] = trie.own_pairs, trie.own_triples
    pair_nodes[~learned], nodes[~learned] = trie.find(triples[:, ~learned])
    del triples, counts, learned
    rows = [
        (to, shard, COUNTS, _pack(*trie.values(pair_nodes[a:b], nodes[a:b]))) for to, a, b in zip(senders, bounds, bounds[1:], strict=False)
    ]
    totals = np.bincount(trie.first, trie.pair_counts, len(distinct)).astype(np.int64)
    followers = np.bincount(trie.first, minlength=len(distinct))
    order, bounds = _by_shard(distinct, shards)
    for to in range(shards):
        own = order[bounds[to] : bounds[to + 1]]
        own = own[totals[own] > 0]
        if len(own):
            rows.append((to, shard, WORDS, _pack(_steps(distinct[own]), totals[own], followers[own])))
    return pa.Table.from_batches([_messages(rows)])


def _count_words(messages: pa.Table) -> pa.Table:
    """A word shard's answers to the blocks, with its training tokens and distinct words in one more row."""
    shard, known, asked = messages["to"][0].as_py(), [], []
    for row in messages.to_pylist():
        (known if row["kind"] == WORDS else asked).append((row["sender"], _unpack(row["data"])))
    columns = [np.concatenate([_sums(x[0]) if k == 0 else x[k] for _, x in known] or [np.zeros(0, np.uint64)]) for k in range(3)]
    words, numbers = np.unique(columns[0], return_inverse=True)
    sums = np.zeros((2, len(words) + 1), np.int64)
    for k in range(2):
        sums[k, :-1] = np.bincount(numbers, columns[k + 1], len(words))
    rows = []
    for sender, (steps,) in asked:
        sought = _sums(steps)
        at = np.searchsorted(words, sought)
        at[np.append(words, np.uint64(0))[at] != sought] = len(words)
        rows.append((sender, shard, WORDS, _pack(*sums[:, at])))
    answers = pa.Table.from_batches([_messages([*rows, (0, shard, ASKED, b"")])])
    totals = np.zeros((2, len(answers)), np.int64)
    totals[:, -1] = sums[0].sum(), len(words)
    return answers.append_column("tokens", pa.array(totals[0])).append_column("words", pa.array(totals[1]))


def _score(messages: pa.Table, shards: int, tokens: int, distinct: int) -> pa.Table:
    """Scores of a block's texts.  Equal blocks have one key and get equal answers."""
    texts, answers = [], {}
    for row in messages.to_pylist():
        if row["kind"] == TEXTS:
            texts.append(row["data"])
        else:
            answers[row["kind"], row["sender"]] = row["data"]
    if not texts:
        raise ValueError("docs gave other rows, or another order, when read again")
    words, flat, starts, ids, has_id, training = _unpack(texts[0])
    words, starts = _sums(words), _sums(starts).astype(np.int64)
    block = Block(words, flat, starts, ids.astype(np.uint64).view(np.int64), has_id > 0, training > 0)

    def gathered(kind: int, order: np.ndarray, bounds: np.ndarray, columns: int) -> np.ndarray:
        found = np.zeros((columns, len(order)), np.int64)
        for shard in np.flatnonzero(np.diff(bounds)).tolist():
            if (kind, shard) not in answers:
                raise ValueError("docs gave other rows, or another order, when read again")
            found[:, order[bounds[shard] : bounds[shard + 1]]] = _unpack(answers.pop((kind, shard)))
        return found

    _, numbers, order, bounds = block.triples(shards)
    triples = gathered(COUNTS, order, bounds, 3)
    del order
    total, followers = gathered(WORDS, *block.word_shards(shards), 2)

    def interpolated(count, context, following, lower):
        return np.where(context > 0, (np.maximum(count - DISCOUNT, 0) + DISCOUNT * following * lower) / np.maximum(context, 1), lower)

    def sums(first: int, last: int) -> list[np.ndarray]:
        """Tokens, known ones and both scores of each text from first to last."""
        edges = np.append(block.starts, len(flat))[first : last + 1]
        at = np.arange(edges[0], edges[-1])
        at = np.delete(at, edges[:-1] - edges[0])
        word, before = flat[at], flat[at - 1]
        triple, pair, pair_followers = triples[:, numbers[edges[0] - first : edges[-1] - last]]
        single = (total[word] + ADDED) / (tokens + ADDED * (distinct + 1))
        value = interpolated(pair, total[before], followers[before], single)
        # The triple that ends with a token is that of the token before it; a text's first word has none.
        later = np.flatnonzero(np.diff(at) == 1) + 1
        value[later] = interpolated(triple[later - 1], pair[later - 1], pair_followers[later - 1], value[later])
        begin = edges[:-1] - edges[0] - np.arange(last - first)
        return [np.add.reduceat(x, begin) for x in (np.ones(len(at), np.int64), (total[word] > 0).astype(np.int64), np.log10(single), np.log10(value))]

    # Some texts at a time, so that few numbers per token are held at once.
    cuts = np.unique(np.searchsorted(block.starts, np.arange(0, len(flat), PIECE_TOKENS)))
    cuts = np.append(cuts[cuts < len(block.starts)], len(block.starts)).tolist()
    sums = map(np.concatenate, zip(*(sums(a, b) for a, b in zip(cuts, cuts[1:], strict=False)), strict=True))
    names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"]
    return pa.concat_tables([pa.table([pa.array(block.ids, mask=~block.has_id), pa.array(~block.training), *map(pa.array, sums)], names=names)] * len(texts))


def score_documents(docs: DataFrame, location: str) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for each row of docs.

    docs needs ``doc_id`` and ``text``, and must give the same rows in the same order each time it
    is read, as a written table does; otherwise the job fails.  A text's tokens are its words
    between white space, without regard to A-Z case, and one end; a null text is the end alone.
    The model learns from all documents but a tenth, by a checksum of doc_id, which is held out;
    rows without an id are held out too.  base_score is the log10 probability by smoothed word
    counts alone, score that by the n-gram model.  With nothing to learn from, every text scores
    by smoothing alone.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"),
        "text",
        F.coalesce(fold("doc_id", HELD_OUT_FOLDS) != 0, F.lit(False)).alias("training"),
    )
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards = 1 + size // SHARD_BYTES
    counted = written(
        texts.mapInArrow(lambda parts: _send_triples(parts, shards), MESSAGE)
        .groupBy("to").applyInArrow(lambda messages: _count_triples(messages, shards), MESSAGE),
        f"{location}/triples",
    )
    words = written(
        texts.mapInArrow(lambda parts: _ask_words(parts, shards), MESSAGE)
        .union(counted.where(F.col("kind") == WORDS))
        .groupBy("to").applyInArrow(_count_words, f"{MESSAGE}, tokens long, words long"),
        f"{location}/words",
    )
    tokens, distinct = words.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    scored = (
        texts.mapInArrow(_send_texts, MESSAGE)
        .union(counted.where(F.col("kind") == COUNTS))
        .union(words.where(F.col("kind") == WORDS).select(counted.columns))
        .groupBy("to").applyInArrow(
            lambda messages: _score(messages, shards, tokens, distinct),
            "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double",
        )
    )
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(int(tokens)).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents of a data folder with a model learned from nine tenths of them."""
    return score_documents(documents(spark, data_dir), run_location(spark, "language_model"))
