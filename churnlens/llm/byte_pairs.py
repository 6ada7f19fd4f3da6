"""Byte-level BPE of a whole corpus: every distinct word is encoded once.

Texts travel in blocks of some megabytes.  A block's distinct words go to the tasks that own
them, many in one row, with their numbers in the block.  There each word's tokens are found once, for all
blocks.  The tokens go back to the block, where a list of word numbers tells which stands where.
Decoding works the same way: a block's distinct tokens are joined with their bytes.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.packed import pack_numbers, unpack_numbers
from churnlens.llm.words import slices

# How byte-level vocabularies of this kind cut a text; a word keeps the space before it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Text bytes of one block.
BLOCK_BYTES = 12 << 20
# Bytes of tokens decoded at once.
SLICE_BYTES = 2 << 20
# Texts of a block put together at once.
_TEXTS = 500


def read_ranks(text: bytes) -> dict[bytes, int]:
    """The tokens of a rank file's content, which has a token in base64 and its number on every line."""
    return {base64.b64decode(token): int(number) for token, number in map(bytes.split, text.splitlines())}


def _pack_values(values: list[bytes]) -> bytes:
    """Byte strings in one compressed string."""
    sizes = pack_numbers(np.fromiter(map(len, values), np.int64, len(values)))
    return zstandard.compress(len(sizes).to_bytes(4, "little") + sizes + b"".join(values))


def _binary(data: bytes | np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    bounds = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(data)])


def _unpack_values(packed: bytes) -> pa.BinaryArray:
    data = zstandard.decompress(packed)
    begin = 4 + int.from_bytes(data[:4], "little")
    return _binary(data[begin:], unpack_numbers(data[4:begin]))


def _split_texts(buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of every block by bucket, and a row that tells where in its texts each stands."""
    split, block = regex.compile(SPLIT).findall, TaskContext.get().partitionId() << 32

    def rows() -> pa.RecordBatch:
        order = np.concatenate(codes)
        # Frequent words get the small numbers.
        counts = np.bincount(order, minlength=len(number))
        by_count = np.argsort(-counts, kind="stable")
        rank = np.empty(len(by_count), dtype=np.int32)
        rank[by_count] = np.arange(len(rank))
        found = [word.encode() for word in number]
        bucket = np.fromiter((crc32(word) % buckets for word in found), np.int64, len(found))[by_count]
        by_bucket = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[by_bucket], prepend=-1, append=buckets))
        packs = [by_bucket[begin:end] for begin, end in zip(cuts, cuts[1:])]
        texts = pack_numbers(np.array([len(c) for c in codes], dtype=np.int64))
        return pa.RecordBatch.from_pydict({
            "bucket": pa.array([*(int(bucket[p[0]]) for p in packs), -1 - block]),
            "block": pa.array([block] * (len(packs) + 1)),
            "words": pa.array([*(_pack_values([found[k] for k in by_count[p]]) for p in packs), None], pa.binary()),
            "numbers": pa.array([*(pack_numbers(np.diff(p, prepend=0)) for p in packs),
                                 zstandard.compress(pack_numbers(rank[order]))], pa.binary()),
            "texts": pa.array([None] * len(packs) + [texts], pa.binary()),
            "ids": pa.array([None] * len(packs) + [ids], pa.list_(pa.int64()))})

    number, codes, ids, size = defaultdict(), [], [], 0
    number.default_factory = number.__len__
    for batch in slices(batches):
        for id_, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
            words = split(text or "")
            codes.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
            ids.append(id_)
        size += batch.column("text").nbytes
        if size >= BLOCK_BYTES:
            yield rows()
            number.clear()
            codes, ids, size, block = [], [], 0, block + 1
    if ids:
        yield rows()


@cache
def _encoder(ranks: bytes) -> tiktoken.Encoding:
    # Every word is a piece of its own.
    return tiktoken.Encoding("words", pat_str="(?s).+", mergeable_ranks=read_ranks(ranks), special_tokens={})


def _encode_words(ranks: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace words by their tokens; the rows of a bucket follow one another."""
    encode, known, last = _encoder(ranks).encode_ordinary, {}, None
    for batch in batches:
        tokens = []
        for bucket, packed in zip(batch.column("bucket").to_pylist(), batch.column("words").to_pylist()):
            if bucket != last:
                known, last = {}, bucket
            words = [] if packed is None else _unpack_values(packed).to_pylist()
            for word in words:
                if word not in known:
                    known[word] = np.array(encode(word.decode()), "<u4").tobytes()
            tokens.append(None if packed is None else _pack_values([known[word] for word in words]))
        kept = ["numbers", "texts", "ids"]
        yield pa.RecordBatch.from_arrays([batch.column("block"), pa.array(tokens, pa.binary()), *(batch.column(c) for c in kept)],
                                         ["block", "tokens", *kept])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, pa.Table]]:
    """The describing row of every block and its other rows; they follow one another."""
    held, last = [], None
    for batch in batches:
        block = batch.column("block").to_numpy()
        cuts = np.flatnonzero(np.diff(block, prepend=-1, append=-1))
        for begin, end in zip(cuts, cuts[1:]):
            if held and block[begin] != last:
                yield _described(held)
                held = []
            last = block[begin]
            held.append(batch.slice(begin, end - begin))
    if held:
        yield _described(held)


def _described(batches: list[pa.RecordBatch]) -> tuple[dict, pa.Table]:
    rows = pa.Table.from_batches(batches)
    return rows.filter(rows["ids"].is_valid()).to_pylist()[0], rows.filter(rows["ids"].is_null())


def _cut(values: pa.BinaryArray, order: np.ndarray, texts: np.ndarray) -> pa.BinaryArray:
    """Put the values in order and join those of each text, given how many it has."""
    sizes = np.diff(np.frombuffer(values.buffers()[1], np.int32)[:len(values) + 1]) if len(values) else np.zeros(0, np.int64)
    ends = np.concatenate(([0], np.cumsum(sizes[order], dtype=np.int64)))[np.concatenate(([0], np.cumsum(texts)))]
    return _binary(values.take(pa.array(order)).buffers()[2] or b"", np.diff(ends))


def _join_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tokens of every text of a block."""
    for head, packs in _blocks(batches):
        order = unpack_numbers(zstandard.decompress(head["numbers"]))
        values = pa.concat_arrays([pa.array([], pa.binary()), *(_unpack_values(t) for t in packs["tokens"].to_pylist())])
        numbers = [np.cumsum(unpack_numbers(n)) for n in packs["numbers"].to_pylist()]
        at = np.full(order.max(initial=-1) + 1, -1, dtype=np.int32)
        at[np.concatenate([np.empty(0, np.int64), *numbers])] = np.arange(len(values))
        if (at < 0).any():
            raise ValueError("a block of texts is incomplete")
        ids, texts = pa.array(head["ids"], pa.int64()), unpack_numbers(head["texts"])
        ends = np.concatenate(([0], np.cumsum(texts, dtype=np.int64)))
        # Some texts at a time, as their tokens take far more room than the block.
        for k in range(0, len(texts), _TEXTS):
            some = texts[k:k + _TEXTS]
            tokens = _cut(values, at[order[ends[k]:ends[k + len(some)]]], some)
            yield pa.RecordBatch.from_arrays([ids.slice(k, _TEXTS), tokens], ["id", "tokens"])


def encode_documents(documents: DataFrame, ranks: bytes, id_column: str = "doc_id") -> DataFrame:
    """Return ``id, tokens`` for every row of ``documents(id_column, text)``.

    ``tokens`` holds the token numbers as little-endian unsigned 32-bit integers, equal to what
    the tokenizer library gives for the whole text without special tokens.  ``ranks`` is the content
    of a rank file (see :func:`read_ranks`), which needs a token for every single byte.

    A null or empty text has no tokens.  Repeated rows and ids each give their own row, texts of
    any length stay whole, an empty table gives an empty result, and other columns are ignored.
    However often a word occurs, it takes one entry per block.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    # Some buckets for every task, so that their sizes even out.
    buckets = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = "block long, {} binary, numbers binary, texts binary, ids array<long>"
    words = (rows.mapInArrow(partial(_split_texts, buckets), "bucket long, " + block.format("words"))
             .repartition("bucket").sortWithinPartitions("bucket"))
    encoded = words.mapInArrow(partial(_encode_words, ranks), block.format("tokens"))
    return encoded.repartition("block").sortWithinPartitions("block").mapInArrow(_join_tokens, "id long, tokens binary")


def _token_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut to about ``SLICE_BYTES`` of tokens."""
    for batch in batches:
        rows = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
        yield from (batch.slice(k, rows) for k in range(0, batch.num_rows, rows))


def _split_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct tokens of every slice, and a row that tells where in its texts each stands."""
    for block, batch in enumerate(_token_slices(batches)):
        tokens = [t or b"" for t in batch.column("tokens").to_pylist()]
        distinct, order = np.unique(np.frombuffer(b"".join(tokens), "<u4").astype(np.int64), return_inverse=True)
        n, texts = len(distinct), pack_numbers(np.fromiter(map(len, tokens), np.int64, len(tokens)) // 4)
        whole = pa.RecordBatch.from_pydict({
            "block": np.full(n + 1, block), "token": pa.array([*distinct.tolist(), None], pa.int64()),
            "numbers": pa.array([None] * n + [pack_numbers(order)], pa.binary()), "texts": pa.array([None] * n + [texts], pa.binary()),
            "ids": pa.array([None] * n + [batch.column("id").to_pylist()], pa.list_(pa.int64()))})
        yield from (whole.slice(k, 10_000) for k in range(0, n + 1, 10_000))


def _join_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tokens and the bytes of every text of a block."""
    for head, rows in _blocks(batches):
        if rows["text"].null_count:
            raise ValueError("a token is not in the vocabulary")
        order, texts = unpack_numbers(head["numbers"]), unpack_numbers(head["texts"])
        tokens = rows["token"].to_numpy().astype("<u4")[order]
        text = _cut(pa.concat_arrays([pa.array([], pa.binary()), *rows["text"].chunks]), order, texts)
        yield pa.RecordBatch.from_arrays([pa.array(head["ids"], pa.int64()), _binary(tokens, texts * 4), text], ["id", "tokens", "text"])


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Return ``id, tokens, text`` for every row of ``encoded(id, tokens)``; ``text`` holds the bytes.

    Rows without tokens have empty texts.  A token outside the vocabulary is an error.  The
    vocabulary has one row per token and is broadcast, so the rows stay in their order.
    """
    tokens = encoded.select("id", "tokens").mapInArrow(
        _split_tokens, "block long, token long, numbers binary, texts binary, ids array<long>")
    known = read_ranks(ranks)
    table = encoded.sparkSession.createDataFrame(pa.table({"token": pa.array(known.values(), pa.int64()), "text": list(known)}))
    return tokens.join(F.broadcast(table), "token", "left").mapInArrow(_join_texts, "id long, tokens binary, text binary")
