"""Training sequences whose lengths are powers of two, each cut from one document.

A document of n tokens becomes full-length pieces and then one piece for each
binary digit of the rest.  Pieces of one length form a bucket, so a batch drawn
from a bucket needs no padding and no sequence crosses documents.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from churnlens.llm.words import slices

MAX_LENGTH = 2048
END_TOKEN = 1
# Texts tokenised at once, and different chunks whose tokens a worker remembers.
_SLICE_BYTES = 4 << 20
_REMEMBERED = 400_000

# Apostrophes and the brackets of special tokens are left alone.
_LETTER_END = "([a-zÀ-ÖØ-öø-ÿ])([,.!?;:$%&#*])"
_SMALL_LETTERS = re.compile("[a-zß-öø-ÿ]+").fullmatch

_PIECES = "id long, start long, length long, doc_tokens long, tokens binary"


class ChunkTokens:
    """Tokens of white-space-separated chunks; each different chunk is encoded once.

    The tokenizer lower-cases, drops white space and never joins text across
    it, nor a letter with punctuation after it, so a text's tokens are those
    of its chunks in turn.  Chunks of small Latin letters skip the tokenizer's
    normalising and splitting, which leave them as they are.
    """

    def __init__(self, model: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.plain = Tokenizer.from_str(model), Tokenizer.from_str(model)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts, self.tokens = np.zeros(1, np.int64), np.empty(0, np.uint32)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts in a row, and the number of tokens of each."""
        if len(self.known) > _REMEMBERED:
            self._forget()
        texts = pc.fill_null(texts, "")
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # special tokens are case-sensitive
            texts = pc.ascii_lower(texts)
        chunks = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, _LETTER_END, r"\1 \2"))
        coded = chunks.flatten().dictionary_encode()
        names = coded.dictionary.to_pylist()
        places = np.fromiter(map(self.known.get, names, repeat(-1)), np.int64, len(names))
        new = np.flatnonzero(places < 0)
        if len(new):
            plain = np.array([_SMALL_LETTERS(names[i]) is not None for i in new])
            new = np.concatenate((new[plain], new[~plain]))
            fresh = [e.ids for tokenizer, own in ((self.plain, new[:plain.sum()]), (self.tokenizer, new[plain.sum():]))
                     for e in tokenizer.encode_batch_fast([names[i] for i in own], add_special_tokens=False)]
            places[new] = np.arange(len(self.known), len(self.known) + len(new))
            self.known.update(zip((names[i] for i in new), places[new].tolist()))
            sizes = np.fromiter(map(len, fresh), np.int64, len(fresh))
            self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(sizes)))
            self.tokens = np.concatenate((self.tokens, np.fromiter((t for ids in fresh for t in ids), np.uint32, sizes.sum())))
        chunk = places[coded.indices.to_numpy()]
        sizes = self.starts[chunk + 1] - self.starts[chunk]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        tokens = self.tokens[np.repeat(self.starts[chunk] - ends[:-1], sizes) + np.arange(ends[-1])]
        bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(chunks).to_numpy())))
        return tokens, np.diff(ends[bounds])


@lru_cache(maxsize=2)
def _chunk_tokens(model: str) -> ChunkTokens:
    return ChunkTokens(model)


def piece_lengths(tokens: int, longest: int = MAX_LENGTH) -> list[int]:
    """Full-length pieces, then the binary digits of the rest, largest first."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << b for b in range(longest.bit_length() - 1, -1, -1) if rest >> b & 1]


def _pack(model: str, end_token: int, longest: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = _chunk_tokens(model)
    for part in slices(batches, limit=_SLICE_BYTES):
        tokens, sizes = encoder.encode(part.column("text"))
        tokens = np.insert(tokens, np.cumsum(sizes), end_token).astype("<u4")
        sizes = sizes + 1
        lengths = [piece_lengths(n, longest) for n in sizes.tolist()]
        row = np.repeat(np.arange(len(sizes)), list(map(len, lengths)))
        length = np.fromiter((n for own in lengths for n in own), np.int64, len(row))
        ends = np.cumsum(length)
        data = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(length), [None, pa.py_buffer(np.concatenate(([0], 4 * ends))), pa.py_buffer(tokens)])
        yield pa.RecordBatch.from_arrays([
            part.column("id").take(pa.array(row)), pa.array(ends - length - (np.cumsum(sizes) - sizes)[row]),
            pa.array(length), pa.array(sizes[row]), data.cast(pa.binary())], ["id", "start", "length", "doc_tokens", "tokens"])


def pack_documents(documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                   end_token: int = END_TOKEN, max_length: int = MAX_LENGTH) -> DataFrame:
    """Return one row per training sequence: ``id, start, length, doc_tokens, tokens, sequence_id``.

    ``tokens`` holds the ids as little-endian unsigned 32-bit numbers,
    ``start`` counts the document's tokens before them, ``doc_tokens`` all of
    the document's with its end token.  ``length`` is a power of two up to
    ``max_length`` (itself one) and names the bucket.  Null and empty texts
    give the end token alone; repeated rows are packed each for itself; other
    columns are ignored.  The tokenizer must drop white space; its file is
    read here and sent along, so workers need no copy.
    """
    model = Path(tokenizer_file).read_text(encoding="utf-8")
    return (documents.select(F.col(id_column).cast("long").alias("id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(partial(_pack, model, end_token, max_length), _PIECES)
            .withColumn("sequence_id", F.monotonically_increasing_id()))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the sequences of each length to a folder of its own, ready for batches of equal length."""
    sequences.write.partitionBy("length").parquet(path)
