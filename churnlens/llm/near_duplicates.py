"""Near-duplicate documents: SimHash fingerprints compared at covering-code anchors.

A covering code is a set of anchors such that every value lies within a fixed
radius of one.  Each 32-bit half of a fingerprint is covered by the perfect
binary Golay code on 23 bits (4,096 code words, radius 3) times all values of
the other 9 bits.  Two fingerprints that differ in at most ``d`` bits differ
in at most ``d // 2`` bits of one half.  A half is copied to every anchor that
is the nearest one of any value within ``d // 2`` bits; all of these lie
within the covering radius plus that threshold.  So each close pair meets at
an anchor, and only fingerprints at the same anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components
from churnlens.llm.words import slices
from churnlens.session import work_root

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the Golay code.
_GOLAY = 0b110001110101
_GOLAY_BITS = 23
# Anchors with more fingerprints are searched by expanding groups instead of all lags.
_FEW = 16


def _remainders(values: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials modulo the code's generator."""
    values = values.copy()
    for bit in range(_GOLAY_BITS - 1, 10, -1):
        values ^= np.where(values >> bit & 1, _GOLAY << bit - 11, 0)
    return values


def _nearest_errors() -> np.ndarray:
    """For every remainder, the only error of at most three bits that leaves it."""
    errors = np.array([sum(1 << b for b in bits) for k in range(4)
                       for bits in combinations(range(_GOLAY_BITS), k)], dtype=np.int64)
    table = np.zeros(2048, dtype=np.int64)
    table[_remainders(errors)] = errors
    return table


def nearest_anchor(halves: np.ndarray) -> np.ndarray:
    """The anchor nearest to every 32-bit value."""
    low = halves & (1 << _GOLAY_BITS) - 1
    return halves ^ _nearest_errors()[_remainders(low)]


def anchors(fingerprints: np.ndarray, max_distance: int = MAX_DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and anchors (half number above bit 32) that fingerprints are copied to."""
    flips = np.array([sum(1 << b for b in bits) for k in range(max_distance // 2 + 1)
                      for bits in combinations(range(32), k)], dtype=np.int64)
    rows, found = [], []
    for half in (0, 1):
        values = (fingerprints.view(np.uint64) >> np.uint64(32 * half) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        near = np.sort(nearest_anchor((values[:, None] ^ flips).ravel()).reshape(-1, len(flips)), axis=1)
        first = np.ones(near.shape, dtype=bool)
        first[:, 1:] = near[:, 1:] != near[:, :-1]
        rows.append(np.nonzero(first)[0])
        found.append(near[first] | half << 32)
    return np.concatenate(rows), np.concatenate(found)


def simhash(texts: list[str | None], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit fingerprints (as int64): a bit is 1 if set in over half of the shingles' hashes.

    A text of fewer words has one shingle; one without words gets 0.
    """
    digest, hashes, counts = xxhash.xxh64_intdigest, [], []
    for text in texts:
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        line = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
        ends = ends[shingle_words - 1:].tolist() or [len(line)] * bool(words)
        hashes += [digest(line[a:b], HASH_SEED) for a, b in zip(starts, ends)]
        counts.append(len(ends))
    return majority_bits(np.array(hashes, dtype=np.uint64), np.array(counts, dtype=np.int64))


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For runs of hashes of the given lengths, the bits that are set in over half of the run; 0 for none."""
    result = np.zeros(len(counts), dtype=np.int64)
    if not len(hashes):
        return result
    # Eight one-byte counters fit a 64-bit lane, and 255 rows can't overflow them.
    lanes = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
    full = np.flatnonzero(counts)
    parts = -(-counts[full] // 255)
    first_part = np.cumsum(parts) - parts
    first_hash = (np.cumsum(counts) - counts)[full]
    inside = np.arange(parts.sum()) - np.repeat(first_part, parts)
    sums = np.add.reduceat(lanes, np.repeat(first_hash, parts) + 255 * inside, axis=0)
    ones = np.add.reduceat(sums.view(np.uint8).reshape(-1, 64).astype(np.int64), first_part, axis=0)
    result[full] = np.packbits(2 * ones > counts[full][:, None], axis=1).view(np.int64).ravel()
    return result


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        prints = pa.array(simhash(part.column("text").to_pylist(), shingle_words))
        yield pa.RecordBatch.from_arrays([part.column("id"), prints], ["id", "fingerprint"])


def _copy_to_anchors(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy(zero_copy_only=False)
        for begin in range(0, len(prints), 20_000):
            part = prints[begin:begin + 20_000]
            rows, found = anchors(part, max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(part[rows])], ["anchor", "fingerprint"])


def _distances(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def _expand(prints: np.ndarray, max_distance: int) -> tuple[list, list]:
    """Spanning links of one anchor's fingerprints: each leaves the search once reached."""
    a, b, left = [], [], prints
    while len(left):
        queue, left = [left[:1]], left[1:]
        while queue:
            for value in queue.pop():
                close = _distances(left, value) <= max_distance
                if close.any():
                    reached, left = left[close], left[~close]
                    a.append(np.full(len(reached), value))
                    b.append(reached)
                    queue.append(reached)
    return a, b


def _compare(anchor: np.ndarray, prints: np.ndarray, max_distance: int) -> pa.RecordBatch:
    begins = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    sizes = np.diff(np.append(begins, len(anchor)))
    a, b = [], []
    for begin, size in zip(begins[sizes > _FEW], sizes[sizes > _FEW]):
        more_a, more_b = _expand(prints[begin:begin + size], max_distance)
        a, b = a + more_a, b + more_b
    few = np.repeat(sizes <= _FEW, sizes)
    anchor, prints = anchor[few], prints[few]
    for lag in range(1, min(_FEW, len(anchor))):
        close = (anchor[lag:] == anchor[:-lag]) & (_distances(prints[lag:], prints[:-lag]) <= max_distance)
        a.append(prints[:-lag][close])
        b.append(prints[lag:][close])
    empty = [np.empty(0, np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a + empty)), pa.array(np.concatenate(b + empty))], ["a", "b"])


def _compare_batches(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Link close fingerprints in rows sorted by anchor; an anchor may span batches."""
    kept = (np.empty(0, np.int64), np.empty(0, np.int64))
    for batch in batches:
        new = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        anchor, prints = (np.concatenate(x) for x in zip(kept, new))
        if not len(anchor):
            continue
        done = int(np.searchsorted(anchor, anchor[-1]))
        if done:
            yield _compare(anchor[:done], prints[:done], max_distance)
        kept = anchor[done:], prints[done:]
    if len(kept[0]):
        yield _compare(*kept, max_distance)


def link_close(at_anchors: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a, b`` between different fingerprints at the same anchor that differ in few bits.

    ``at_anchors`` has ``anchor, fingerprint``.  Where many meet, the links
    span each group of close fingerprints instead of listing all its pairs.
    """
    return (at_anchors.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(partial(_compare_batches, max_distance=max_distance), "a long, b long"))


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Return ``id, fingerprint, component`` for every row of ``documents(id_column, text)``.

    Rows belong together if a chain of fingerprints, each at most
    ``max_distance`` bits from the next, joins them; ``component`` is the
    smallest id of the group.  Other columns are ignored.  Null and blank
    texts have fingerprint 0; repeated rows share a group; null ids never
    become a component's id unless it has no other; an empty table gives an
    empty result.

    Equal fingerprints are folded into one before anything is copied, so
    exact copies cost nothing beyond their own narrow rows.  The final join
    on the fingerprint is a plain one, which adaptive execution splits where a
    fingerprint is frequent.
    """
    work_root(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    prints = texts.mapInArrow(partial(_fingerprint_batches, shingle_words=shingle_words), "id long, fingerprint long").checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    at_anchors = distinct.select("fingerprint").mapInArrow(partial(_copy_to_anchors, max_distance=max_distance),
                                                                "anchor long, fingerprint long")
    roots = connected_components(link_close(at_anchors, max_distance))
    named = (distinct.join(roots, distinct.fingerprint == roots.node, "left")
             .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    smallest = named.groupBy("root").agg(F.min("least").alias("component"))
    components = named.join(smallest, "root").select("fingerprint", "component")
    return prints.join(components, "fingerprint").select("id", "fingerprint", "component")
