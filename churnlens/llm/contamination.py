"""Benchmark passages in training text, found in a positional inverted index.

Index: one row per document holds its postings: the distinct terms, and for
each the sorted word positions.  Rows stay where their text was read, so the
index is spread over all tasks and no word is shuffled.  It is written to the
shared checkpoint folder and holds the terms that the benchmark uses.

Search: every window of ten benchmark words starts from its rarest terms in the
whole corpus, one more than may be missing.  Each place of those proposes one
alignment, and the lists of the other terms, shifted by their offsets and a word
or two, cut the proposals down until too many terms are missing.  What is left
counts if enough terms stand in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.rows import numbered
from churnlens.llm.words import slices, split_words
from churnlens.session import work_root

WINDOW_WORDS = 10
# A window counts as near if at least this share of its terms stand in order.
NEAR_SHARE = 0.8
# Words that may be put in or left out between the terms of a near window.
SHIFT_WORDS = 2
# Places between two rows, so that no window reaches from one into the other.
_GAP = WINDOW_WORDS + SHIFT_WORDS
# Benchmark words searched at once; a larger benchmark is searched in blocks.
BLOCK_WORDS = 2_000_000
# Proposed alignments checked at once.
_PROPOSALS = 1 << 20

_INDEX = "id long, row_id long, n_words long, terms array<int>, counts array<int>, positions array<int>"
_HITS = "id long, row_id long, n_words long, hit_words array<int>, items array<string>, near_items array<string>"


@dataclass
class Phrases:
    """Windows of one benchmark block; all arrays but ``codes`` have a row per window."""

    codes: np.ndarray    # sorted codes of all terms; a term's number is its place here
    terms: np.ndarray    # windows x WINDOW_WORDS term numbers, -1 where a short item ends
    items: np.ndarray    # the item each window belongs to, as text
    order: np.ndarray | None = None    # offsets within the window, rarest term first
    anchors: np.ndarray | None = None  # term, window and offset of the rarest terms of all windows, by term


def read_phrases(ids: list, texts: list[str | None]) -> Phrases:
    """All windows of the benchmark items; an item of fewer words is one window."""
    words = split_words(pa.array(texts, pa.string()))
    codes, terms = np.unique(words.codes(), return_inverse=True)
    windows = [np.empty((0, WINDOW_WORDS), np.int64)]
    items = []
    for item, begin, end in zip(ids, words.first, words.first[1:]):
        own = terms[begin:end]
        if 0 < len(own) < WINDOW_WORDS:
            own = np.append(own, np.full(WINDOW_WORDS - len(own), -1))
        if len(own):
            found = np.unique(np.lib.stride_tricks.sliding_window_view(own, WINDOW_WORDS), axis=0)
            windows.append(found)
            items += [str(item)] * len(found)
    return Phrases(codes, np.concatenate(windows), np.array(items, dtype=object))


def rarest_first(phrases: Phrases, frequency: np.ndarray) -> Phrases:
    """Order the offsets of every window by corpus frequency and list the rarest terms to start from."""
    weight = np.where(phrases.terms >= 0, frequency[phrases.terms], np.iinfo(np.int64).max)
    order = np.argsort(weight, axis=1, kind="stable")
    window, k = np.nonzero(np.arange(WINDOW_WORDS) <= _may_miss((phrases.terms >= 0).sum(axis=1))[:, None])
    offset = order[window, k]
    anchors = np.stack((phrases.terms[window, offset], window, offset))
    return Phrases(phrases.codes, phrases.terms, phrases.items, order, anchors[:, np.argsort(anchors[0], kind="stable")])


def _may_miss(size: np.ndarray) -> np.ndarray:
    """Terms that a near window of so many may lack."""
    return (size * (1 - NEAR_SHARE) + 1e-9).astype(np.int64)


def _index(codes: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        words = split_words(part.column("text"))
        found = words.codes()
        term = np.searchsorted(codes, found)
        term[term == len(codes)] = 0
        known = np.flatnonzero(codes[term] == found) if len(codes) else np.empty(0, np.int64)
        row, term = words.row[known], term[known]
        order = np.lexsort((term, row))
        row, term = row[order], term[order]
        position = (known - words.first[words.row[known]])[order].astype(np.int32)
        new = np.flatnonzero(np.concatenate(([True], (term[1:] != term[:-1]) | (row[1:] != row[:-1])))[:len(term)])
        rows = np.arange(part.num_rows + 1)
        lists = pa.array(np.searchsorted(row[new], rows).astype(np.int32))
        yield pa.RecordBatch.from_arrays([
            part.column("id"), part.column("row_id"), pa.array(words.counts.astype(np.int64)),
            pa.ListArray.from_arrays(lists, pa.array(term[new].astype(np.int32))),
            pa.ListArray.from_arrays(lists, pa.array(np.diff(np.append(new, len(term))).astype(np.int32))),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(row, rows).astype(np.int32)), pa.array(position)),
        ], ["id", "row_id", "n_words", "terms", "counts", "positions"])


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column and the row of each."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(column)), sizes)


def _in_order(terms: np.ndarray, at: np.ndarray, start: np.ndarray) -> np.ndarray:
    """How many terms of each window stand in order near ``start``, each at most SHIFT_WORDS from its offset."""
    # The longest common subsequence, kept for the shifts around the diagonal only.
    best = np.zeros((2 * SHIFT_WORDS + 2, len(start)), dtype=np.int64)
    for offset in range(WINDOW_WORDS):
        for k in range(2 * SHIFT_WORDS + 1):
            same = (terms[:, offset] >= 0) & (at[start + offset + k - SHIFT_WORDS] == terms[:, offset])
            best[k] = np.maximum(best[k] + same, best[k + 1])
            if k:
                best[k] = np.maximum(best[k], best[k - 1])
    return best[2 * SHIFT_WORDS]


def find_phrases(phrases: Phrases, postings: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places where windows stand: window, row, place of its first word in the row, whether it stands exactly."""
    lengths = postings.column("n_words").to_numpy()
    base = np.cumsum(lengths + _GAP) - lengths
    terms, _ = _flat(postings.column("terms"))
    counts, _ = _flat(postings.column("counts"))
    positions, rows = _flat(postings.column("positions"))
    places, place_terms = positions + base[rows], np.repeat(terms, counts)
    at = np.full(int(base[-1] + lengths[-1]) + 2 * _GAP, -1, dtype=np.int32)
    at[places] = place_terms

    size = (phrases.terms >= 0).sum(axis=1)
    may_miss = _may_miss(size)
    anchor_terms, anchor_windows, anchor_offsets = phrases.anchors
    begin, end = (np.searchsorted(anchor_terms, place_terms, side) for side in ("left", "right"))
    total = np.cumsum(end - begin)
    out, done = [], 0
    while done < len(total):
        before = total[done - 1] if done else 0
        stop = max(done + 1, int(np.searchsorted(total, before + _PROPOSALS, side="right")))
        many = (end - begin)[done:stop]
        if many.sum():
            anchor = np.repeat(begin[done:stop] - (np.cumsum(many) - many), many) + np.arange(many.sum())
            window, row = anchor_windows[anchor], np.repeat(rows[done:stop], many)
            start = np.repeat(places[done:stop], many) - anchor_offsets[anchor]
            missing = np.zeros(len(window), dtype=np.int64)
            for k in range(WINDOW_WORDS):
                offset = phrases.order[window, k]
                term = phrases.terms[window, offset]
                absent = np.flatnonzero((term >= 0) & (at[start + offset] != term))
                for shift in (*range(-SHIFT_WORDS, 0), *range(1, SHIFT_WORDS + 1)):
                    absent = absent[at[start[absent] + offset[absent] + shift] != term[absent]]
                missing[absent] += 1
                keep = missing <= may_miss[window]
                if not keep.all():
                    window, row, start, missing = window[keep], row[keep], start[keep], missing[keep]
            own = phrases.terms[window]
            exact = ((own < 0) | (at[start[:, None] + np.arange(WINDOW_WORDS)] == own)).all(axis=1)
            keep = exact | (_in_order(own, at, start) >= size[window] - may_miss[window])
            out.append((window[keep], row[keep], (start - base[row])[keep], exact[keep]))
        done = stop
    empty = np.empty(0, np.int64)
    return tuple(np.concatenate([x[k] for x in out] or [empty]) for k in range(4))


def _search(phrases: Phrases, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = (phrases.terms >= 0).sum(axis=1)
    for whole in batches:
        for first in range(0, whole.num_rows, 1000):
            batch = whole.slice(first, 1000)
            window, row, start, exact = find_phrases(phrases, batch)
            lengths = batch.column("n_words").to_numpy()
            words, items, near = ([[] for _ in lengths] for _ in range(3))
            by_row = np.argsort(row, kind="stable")
            for own in np.split(by_row, np.flatnonzero(np.diff(row[by_row])) + 1) if len(row) else []:
                full, r = own[exact[own].astype(bool)], row[own[0]]
                if len(full):
                    inside = np.zeros(lengths[r] + 1, dtype=np.int64)
                    np.add.at(inside, start[full], 1)
                    np.add.at(inside, start[full] + size[window[full]], -1)
                    words[r] = np.flatnonzero(np.cumsum(inside))
                items[r] = sorted(set(phrases.items[window[full]]))
                near[r] = sorted(set(phrases.items[window[own]]) - set(items[r]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(k) for k in ("id", "row_id", "n_words")]
                + [pa.array(words, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string())), pa.array(near, pa.list_(pa.string()))],
                ["id", "row_id", "n_words", "hit_words", "items", "near_items"])


def _blocks(benchmark: DataFrame, item_column: str) -> Iterator[tuple[list, list]]:
    """The benchmark's items in blocks of about BLOCK_WORDS words, read one partition at a time."""
    ids, texts, size, blocks = [], [], 0, 0
    for item, text in benchmark.select(F.col(item_column).cast("string"), F.col("text").cast("string")).toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text or "") // 5
        if size >= BLOCK_WORDS:
            yield ids, texts
            ids, texts, size, blocks = [], [], 0, blocks + 1
    if ids or not blocks:
        yield ids, texts


def find_contamination(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                       item_column: str = "item_id", row_column: str | None = None) -> DataFrame:
    """Return ``id, row_id, n_words, hit_words, items, near_items`` for every document row.

    ``items`` are the benchmark items with a window of ``WINDOW_WORDS``
    consecutive words in the document, ``hit_words`` the positions inside any
    such window, and ``near_items`` further items of which a window stands
    with a few other words in it.  ``row_id`` tells repeated ids apart; it
    is the ``row_column``, if the documents have one (see :func:`rows.numbered`).
    Words are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased; words are compared by a 64-bit code.  Null and empty texts
    have no words; an item without words matches nothing; items with a null
    id are named ``None``.  Only the id and text columns are used.

    The benchmark is the query set: it is broadcast in blocks of bounded size,
    and each block indexes and searches all documents.
    """
    work_root(documents.sparkSession)
    words = benchmark.agg(F.sum(F.length(F.col("text").cast("string"))) / 5).first()[0] or 0
    if row_column is None and words >= BLOCK_WORDS:
        # The blocks' results are put together by row.
        documents, row_column = numbered(documents.select(*{id_column, "text"}))
    number = F.monotonically_increasing_id() if row_column is None else F.col(row_column)
    rows = documents.select(F.col("text").cast("string").alias("text"), F.col(id_column).cast("long").alias("id"), number.alias("row_id"))
    results = []
    for ids, texts in _blocks(benchmark, item_column):
        phrases = read_phrases(ids, texts)
        index = rows.mapInArrow(partial(_index, phrases.codes), _INDEX).checkpoint()
        # At most one row per term of this block.
        counted = (index.select(F.inline(F.arrays_zip("terms", "counts")))
                   .groupBy("terms").agg(F.sum("counts")).collect())
        frequency = np.zeros(len(phrases.codes) + 1, dtype=np.int64)
        for term, n in counted:
            frequency[term] = n
        results.append(index.mapInArrow(partial(_search, rarest_first(phrases, frequency)), _HITS))
    if len(results) == 1:
        return results[0]
    together = {k: F.array_sort(F.array_distinct(F.flatten(F.collect_list(k)))).alias(k)
                for k in ("hit_words", "items", "near_items")}
    return (reduce(DataFrame.union, results)
            .groupBy("row_id").agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"), *together.values())
            .select("id", "row_id", "n_words", "hit_words", "items", F.array_except("near_items", "items").alias("near_items")))
