"""Lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are compared by their lower-cased words.  Equal ones are folded first.
In short lines one edit changes at most two pairs of neighbouring words.  So if
all pairs are put in one order, the first few of two similar lines, one more than
the edits can change, have a pair in common.  Each short line is copied to those,
rare pairs first.  Long lines would need many pairs; they are copied to a fixed
number of word quadruples, each drawn by hash order, of which two similar lines share
one in about 99 of 100 cases or more.  Every two lines that meet are tested: by length
and a sketch of their words, which rule out most, then by the edit similarity of the words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, combinations, groupby
from operator import itemgetter, ne
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components
from churnlens.llm.packed import pack_numbers, unpack_numbers
from churnlens.llm.rows import numbered
from churnlens.llm.words import WORD_BYTES, Words, scramble, slices, split_words
from churnlens.session import work_root

LEAST_SIMILARITY = 0.8
# Shorter lines are similar to equal ones only; one of four words is to one with a fifth.
_LEAST_WORDS = 4
# Lines of up to so many words meet by word pairs, and every similar two do; longer ones meet by quadruples.
_SHORT = 24
# Of two lines at the least similarity, at least two thirds of all words are common, so a quadruple is with 0.2.
_QUADRUPLES = 21
_ORDERS = np.random.default_rng(7).integers(1 << 31, size=(_QUADRUPLES, 4), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
# Words of 64 bits in a line's sketch.
_SKETCH = 4
_SKETCH_COLUMNS = [f"sketch_{k}" for k in range(_SKETCH)]
# One text in so many is read to learn which word pairs are common, and how many of those are kept.
_SAMPLE, _COMMON_PAIRS = 4, 1 << 18
# Codes have so many bits for their part, which one task sorts at once, and so many within it.
_PART_BITS, _CODE_BITS = 10, 30
# What a packed line is known by; two that share it are told apart by their whole keys.
_SHORT_KEY = "key & 4294967295"
# Codes that a task packs together.
_HELD_CODES = 1 << 19
# In larger groups, lines are first compared with one of them only.
_FEW = 4
# Line keys remembered by a task so that it copies equal lines once.
_SEEN_KEYS = 1 << 20
# Up to this many line keys are handed to all tasks to find their texts; more are joined by a shuffle.
_BROADCAST_KEYS = 500_000


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every line, and its first word (lines + 1 entries)."""
    breaks = np.flatnonzero(words.raw == 10)
    start = np.sort(np.concatenate((words.bounds[:-1], breaks + 1)))
    row = np.searchsorted(words.bounds[:-1], start, side="right") - 1
    # A break that ends a text starts an empty line there, not the next text's first line.
    own = np.bincount(np.searchsorted(words.bounds, breaks, side="right") - 1, minlength=len(words.bounds) - 1) + 1
    row = np.repeat(np.arange(len(own)), own)
    end = np.append(start[1:], words.bounds[-1:])
    return start, end, row, np.append(np.searchsorted(words.start, start), len(words.start))


def _keys(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit code of every line's words in order."""
    place = np.arange(len(codes)) - np.repeat(first[:-1], np.diff(first))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(scramble(codes + place.astype(np.uint64)), dtype=np.uint64)))
    return scramble(total[first[1:]] - total[first[:-1]]).view(np.int64)


def _sketches(codes: np.ndarray, begins: np.ndarray, size: int = _SKETCH) -> np.ndarray:
    """For every line, bits that tell whether an odd number of its words fall on them; an edit flips two at most."""
    bits = np.zeros((len(codes), size), np.uint64)
    bits[np.arange(len(codes)), codes >> np.uint64(32) & np.uint64(size - 1)] = np.uint64(1) << (codes >> np.uint64(40) & np.uint64(63))
    return np.bitwise_xor.reduceat(bits, begins, axis=0) if len(begins) else bits


def _allowed(words):
    """Edits that may lie between two similar lines, the longer one of so many words."""
    return (1 - LEAST_SIMILARITY) * words + 1e-9


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every line with words, and one without a key for every text without such lines."""
    for part in slices(batches):
        words = split_words(part.column("text"))
        _, _, row, first = _lines(words)
        codes = words.codes()
        key = _keys(codes, first)
        line = np.arange(len(row)) - np.searchsorted(row, row)
        worded = np.diff(first) > 0
        lines = np.bincount(row, minlength=part.num_rows)
        keep = worded | ((line == 0) & (np.bincount(row, worded, part.num_rows)[row] == 0))
        rows = pa.array(row[keep])
        sketch = np.zeros((len(row), _SKETCH), np.uint64)
        sketch[worded] = _sketches(codes, first[:-1][worded])
        yield pa.RecordBatch.from_arrays(
            [part.column("id").take(rows), part.column("row_id").take(rows), part.column("text_code").take(rows), pa.array(lines[row[keep]]), pa.array(line[keep]),
             pa.array(key[keep], mask=~worded[keep]), pa.array(np.diff(first)[keep]),
             *(pa.array(sketch[keep, k].view(np.int64)) for k in range(_SKETCH))],
            ["id", "row_id", "text_code", "n_lines", "line", "key", "n_words", *_SKETCH_COLUMNS])


def _quadruples(codes: np.ndarray, line: np.ndarray) -> np.ndarray:
    """``_QUADRUPLES`` numbers for every line, given the lines of all words in order.

    Each stands for the four words that come first in four orders of all words, and for
    the order in which they stand in the line, which edits keep and other lines seldom
    share.  A word that occurs again in a line counts as another word.
    """
    begins = np.flatnonzero(np.diff(line, prepend=-1))
    sizes = np.diff(np.append(begins, len(line)))
    number = np.repeat(np.arange(len(begins), dtype=np.uint64), sizes)
    # The place in the line in 8 bits, exact up to 256 words.
    place = np.arange(len(line)) - np.repeat(begins, sizes)
    place = place * 256 // np.repeat(np.maximum(sizes, 256), sizes)
    # Line, word and place in one number, as numbers are sorted fastest.
    word = number << np.uint64(38) | codes >> np.uint64(34) << np.uint64(8) | place.astype(np.uint64)
    word.sort()
    place = (word & np.uint64(255)).astype(np.uint32)
    word >>= np.uint64(8)
    at = np.arange(len(word))
    again = at - np.maximum.accumulate(np.where(np.diff(word, prepend=~word[:1]) != 0, at, 0))
    word = (scramble((word << np.uint64(34)) + again.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)
    found, ordered = np.empty((len(begins), _QUADRUPLES), np.uint64), np.empty_like(word)
    for k, orders in enumerate(_ORDERS):
        code, places = np.full(len(begins), k, np.uint64), []
        for order in orders:
            np.multiply(word, order, out=ordered)
            ordered &= np.uint32(0xFFFFFF00)
            ordered |= place
            least = np.minimum.reduceat(ordered, begins)
            code = scramble(code + (least >> np.uint32(8)))
            places.append(least & np.uint32(255))
        for a, b in combinations(places, 2):
            code = code * np.uint64(2) + (a < b)
        found[:, k] = scramble(code)
    return found


def _first_codes(batches: Iterator[pa.RecordBatch], common: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes, and the key of each one's line, for the first word pairs of every short line, rare ones first, and the quadruples of every long one.

    ``common`` has the codes and counts of common pairs; if it is None, all pairs of short lines are given and no quadruples.
    """
    # How common a pair is, by the upper 24 bits of its 32-bit code.
    level = np.zeros(1 << 24, np.uint8)
    if common is not None:
        np.maximum.at(level, common[0] >> 8, np.minimum(np.log2(common[1]), 15).astype(np.uint8))
    seen: set[int] = set()
    for part in slices(batches):
        words = split_words(part.column("text"))
        *_, first = _lines(words)
        codes, counts = words.codes(), np.diff(first)
        key = _keys(codes, first)
        if len(seen) > _SEEN_KEYS:
            seen.clear()
        chosen = counts >= _LEAST_WORDS
        chosen[chosen] = [k not in seen and not seen.add(k) for k in key[chosen].tolist()]
        line = np.repeat(np.arange(len(counts)), counts)
        # A line just short enough may be similar to a longer one, so it has quadruples too.
        long = np.flatnonzero((chosen & (counts >= LEAST_SIMILARITY * (_SHORT + 1) - 1e-9))[line]) if common is not None else ()
        if len(long):
            yield _quadruples(codes[long], line[long]).ravel(), np.repeat(key[np.unique(line[long])], _QUADRUPLES)
        chosen &= counts <= _SHORT
        at = np.flatnonzero((line[1:] == line[:-1]) & chosen[line[1:]])
        pair = scramble(codes[at] * np.uint64(3) + codes[at + 1]) >> np.uint64(32)
        # Line, level and code in one number, as numbers are sorted fastest.
        pair |= level[pair >> np.uint64(8)].astype(np.uint64) << np.uint64(32) | line[at].astype(np.uint64) << np.uint64(36)
        pair.sort()
        line = (pair >> np.uint64(36)).astype(np.int64)
        begins = np.flatnonzero(np.diff(line, prepend=-1))
        place = np.arange(len(line)) - np.repeat(begins, np.diff(np.append(begins, len(line))))
        keep = np.diff(pair, prepend=np.uint64(2**64 - 1)) != 0
        if common is not None:
            keep &= place <= 2 * _allowed(counts[line])
        yield pair[keep] & np.uint64((1 << 32) - 1), key[line[keep]]


def _all_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pair, _ in _first_codes(batches, None):
        yield pa.RecordBatch.from_arrays([pa.array(pair.view(np.int64))], ["pair"])


def _pack_codes(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The codes of many lines, a row for each ``part`` of them: sorted ``codes`` as differences, and 32 bits of each one's line key."""
    held, size = [], 0
    for found in chain(_first_codes(batches, common), [None]):
        if found is not None:
            held.append((scramble(found[0] + np.uint64(1)) >> np.uint64(64 - _PART_BITS - _CODE_BITS), found[1].astype(np.uint32)))
            size += len(found[0])
        if not size or found is not None and size < _HELD_CODES:
            continue
        code, key = (np.concatenate(x) for x in zip(*held))
        held, size = [], 0
        order = np.argsort(code)
        code, key = code[order].view(np.int64), key[order]
        part = np.unique(code >> _CODE_BITS)
        cuts = np.searchsorted(code, np.append(part, 1 << _PART_BITS) << _CODE_BITS)
        steps = np.diff(code, prepend=0)
        steps[cuts[:-1]] = code[cuts[:-1]] - (part << _CODE_BITS)
        # All parts are packed at once; a number ends at a byte below 128.
        packed = np.frombuffer(pack_numbers(steps), np.uint8)
        ends = np.append(0, np.flatnonzero(packed < 128) + 1)[cuts]
        yield pa.RecordBatch.from_pydict({
            "part": part, "codes": pa.array([packed[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
            "lines": pa.array([key[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})


def _unpack_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Every part, and the codes that two lines or more share there: sorted numbers of a code and 32 bits for the line."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
    for part, members in groupby(rows, itemgetter(0)):
        found = np.unique(np.concatenate([np.cumsum(unpack_numbers(codes), dtype=np.uint64) << np.uint64(32) | np.frombuffer(lines, np.uint32)
                                          for _, codes, lines in members]))
        same = np.diff(found >> np.uint64(32)) == 0
        yield part, found[np.append(same, False) | np.insert(same, 0, False)]


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows sorted by their first column, cut between groups only: the rows, and every row's group start and end."""
    kept = None
    for batch in chain(batches, [None]):
        if batch is not None:
            rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
            kept = rows if kept is None else np.concatenate((kept, rows))
        if kept is None or not len(kept):
            continue
        done = len(kept) if batch is None else int(np.searchsorted(kept[:, 0], kept[-1, 0]))
        rows, kept = kept[:done], kept[done:]
        if done:
            begins = np.flatnonzero(np.concatenate(([True], rows[1:, 0] != rows[:-1, 0])))
            sizes = np.diff(np.append(begins, done))
            yield rows, np.repeat(begins, sizes), np.repeat(begins + sizes, sizes)


def _meetings(batches: Iterator[pa.RecordBatch], few: int) -> Iterator[pa.RecordBatch]:
    """Links ``x, y`` between the lines that share a code, each given by the lower 32 bits of its key.

    In groups of over ``few`` lines only the first is linked to all; their lines follow as ``code, x``.
    """
    for part, rows in _unpack_codes(batches):
        code, line = (rows >> np.uint64(32)).astype(np.int64) + (part << _CODE_BITS), (rows & np.uint64((1 << 32) - 1)).astype(np.int64)
        begins = np.flatnonzero(np.diff(code, prepend=-1))
        sizes = np.diff(np.append(begins, len(rows)))
        begin, end = np.repeat(begins, sizes), np.repeat(begins + sizes, sizes)
        large = np.flatnonzero(end - begin > few)
        x, y = [begin[large]], [large]
        at, lag = np.flatnonzero(end - begin <= few), 1
        while len(at := at[at + lag < end[at]]):
            x.append(at)
            y.append(at + lag)
            lag += 1
        x, y = np.concatenate(x), np.concatenate(y)
        links = np.unique((line[x] << 32 | line[y]).view(np.uint64)[x != y])
        x, y = (links >> np.uint64(32)).astype(np.int64), (links & np.uint64((1 << 32) - 1)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(links), pa.int64()), pa.array(x), pa.array(y)], ["code", "x", "y"])
        yield pa.RecordBatch.from_arrays([pa.array(code[large]), pa.array(line[large]), pa.nulls(len(large), pa.int64())], ["code", "x", "y"])


def _near_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``code, n_words, key, root, text_code`` of the lines that may be similar to one of another root in their code's group.

    Rows have the sketch too, and are sorted by code and length.
    """
    for rows, _, end in _whole_groups(batches):
        at, lag, found = np.arange(len(rows)), 1, np.zeros(len(rows), bool)
        while len(at := at[at + lag < end[at]]):
            most = _allowed(rows[at + lag, 1])
            near = rows[at + lag, 1] - rows[at, 1] <= most
            # All later lines are longer still.
            at, most = at[near], most[near]
            apart = rows[at, 3] != rows[at + lag, 3]
            a, most = at[apart], most[apart]
            a = a[np.bitwise_count((rows[a, 5:] ^ rows[a + lag, 5:]).view(np.uint64)).sum(axis=1) <= 2 * most]
            found[a] = found[a + lag] = True
            lag += 1
        yield pa.RecordBatch.from_arrays([pa.array(rows[found, k]) for k in range(5)], ["code", "n_words", "key", "root", "text_code"])


def _line_texts(batches: Iterator[pa.RecordBatch], wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """``key, line_text`` for the lines with words whose keys are in the sorted ``wanted``, or for all."""
    for part in slices(batches):
        words = split_words(part.column("text"))
        start, end, _, first = _lines(words)
        key = _keys(words.codes(), first)
        chosen = np.diff(first) > 0
        if wanted is not None:
            chosen &= np.searchsorted(wanted, key, "left") < np.searchsorted(wanted, key, "right")
        worded = np.flatnonzero(chosen)
        # From the first word's start to the last one's end.
        begin, stop = words.start[first[worded]], words.end[first[worded + 1] - 1]
        data = np.where(WORD_BYTES[words.data], words.data, 32).astype(np.uint8)
        texts = [data[a:b].tobytes().decode("utf-8") for a, b in zip(begin.tolist(), stop.tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(key[worded]), pa.array(texts, pa.string())], ["key", "line_text"])


def edit_distance(a: Sequence, b: Sequence) -> int:
    """Insertions, deletions and replacements that turn ``a`` into ``b``.

    A column of the usual table is held as the bits of two integers, the steps
    up and the steps down, so one element of ``b`` costs a few operations.
    """
    same = len(commonprefix((a, b)))
    a, b = a[same:], b[same:]
    same = len(commonprefix((a[::-1], b[::-1])))
    a, b = a[:len(a) - same], b[:len(b) - same]
    if not a or not b:
        return len(a) + len(b)
    where: dict = {}
    for i, item in enumerate(a):
        where[item] = where.get(item, 0) | 1 << i
    full, last = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance = full, 0, len(a)
    for item in b:
        match = where.get(item, 0)
        diagonal = ((match & up) + up ^ up) | match | down
        right_up = (down | ~(diagonal | up)) & full
        right_down = up & diagonal
        distance += bool(right_up & last) - bool(right_down & last)
        right_up = right_up << 1 | 1
        up = (right_down << 1 | ~(diagonal | right_up)) & full
        down = right_up & diagonal & full
    return distance


def _alike(a: list, b: list) -> bool:
    most = _allowed(max(len(a), len(b)))
    # Most similar lines only have some words replaced, which is seen at once.
    return len(a) == len(b) and sum(map(ne, a, b)) <= most or edit_distance(a, b) <= most


def _similar_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(*([text.split() for text in batch.column(k).to_pylist()] for k in ("text_x", "text_y")))
        similar = pa.array([_alike(a, b) for a, b in pairs], pa.bool_())
        yield pa.RecordBatch.from_arrays([batch.column("x").filter(similar), batch.column("y").filter(similar)], ["a", "b"])


def _joining_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``a, b`` between similar lines of one code, fewer than it has lines: each joins two roots that were apart.

    Rows are ``code, n_words, key, root, line_text``, sorted by code and length.
    """
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
    for _, members in groupby(rows, itemgetter(0)):
        _, sizes, keys, roots, texts = zip(*members)
        sizes, root, lines = np.array(sizes), np.unique(roots, return_inverse=True)[1], [text.split() for text in texts]
        words = split_words(pa.array(texts))
        # Here a wide sketch costs nothing, and few unlike lines pass it.
        sketch = _sketches(words.codes(), words.first[:-1], 4 * _SKETCH)
        ends = np.searchsorted(sizes - _allowed(sizes), sizes, side="right")
        links = []
        for i, end in enumerate(ends.tolist()):
            bits = np.bitwise_count(sketch[i + 1:end] ^ sketch[i]).sum(axis=1)
            for j in (i + 1 + np.flatnonzero((root[i + 1:end] != root[i]) & (bits <= 2 * _allowed(sizes[i + 1:end])))).tolist():
                if root[i] != root[j] and _alike(lines[i], lines[j]):
                    links.append((keys[i], keys[j]))
                    root[root == root[j]] = root[i]
        yield pa.RecordBatch.from_arrays([pa.array([link[k] for link in links], pa.int64()) for k in range(2)], ["a", "b"])


def _texts_of(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """``key, line_text`` for ``lines(key, text_code)``, each of which stands in a text of that code."""
    needed = lines.distinct().checkpoint()
    if needed.count() > _BROADCAST_KEYS:
        found = texts.select("text").mapInArrow(partial(_line_texts, wanted=None), "key long, line_text string").join(needed, "key", "left_semi")
    else:
        wanted = np.sort(needed.select("key").toArrow().column("key").to_numpy())
        within = texts.join(F.broadcast(needed.select("text_code").distinct()), "text_code", "left_semi")
        found = within.select("text").mapInArrow(partial(_line_texts, wanted=wanted), "key long, line_text string")
    return found.groupBy("key").agg(F.min("line_text").alias("line_text"))


def _near(links: DataFrame, distinct: DataFrame) -> DataFrame:
    """The links ``x, y`` between lines whose lengths and sketches allow them to be similar, by their whole keys, and their text codes."""
    for k in "xy":
        links = links.join(distinct.select(F.expr(_SHORT_KEY).alias(k), *[F.col(c).alias(f"{c}_{k}") for c in ("key", "text_code", "n_words", *_SKETCH_COLUMNS)]), k)
    most = _allowed(F.greatest("n_words_x", "n_words_y"))
    bits = sum(F.bit_count(F.col(f"{c}_x").bitwiseXOR(F.col(f"{c}_y"))) for c in _SKETCH_COLUMNS)
    return (links.where((F.abs(F.col("n_words_x") - F.col("n_words_y")) <= most) & (bits <= 2 * most))
            .select(F.col("key_x").alias("x"), F.col("key_y").alias("y"), "text_code_x", "text_code_y"))


def _similar_lines(texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """``node, root`` for every line with a similar one; a chain of similar ones runs between all lines of a root."""
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(_SAMPLE)) == 0).select("text")
    common = (sample.mapInArrow(_all_pairs, "pair long").groupBy("pair").count().where("count > 1")
              .orderBy(F.desc("count")).limit(_COMMON_PAIRS).toArrow())
    common = np.stack([common.column(c).to_numpy() for c in ("pair", "count")])
    codes = texts.select("text").mapInArrow(partial(_pack_codes, common=common), "part long, codes binary, lines binary")
    met = (codes.repartition("part").sortWithinPartitions("part")
           .mapInArrow(partial(_meetings, few=_FEW), "code long, x long, y long").checkpoint())
    near = _near(met.where("code IS NULL").select("x", "y").distinct(), distinct).checkpoint()
    found = _texts_of(texts, near.selectExpr("x AS key", "text_code_x AS text_code").union(near.select("y", "text_code_y")))
    x, y = (found.select(F.col("key").alias(k), F.col("line_text").alias(f"text_{k}")) for k in "xy")
    similar = near.select("x", "y").join(x, "x").join(y, "y").mapInArrow(_similar_pairs, "a long, b long")
    roots = connected_components(similar)

    large = (met.where("code IS NOT NULL").select("code", "x").join(distinct.withColumn("x", F.expr(_SHORT_KEY)), "x")
             .join(roots.withColumnRenamed("node", "key"), "key", "left"))
    columns = "code long, n_words long, key long, root long, text_code long"
    apart = (large.select("code", "n_words", "key", F.coalesce("root", "key").alias("root"), "text_code", *_SKETCH_COLUMNS)
             .repartition("code").sortWithinPartitions("code", "n_words").mapInArrow(_near_lines, columns).checkpoint())
    if apart.isEmpty():
        return roots
    more = (apart.join(_texts_of(texts, apart.select("key", "text_code")), "key").select("code", "n_words", "key", "root", "line_text")
            .repartition("code").sortWithinPartitions("code", "n_words").mapInArrow(_joining_links, "a long, b long"))
    return connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))


def find_repeated_lines(documents: DataFrame, id_column: str = "doc_id", row_column: str | None = None) -> DataFrame:
    """Return ``id, row_id, n_lines, repeated`` for every row: the numbers (from 0) of lines to drop.

    Of every group of lines joined by links of at least ``LEAST_SIMILARITY``
    edit similarity of their words, the first in the table stays.  Between lines of
    over 24 words about one link in a hundred at that similarity is missed, fewer above it.  Lines end at line feeds; those without words are never dropped.
    Null and empty texts have one empty line; repeated rows lose all their
    lines but the first row's; other columns are ignored.  ``documents`` must
    give the same rows in the same order when read again, as stored tables do
    while the number of executor cores stays, or have row numbers in ``row_column``.
    """
    work_root(documents.sparkSession)
    number = F.monotonically_increasing_id() if row_column is None else F.col(row_column)
    texts = documents.select(F.col("text").cast("string").alias("text"), F.col(id_column).cast("long").alias("id"), number.alias("row_id"))
    texts = texts.withColumn("text_code", F.xxhash64("text"))
    sketch = "".join(f", {c} long" for c in _SKETCH_COLUMNS)
    lines = texts.mapInArrow(_line_rows, f"id long, row_id long, text_code long, n_lines long, line long, key long, n_words long{sketch}").checkpoint()
    distinct = (lines.where("key IS NOT NULL").groupBy("key")
                .agg(F.min(F.struct("row_id", "line")).alias("place"), *[F.first(c).alias(c) for c in ("text_code", "n_words", *_SKETCH_COLUMNS)])
                .checkpoint())
    roots = _similar_lines(texts, distinct)

    grouped = distinct.join(roots, distinct.key == roots.node, "left").select("key", "place", F.coalesce("root", "key").alias("root"))
    first = grouped.groupBy("root").agg(F.min("place").alias("first"))
    kept = grouped.join(first, "root").select("key", "first")
    dropped = F.when(F.struct("row_id", "line") != F.col("first"), F.col("line"))
    return (lines.join(kept, "key", "left").groupBy("id", "row_id", "n_lines")
            .agg(F.array_sort(F.collect_list(dropped)).alias("repeated")))


def drop_repeated_lines(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``documents`` with the lines that ``find_repeated_lines`` names taken out of ``text``."""
    rows, number = numbered(documents)
    found = find_repeated_lines(rows, id_column, number).where(F.size("repeated") > 0)
    whole = rows.select(F.col(f"`{number}`").alias("row_id"), F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    lines = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("repeated", i.cast("long")))
    text = F.when(F.col("repeated").isNull(), F.col("row.text")).otherwise(F.array_join(lines, "\n"))
    return (whole.join(found.select("row_id", "repeated"), "row_id", "left")
            .select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in documents.columns]))
