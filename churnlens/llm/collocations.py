"""Phrases whose words stand together far more often than chance would have it.

Every word begins one window: itself and the words that follow it in its piece of text, up to
the longest phrase length, padded where the piece ends.  Only these longest windows are
counted; a ROLLUP over their word columns sums them for every shorter phrase.

Most windows hold rare words, which no frequent phrase does.  So words, then pairs of words, and
so on up to the longest phrases are first counted in a fixed number of hash buckets.  A window ends
before the first word that makes it a phrase in a rare bucket, or one with a part in a rare bucket.
That loses no frequent phrase, whatever else shares its bucket, and leaves few different windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnlens.llm.packed import pack_numbers, unpack_numbers
from churnlens.llm.words import Words, scramble, slices, split_words
from churnlens.plans.joins import join_small
from churnlens.session import work_root

# No phrase crosses these; words end at them, spaces and tabs.
_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
_WORD = ~_BREAKS
_WORD[list(b" \t")] = False

# Hash buckets of a filter.  More of them keep a larger corpus's windows short; results are the same.
BUCKETS = 1 << 26
# Buckets that are summed together.
_PART = 1 << 20
# Different windows that a task holds before it writes them.
_HELD_WINDOWS = 1 << 18
# Parts of a language's windows, each summed by one task.
_WINDOW_PARTS = 256


class _Chain:
    """The words of a slice, a code of each with its language, and the phrases that begin with it.

    ``filters`` has a bit per bucket for phrases of one word, of two and so on.  ``size`` and ``window`` are the
    words and the code of the longest phrase that passes; ``longer`` are the codes of phrases of one word more
    than there are filters, all of whose parts pass.
    """

    def __init__(self, batch: pa.RecordBatch, filters: list[np.ndarray]) -> None:
        self.words = words = split_words(batch.column("text"), _WORD)
        langs = batch.column("lang").dictionary_encode()
        seeds = np.array([xxhash.xxh64_intdigest(x) for x in langs.dictionary.to_pylist()], dtype=np.uint64)
        row = words.row
        self.lang = langs.indices.to_numpy()[row]
        code = codes = scramble(words.codes() ^ seeds[self.lang])
        breaks = np.concatenate(([0], np.cumsum(_BREAKS[words.data])))[words.start]
        linked = (np.roll(row, -1) == row) & (np.roll(breaks, -1) == breaks)
        linked[-1:] = False
        there = np.ones(len(row), dtype=bool)
        # A rare word's window is empty, so that every word still counts for its language.
        self.size, self.window = np.zeros(len(row), dtype=np.int64), seeds[self.lang]
        for k, bits in enumerate(filters):
            there &= _passes(bits, code)
            self.size += there
            self.window = np.where(there, code, self.window)
            there = there & linked & np.roll(there, -1)
            code = scramble(code * np.uint64(3) + np.roll(codes, -1 - k))
        self.longer = code[there]


def _passes(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    bucket = codes % np.uint64(BUCKETS)
    return bits[bucket >> np.uint64(3)] >> (bucket & np.uint64(7)).astype(np.uint8) & 1 > 0


def _unpacked(filters: list[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(zstandard.decompress(f), np.uint8) for f in filters]


def _count_buckets(filters: list[bytes], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the phrases of one word more than there are filters."""
    bits = _unpacked(filters)
    for batch in slices(batches):
        bucket, n = np.unique((_Chain(batch, bits).longer % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(n)], ["bucket", "n"])


def _pack_counts(filters: list[bytes], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of every slice, a row for each part of the buckets."""
    for batch in _count_buckets(filters, batches):
        bucket, n = (c.to_numpy() for c in batch.columns)
        part = np.unique(bucket // _PART)
        cuts = np.searchsorted(bucket, np.append(part, BUCKETS) * _PART)
        spans = list(zip(cuts, cuts[1:]))
        yield pa.RecordBatch.from_pydict({
            "part": part, "buckets": pa.array([pack_numbers(np.diff(bucket[a:b] % _PART, prepend=0)) for a, b in spans], pa.binary()),
            "counts": pa.array([pack_numbers(n[a:b]) for a, b in spans], pa.binary())})


def _sum_counts(least: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bit per bucket of every part, set if it counts ``least`` or more; the rows of a part follow one another."""
    last, total = None, np.zeros(_PART, dtype=np.int64)

    def bits() -> pa.RecordBatch:
        packed = np.packbits(total >= least, bitorder="little")
        return pa.RecordBatch.from_pydict({"part": [last], "bits": [packed.tobytes()]})

    for batch in batches:
        for part, buckets, counts in zip(*(c.to_pylist() for c in batch.columns)):
            if part != last:
                if last is not None:
                    yield bits()
                last, total[:] = part, 0
            total[np.cumsum(unpack_numbers(buckets))] += unpack_numbers(counts)
    if last is not None:
        yield bits()


def _filter(rows: DataFrame, least: int, filters: list[bytes]) -> np.ndarray:
    """One bit per bucket, set if its phrases of one word more than there are filters occur at least so often."""
    counts = rows.mapInArrow(partial(_pack_counts, filters), "part long, buckets binary, counts binary")
    # At most BUCKETS / 8 bytes in all.
    parts = counts.repartition("part").sortWithinPartitions("part").mapInArrow(partial(_sum_counts, least), "part long, bits binary").collect()
    bits = np.zeros(BUCKETS // 8, dtype=np.uint8)
    for part, found in parts:
        bits[part * len(found):(part + 1) * len(found)] = np.frombuffer(found, np.uint8)
    return bits


def _filters(rows: DataFrame, least: int, longest: int) -> list[bytes]:
    """The filters for phrases of one word, of two and so on, up to the first that nothing passes."""
    filters: list[bytes] = []
    for _ in range(longest):
        bits = _filter(rows, least, filters)
        # Compressed, as most are nearly empty.
        filters.append(zstandard.compress(bits))
        if not bits.any():
            break
    return filters


def _texts(words: Words, which: np.ndarray, there: np.ndarray) -> pa.Array:
    """The words with these numbers as text, empty where not ``there``."""
    which = np.where(there, which, 0)
    start, size = words.start[which], np.where(there, words.end[which] - words.start[which], 0)
    bounds = np.concatenate(([0], np.cumsum(size)))
    data = words.data[np.arange(bounds[-1]) + np.repeat(start - bounds[:-1], size)]
    return pa.Array.from_buffers(pa.string(), len(size), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])


def _count_windows(filters: list[bytes], longest: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the different windows of a task, one word per column, and name the part each belongs to; each is written once for all slices that have it."""
    bits = _unpacked(filters)
    names = ["lang", "part", *(f"w{k + 1}" for k in range(longest))]
    # Sorted codes of the windows held, the number of each one's row, and counts and words by row.
    codes, rows, counts, texts = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), []
    for batch in chain(slices(batches), [None]):
        if batch is not None:
            found = _Chain(batch, bits)
            window, first, n = np.unique(found.window, return_index=True, return_counts=True)
            at = np.searchsorted(codes, window)
            new = np.searchsorted(codes, window, side="right") == at
            counts[rows[at[~new]]] += n[~new]
            codes = np.insert(codes, at[new], window[new])
            rows = np.insert(rows, at[new], len(counts) + np.arange(new.sum()))
            counts = np.append(counts, n[new])
            langs = batch.column("lang").dictionary_encode().dictionary
            for begin in range(0, new.sum(), 10_000):
                at = first[new][begin:begin + 10_000]
                columns = [_texts(found.words, at + k, found.size[at] > k) for k in range(longest)]
                part = (window[new][begin:begin + 10_000] % np.uint64(_WINDOW_PARTS)).astype(np.int64)
                texts.append(pa.RecordBatch.from_arrays([langs.take(pa.array(found.lang[at])), pa.array(part), *columns], names))
        if batch is None or len(counts) > _HELD_WINDOWS:
            begin = 0
            for part in texts:
                yield part.append_column("n", pa.array(counts[begin:begin + part.num_rows]))
                begin += part.num_rows
            codes, rows, counts, texts = codes[:0], rows[:0], counts[:0], []


def _pack_windows(filters: list[bytes], longest: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of a task and their counts, a row for each language and part: sorted and compressed, as tasks share most of them."""
    held: list[pa.RecordBatch] = []
    for batch in chain(_count_windows(filters, longest, batches), [None]):
        if batch is not None:
            held.append(batch)
        if not held or batch is not None and sum(b.num_rows for b in held) < _HELD_WINDOWS:
            continue
        table, held = pa.Table.from_batches(held), []
        words = [table.column(f"w{k + 1}").cast(pa.binary()) for k in range(longest)]
        table = table.select(["lang", "part", "n"]).append_column("window", pc.binary_join_element_wise(*words, b" "))
        table = table.sort_by([(c, "ascending") for c in ("lang", "part", "window")])
        rows = []
        for (lang, part), members in groupby(zip(*(table.column(c).to_pylist() for c in ("lang", "part", "window", "n"))), itemgetter(0, 1)):
            *_, windows, counts = zip(*members)
            rows.append((lang, part, zstandard.compress(b"\n".join(windows)), zstandard.compress(np.array(counts, np.int64).tobytes())))
        yield pa.RecordBatch.from_pydict(dict(zip(("lang", "part", "windows", "counts"), zip(*rows))))


def _sum_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window once, its words with a space between them; the rows of a language's part follow one another."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
    for (lang, _), members in groupby(rows, itemgetter(0, 1)):
        total: dict[bytes, int] = {}
        for *_, windows, counts in members:
            for window, n in zip(zstandard.decompress(windows).split(b"\n"), np.frombuffer(zstandard.decompress(counts), np.int64).tolist()):
                total[window] = total.get(window, 0) + n
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(total), pa.string()), pa.array(list(total), pa.binary()).view(pa.string()),
                                          pa.array(list(total.values()), pa.int64())], ["lang", "window", "n"])


def count_phrases(documents: DataFrame, least: int, longest: int, lang_column: str = "lang") -> DataFrame:
    """Return ``lang, phrase, words, n`` for every phrase of up to ``longest`` words that occurs ``least`` times.

    ``n`` counts all occurrences, overlapping ones too.  The row with an empty phrase and 0 words
    counts all words of the language.
    """
    rows = documents.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    filters = _filters(rows, least, longest)
    names = [f"w{k + 1}" for k in range(longest)]
    packed = rows.mapInArrow(partial(_pack_windows, filters, longest), "lang string, part long, windows binary, counts binary")
    windows = (packed.repartition("lang", "part").sortWithinPartitions("lang", "part").mapInArrow(_sum_windows, "lang string, window string, n long")
               .select("lang", *[F.split("window", " ")[k].alias(c) for k, c in enumerate(names)], "n"))
    sums = windows.rollup("lang", *names).agg(F.sum("n").alias("n"), (longest - F.bit_count(F.grouping_id())).alias("words"))
    # A phrase that ends with padding is no phrase of that length.
    whole = (F.col("words") == 0) | (F.element_at(F.array(*names), F.greatest("words", F.lit(1))) != "") & (F.col("n") >= least)
    return sums.where((F.col("words") >= 0) & whole).select("lang", F.concat_ws(" ", *names).alias("phrase"), "words", "n")


def find_collocations(documents: DataFrame, least: int = 100, longest: int = 5, top: int = 2000,
                      lang_column: str = "lang") -> DataFrame:
    """Return the ``top`` phrases of 2 to ``longest`` words for every language of ``documents(lang, text)``.

    Columns: ``lang, rank, phrase, n, n_left, n_right, n_words, score``.  The score is 1000 times
    how much more often the phrase occurs than its two parts would meet by chance, rounded down,
    at the cut where that is lowest (of equal ones the first).  Phrases occur ``least`` times or more,
    and none stands in a longer such phrase that occurs as often.  Words are lower-cased (A-Z).

    Null and empty texts have no words; a null language is ``und``; repeated rows count each time;
    texts of any length are read whole; an empty table gives an empty result; ties go to the more
    frequent phrase, then to the first in byte order.  Other columns are ignored.
    """
    work_root(documents.sparkSession)
    counted = count_phrases(documents, least, longest, lang_column).checkpoint()
    phrases = counted.where("words > 1").drop("words")
    cuts = (counted.where("words > 1").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', cut - words)")))
    for side in ("left", "right"):
        cuts = cuts.join(counted.where("words > 0").select("lang", F.col("phrase").alias(side), F.col("n").alias(f"n_{side}")), ["lang", side])
    cuts = join_small(cuts, counted.where("words = 0").select("lang", F.col("n").alias("n_words")), "lang")
    # Exact beyond 64 bits.
    score = F.expr("(CAST(1000 AS DECIMAL(38, 0)) * n * n_words) DIV (CAST(n_left AS DECIMAL(38, 0)) * n_right)")
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "cut", "n_left", "n_right", "n_words")).alias("at"))

    inner = F.expr("""flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1),
                      begin -> array_join(slice(split(phrase, ' '), begin, size), ' '))))""")
    longer = (counted.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("n_longer")))
    kept = (phrases.join(longer, ["lang", "phrase"], "left").where("n_longer IS NULL OR n_longer < n")
            .join(scored, ["lang", "phrase"]).select("lang", "phrase", "n", "at.*"))

    order = [F.desc("score"), F.desc("n"), "phrase"]
    # Ranked in parts first, so that no task gets all phrases of a common language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(256))
    best = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "n", "n_left", "n_right", "n_words", "score")
