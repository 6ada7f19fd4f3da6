"""Quality scores from document statistics and histogram gradient-boosted trees."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.llm.boosting import fit_trees, probability
from churnlens.llm.words import Words, slices, split_words

# Labelled rows used for fitting, at most about this many; the rest are left out by a hash of their id.
FIT_ROWS = 20_000
THRESHOLD = 0.3

_IS = {name: np.isin(np.arange(256), list(chars)) for name, chars in {
    "capital": range(65, 91), "small": range(97, 123), "digit": range(48, 58), "blank": b" \t\r\n\x0b\x0c",
    "line": b"\n", "stop": b".?!", "comma": b",;:", "bar": b"|", "mark": b"!?", "symbol": b"#$%&*@^~=+<>{}[]\\_/", "other": range(128, 256),
}.items()}


def row_sums(words: Words, flags: np.ndarray) -> np.ndarray:
    """The number of flagged bytes in every row."""
    total = np.concatenate(([0], np.cumsum(flags)))
    return total[words.bounds[1:]] - total[words.bounds[:-1]]


def word_sums(words: Words, values: np.ndarray) -> np.ndarray:
    """The sum of a value of every word, by row."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64)))
    return total[words.first[1:]] - total[words.first[:-1]]


def _repeated(row: np.ndarray, codes: np.ndarray, rows: int) -> np.ndarray:
    """How many codes of every row stand earlier in the same row."""
    order = np.lexsort((codes, row))
    same = (codes[order][1:] == codes[order][:-1]) & (row[order][1:] == row[order][:-1])
    return np.bincount(row[order][1:][same], minlength=rows).astype(np.float64)


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text: lengths, character shares, word lengths, lines and repetition."""
    words = split_words(texts)
    size = np.diff(words.bounds)
    count = words.counts
    per_byte, per_word = 1 / np.maximum(size, 1), 1 / np.maximum(count, 1)
    length = words.end - words.start
    codes, row = words.codes(), words.row
    pair = codes[:-1] * np.uint64(31) + codes[1:] if len(codes) else codes
    inside = row[1:] == row[:-1] if len(row) else np.empty(0, bool)
    lines = row_sums(words, _IS["line"][words.raw]) + 1
    ends = np.unique(np.concatenate((np.flatnonzero(words.raw == 10), words.bounds[1:])))
    starts = np.concatenate(([0], ends[:-1]))[:len(ends)]
    line_row = np.minimum(np.searchsorted(words.bounds, starts, side="right") - 1, len(size) - 1)
    line_codes = words.span_codes(starts, ends) if len(words.data) else np.zeros(len(ends), np.uint64)
    mean = word_sums(words, length) * per_word
    return np.column_stack([
        np.log1p(size), np.log1p(count), mean, np.sqrt(np.maximum(word_sums(words, length ** 2) * per_word - mean ** 2, 0)),
        *(row_sums(words, flags[words.raw]) * per_byte for flags in _IS.values()),
        word_sums(words, length == 1) * per_word, word_sums(words, length > 12) * per_word,
        word_sums(words, _IS["capital"][words.raw[words.start]]) * per_word,
        np.log1p(lines), count / lines, _repeated(line_row, line_codes, len(size)) / lines,
        _repeated(row, codes, len(size)) * per_word, _repeated(row[1:][inside], pair[inside], len(size)) * per_word,
    ])


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, id_column: str, train: str,
                    rows: int = FIT_ROWS) -> DataFrame:
    """``id, text, label`` of about ``rows`` documents whose label may be learnt.

    The chosen ids are few by that bound, so they are broadcast and the texts stay in place.
    """
    usable = (labels.select(F.col(id_column).cast("long").alias("id"), F.col(label).cast("double").alias("label"))
              .where(F.col("id").isNotNull() & F.col("label").isin(0.0, 1.0))
              .where(train.format(id="id")).groupBy("id").agg(F.max("label").alias("label")))
    share = rows / max(usable.count(), 1)
    chosen = usable.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * share))
    return (documents.select(F.col(id_column).cast("long").alias("id"), F.col("text").cast("string").alias("text"))
            .join(F.broadcast(chosen), "id"))


def featured(sample: DataFrame, features: Callable[[pa.Array], np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, labels and ids of a bounded sample, in id order; one row per id and text."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            values = features(part.column("text"))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), lists], ["id", "label", "features"])

    rows = sorted(map(tuple, sample.select("id", "label", "text").mapInArrow(compute, "id long, label double, features array<double>").collect()))
    width = features(pa.array([""])).shape[1]
    return (np.array([r[2] for r in rows]).reshape(-1, width), np.array([r[1] for r in rows]), np.array([r[0] for r in rows], np.int64))


def _score(features: Callable, model: Callable, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        score = pa.array(np.clip(model(features(part.column("text"))), 0, 1))
        at = part.schema.get_field_index("text")
        yield pa.RecordBatch.from_arrays([score, *(c for i, c in enumerate(part.columns) if i != at)],
                                         ["score", *(n for i, n in enumerate(part.schema.names) if i != at)])


def scored(documents: DataFrame, id_column: str, features: Callable, model: Callable) -> DataFrame:
    """``id, score`` for every document row."""
    return (documents.select(F.col("text").cast("string").alias("text"), F.col(id_column).cast("long").alias("id"))
            .mapInArrow(partial(_score, features, model), "score double, id long").select("id", "score"))


def kept_by_score(documents: DataFrame, features: Callable, model: Callable, below: float) -> DataFrame:
    """The rows of ``documents`` that score below a threshold; whole rows pass by the model, so nothing is joined."""
    whole = documents.select(F.col("text").cast("string").alias("text"), F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    schema = T.StructType([T.StructField("score", T.DoubleType()), whole.schema["row"]])
    kept = whole.mapInArrow(partial(_score, features, model), schema).where(F.col("score") < below)
    return kept.select(*[F.col(f"row.`{c}`") for c in documents.columns])


def score_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", label: str = "quality",
                  train: str = "true") -> DataFrame:
    """Return ``id, score`` (0 to 1, higher: label 1 likelier) for every row of ``documents``.

    ``train`` is a SQL condition on ``{id}`` for the labelled rows that may be
    learnt from; at most about ``FIT_ROWS`` of them are.  Null labels are
    skipped; null and empty texts are scored by their zero statistics; without
    usable labels every score is 0.5.  Only the text feeds the score.
    """
    features, marks, _ = featured(labelled_sample(documents, labels, label, id_column, train), document_statistics)
    trees = fit_trees(features, marks)
    return scored(documents, id_column, document_statistics, lambda x: probability(trees.log_odds(x)))
