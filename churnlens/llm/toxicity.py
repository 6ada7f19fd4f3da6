"""Toxicity scores from a learnt lexicon, dense features, boosted trees and isotonic calibration."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.boosting import fit_isotonic, fit_trees
from churnlens.llm.quality import featured, kept_by_score, labelled_sample, row_sums, scored, word_sums
from churnlens.llm.words import Words, slices, split_words, word_codes

# Labelled rows learnt from, at most about this many, and the most entries the lexicon may have.
FIT_ROWS = 24_000
LEXICON_SIZE = 20_000
# An entry occurs in this many sampled documents and is this much likelier (in log-odds) in toxic ones.
LEAST_DOCUMENTS = 6
LEAST_WEIGHT = 1.0
THRESHOLD = 0.3

# Entries are whole words and word beginnings of so many bytes, which also catch inflected forms.
_BEGINNINGS = (4, 5, 6)
_NEAR_WORDS = 5
_SECOND_PERSON = ("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre "
                  "tú ti usted ustedes vosotros")
_MARKS = np.isin(np.arange(256), list(b"!?"))
_DISGUISES = np.isin(np.arange(256), list(b"$@*#%!1034+"))


def _entries(words: Words) -> list[np.ndarray]:
    """Codes of every word and of its beginnings; each kind has codes of its own."""
    return [words.codes()] + [words.span_codes(words.start, np.minimum(words.start + n, words.end)) ^ np.uint64(n)
                              for n in _BEGINNINGS]


def count_entries(texts: pa.Array, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries, the texts each occurs in, and how many of those are toxic."""
    words = split_words(texts)
    row = words.row
    codes, toxic = [], []
    for kind in _entries(words):
        order = np.lexsort((row, kind))
        first = np.ones(len(order), dtype=bool)
        first[1:] = (kind[order][1:] != kind[order][:-1]) | (row[order][1:] != row[order][:-1])
        codes.append(kind[order][first])
        toxic.append(labels[row[order][first]])
    codes, at = np.unique(np.concatenate(codes), return_inverse=True)
    return codes, np.bincount(at, minlength=len(codes)), np.bincount(at, np.concatenate(toxic), len(codes))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        codes, documents, toxic = count_entries(part.column("text"), part.column("label").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(documents), pa.array(toxic.astype(np.int64))],
                                         ["entry", "documents", "toxic"])


def _lexicon(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Codes, sorted, and weights of the entries that mark toxic documents."""
    size = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    balance = np.log((size[0] - size[1] + 1) / (size[1] + 1))
    weight = F.log((F.col("toxic") + 0.5) / (F.col("documents") - F.col("toxic") + 0.5)) + F.lit(float(balance))
    found = (sample.mapInArrow(_count, "entry long, documents long, toxic long")
             .groupBy("entry").agg(F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic"))
             .where(F.col("documents") >= LEAST_DOCUMENTS).withColumn("weight", weight).where(F.col("weight") >= LEAST_WEIGHT)
             .orderBy(F.desc(F.col("weight") * F.sqrt("documents")), "entry").limit(LEXICON_SIZE).collect())
    codes = np.array([r.entry for r in found], np.int64).view(np.uint64)
    order = np.argsort(codes)
    return codes[order], np.array([r.weight for r in found], np.float64)[order]


def toxicity_features(lexicon: tuple[np.ndarray, np.ndarray], texts: pa.Array) -> np.ndarray:
    """Lexicon densities, second-person words near a hit, capitals, punctuation and disguised spellings."""
    codes, weights = lexicon
    words = split_words(texts)
    per_word = 1 / np.maximum(words.counts, 1)
    per_byte = 1 / np.maximum(np.diff(words.bounds), 1)
    columns, strongest = [], np.zeros(len(words.start))
    for kind in _entries(words):
        at = np.searchsorted(codes, kind)
        at[at == len(codes)] = 0
        weight = np.where(codes[at] == kind, weights[at], 0.0) if len(codes) else np.zeros(len(kind))
        columns += [word_sums(words, weight) * per_word, word_sums(words, weight > 2), word_sums(words, weight > 2) * per_word]
        strongest = np.maximum(strongest, weight)
    hits = np.concatenate(([0], np.cumsum(strongest > 2)))
    addressed = np.flatnonzero(np.isin(words.codes(), word_codes(_SECOND_PERSON)))
    row = words.row[addressed]
    near = hits[np.minimum(addressed + _NEAR_WORDS + 1, words.first[row + 1])] - hits[np.maximum(addressed - _NEAR_WORDS, words.first[row])]
    raw = words.raw
    letter = np.zeros(256, dtype=bool)
    letter[65:91] = letter[97:123] = True
    disguised = np.zeros(len(raw), dtype=bool)
    disguised[1:-1] = letter[raw[:-2]] & _DISGUISES[raw[1:-1]] & letter[raw[2:]]
    return np.column_stack([
        *columns, np.bincount(row, near, len(per_word)) * per_word, np.bincount(row, minlength=len(per_word)) * per_word,
        row_sums(words, (raw >= 65) & (raw <= 90)) * per_byte, row_sums(words, _MARKS[raw]) * per_byte,
        row_sums(words, disguised) * per_word, np.log1p(words.counts)])


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", label: str = "toxic",
                 train: str = "true") -> tuple[Callable, Callable]:
    """Learn what to measure in texts, and the calibrated probability of label 1 given that.

    ``train`` is a SQL condition on ``{id}`` for the labelled rows that may be
    learnt from; at most about ``FIT_ROWS`` of them are.  They are dealt into
    three parts: one gives the lexicon, one the trees, one the calibration, so
    no step is fitted to what an earlier one has seen.  Null labels are
    skipped; without usable labels every probability is 0.5.
    """
    sample = labelled_sample(documents, labels, label, id_column, train, FIT_ROWS)
    part = F.pmod(F.xxhash64("id", F.lit("part")), F.lit(10))
    features = partial(toxicity_features, _lexicon(sample.where(part < 4)))
    values, marks, ids = featured(sample.where(part >= 4), features)
    calibrates = ids % 4 == 0
    trees = fit_trees(values[~calibrates], marks[~calibrates])
    points = fit_isotonic(trees.log_odds(values[calibrates]), marks[calibrates])
    return features, lambda x: np.interp(trees.log_odds(x), *points)


def score_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", label: str = "toxic",
                   train: str = "true") -> DataFrame:
    """Return ``id, score`` for every row of ``documents``; see ``fit_toxicity``.

    Only the text feeds the score; null and empty texts are scored by their
    zero features, and repeated rows alike.
    """
    return scored(documents, id_column, *fit_toxicity(documents, labels, id_column, label, train))


def drop_toxic(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", label: str = "toxic",
               train: str = "true", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``documents`` that score below ``threshold``, with the same columns; see ``fit_toxicity``."""
    return kept_by_score(documents, *fit_toxicity(documents, labels, id_column, label, train), threshold)
