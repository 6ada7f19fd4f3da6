"""License notices found by diagonal voting and checked word by word.

Every pair of neighbouring words in a text that also stands in a template votes
for an alignment: the text position minus the template position, its diagonal.
Diagonals a few words apart are merged, so a notice with a word more or less
stays one span.  Where votes come from enough different places of the template,
the span's words are aligned with the template's in order, and the templates
that fit a place best give it their labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.words import slices, split_words, word_codes

# A phrase must stand word for word and names its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Opening words of common notices; these may be changed a little.
NOTICES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "apache": "licensed under the apache license version 2 0 you may not use this file except in compliance with the license",
    "gpl": "this work is licensed under the gnu general public license version 3",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "mpl": "this source code form is subject to the terms of the mozilla public license",
    "cc-by": "licensed under cc by 4 0",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "cc-by-nd": "licensed under cc by nd 4 0",
    "cc-by-nc-sa": "licensed under cc by nc sa 4 0",
    "cc-by-nc-nd": "licensed under cc by nc nd 4 0",
}
# Words that may be put in at one place of a notice; diagonals at most this far apart belong to one span.
SHIFT_WORDS = 3
# One change is allowed for so many words of a notice, and one at least.
WORDS_PER_CHANGE = 7

_RESULT = ("id long, n_words long, n_phrases long, first_word long, last_word long, phrase_labels string, "
           "labels string, score double")


def _pairs(codes: np.ndarray) -> np.ndarray:
    """A code of every two neighbouring words."""
    return codes[:-1] * np.uint64(3) + codes[1:]


def allowed_changes(words: int) -> int:
    return max(1, words // WORDS_PER_CHANGE)


def align(template: list[int], text: list[int]) -> list[tuple[int, int, int, int]]:
    """``changes, missing, first, last`` for every place where ``text`` holds the template's words in order.

    A missing or replaced word is one change, and so are up to SHIFT_WORDS words put in at one place.
    """
    most, size, found = allowed_changes(len(template)), len(template), []
    where: dict[int, list[int]] = {}
    for j, word in enumerate(template):
        where.setdefault(word, []).append(j)
    recent: list[tuple[int, int, tuple[int, int, int]]] = []
    for i, word in enumerate(text):
        recent = [r for r in recent if i - r[0] <= most + SHIFT_WORDS + 1]
        new = []
        for j in where.get(word, ()):
            ways = [(j, j, i)]
            for at, before, (changes, missing, first) in recent:
                left_out, put_in = j - before - 1, i - at - 1
                if 0 <= left_out and put_in <= left_out + SHIFT_WORDS:
                    ways.append((changes + max(left_out, put_in > 0), missing + left_out, first))
            best = min(ways)
            if best[0] <= most:
                new.append((i, j, best))
                rest = size - 1 - j
                if best[0] + rest <= most:
                    found.append((best[0] + rest, best[1] + rest, best[2], i))
        recent += new
    return found


def _spans(pairs: np.ndarray, row: np.ndarray, template: np.ndarray) -> list[tuple[int, int]]:
    """First and last word of every span with votes from enough places of the template."""
    own = _pairs(template)
    order = np.argsort(own)
    low, high = (np.searchsorted(own[order], pairs[0], side) for side in ("left", "right"))
    many = high - low
    at = np.repeat(pairs[1], many)
    place = order[np.repeat(low - (np.cumsum(many) - many), many) + np.arange(many.sum())]
    by = np.lexsort((at - place, row[at]))
    at, place = at[by], place[by]
    apart = np.flatnonzero((np.diff(at - place) > SHIFT_WORDS) | (np.diff(row[at]) != 0)) + 1
    least = max(1, len(own) - 2 * allowed_changes(len(template)))
    begins, ends = np.append(0, apart), np.append(apart, len(at))
    return [(int(at[a:b].min()), int(at[a:b].max()) + 1) for a, b in zip(begins, ends) if b - a >= least and len(np.unique(place[a:b])) >= least]


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    phrases = {name: word_codes(text) for text, name in PHRASES.items()}
    notices = {name: word_codes(text) for name, text in NOTICES.items()}
    known = np.unique(np.concatenate([_pairs(t) for t in notices.values()]))
    # Whether a template's pair starts with these 16 bits; rules out most pairs at once.
    likely = np.zeros(1 << 16, dtype=bool)
    likely[known >> np.uint64(48)] = True
    for part in slices(batches):
        words = split_words(part.column("text"))
        codes, row, first = words.codes(), words.row, words.first
        places: list[list[int]] = [[] for _ in range(part.num_rows)]
        exact, near = ([set() for _ in places] for _ in range(2))
        score = np.zeros(part.num_rows)
        for name, phrase in phrases.items():
            at = np.flatnonzero(codes[:max(0, len(codes) - len(phrase) + 1)] == phrase[0])
            for k in range(1, len(phrase)):
                at = at[(codes[at + k] == phrase[k]) & (row[at + k] == row[at])]
            for i, r in zip(at.tolist(), row[at].tolist()):
                places[r].append(i - int(first[r]))
                exact[r].add(name)
                score[r] = 1

        pairs = _pairs(codes)
        at = np.flatnonzero(likely[pairs >> np.uint64(48)])
        at = at[row[at] == row[at + 1]] if len(at) else at
        found: dict[int, list[tuple]] = {}
        for name, template in notices.items():
            for begin, end in _spans((pairs[at], at), row, template) if len(at) else ():
                r = int(row[begin])
                begin, end = max(begin - len(template), int(first[r])), min(end + len(template), int(first[r + 1]) - 1)
                found.setdefault(r, []).extend(
                    (changes, missing, begin + a, begin + b, name)
                    for changes, missing, a, b in align(template.tolist(), codes[begin:end + 1].tolist()))
        for r, fits in found.items():
            for changes, missing, a, b, name in fits:
                if not any(x[:2] < (changes, missing) and x[2] <= b and a <= x[3] for x in fits):
                    near[r].add(name)
                    score[r] = max(score[r], 1 - changes / len(notices[name]))

        joined = [",".join(sorted(x)) for x in exact], [",".join(sorted(x | y)) for x, y in zip(exact, near)]
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array(words.counts.astype(np.int64)), pa.array([len(p) for p in places], pa.int64()),
             *(pa.array([pick(p, default=None) for p in places], pa.int64()) for pick in (min, max)),
             *(pa.array(x, pa.string()) for x in joined), pa.array(score)],
            ["id", "n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "labels", "score"])


def find_licenses(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return ``id, n_words, n_phrases, first_word, last_word, phrase_labels, labels, score`` for every row.

    ``n_phrases`` counts the places where a phrase stands word for word;
    ``first_word`` and ``last_word`` are the first words of its first and last
    place, null without one.  ``labels`` (sorted, comma-joined) adds those of
    notices with few changes; ``score`` is the largest share of a template that
    stands unchanged, 0 without any.  Words are runs of letters, digits and non-ASCII characters,
    A-Z lower-cased.  Null and empty texts have no words; repeated rows are
    judged each for itself; other columns are ignored.

    Every text is judged where it is read, so nothing moves between tasks.
    """
    return documents.select(F.col("text").cast("string").alias("text"), F.col(id_column).cast("long").alias("id")).mapInArrow(_judge, _RESULT)
