import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from churnlens.llm.collocations import BUCKETS, _count_buckets, _count_windows, _filters, _pack_windows, _sum_windows, find_collocations


def by_counting(rows, least, top):
    """Every phrase counted in plain Python."""
    seen, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            seen.update((lang, *words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    frequent = {p: n for p, n in seen.items() if len(p) > 2 and n >= least}
    covered = {(p[0], *p[i:j]) for p, n in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
               if j - i < len(p) - 1 and n >= frequent[(p[0], *p[i:j])]}
    ranked = defaultdict(list)
    for (lang, *words), n in frequent.items():
        if (lang, *words) not in covered:
            parts = [(seen[(lang, *words[:k])], seen[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * n * total[lang] // (a * b), k, a, b) for k, (a, b) in enumerate(parts))
            ranked[lang].append((-score, -n, " ".join(words).encode(), left, right))
    return {(lang, k + 1, phrase.decode(), -n, left, right, total[lang], -score)
            for lang, found in ranked.items() for k, (score, n, phrase, left, right) in enumerate(sorted(found)[:top])}


@pytest.mark.parametrize("least, top", [(3, 2000), (5, 7)])
def test_equals_counting_every_phrase(spark, least, top):
    rng = random.Random(5)
    words = ["New", "York", "city", "of", "the", "é", "ß", "x1", "of"]
    rows = [(rng.choice(["en", "de", None, "und", ""]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ","])
             for _ in range(rng.randrange(40)))) for _ in range(60)]
    rows += [("en", None), (None, ""), ("en", " .,\t"), *[("en", "the one and only very long phrase here")] * 6]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS n", "'y' AS phrase", "2 AS w1").repartition(4)
    assert set(map(tuple, find_collocations(docs, least, top=top).collect())) == by_counting(rows, least, top)


def test_very_long_and_missing_texts(odd, nothing):
    found = find_collocations(odd.withColumnRenamed("key", "lang"), least=20, top=5).collect()
    assert [r.rank for r in found] == [1, 2, 3, 4, 5] and found[0].n >= 20
    assert find_collocations(nothing.withColumnRenamed("key", "lang")).collect() == []


def test_a_task_needs_little_memory_for_much_text():
    """Made-up words, 8 MB in all."""
    texts = [" ".join(f"w{i * i % 997}" for i in range(k, k + 16_000)) for k in range(100)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    for _ in range(2):  # The first call also makes tables that later ones share.
        tracemalloc.start()
        counted = sum(sum(part.column("n").to_pylist()) for part in _count_buckets([], iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
    assert counted == 1_600_000 and peak < 180 << 20


def test_rare_phrases_of_frequent_pairs_leave_no_windows(spark):
    """Made-up text: every pair of its ten words is frequent, and no three words in a row are."""
    rng = random.Random(5)
    rows = [("en", " ".join(rng.choice("abcdefghij") for _ in range(1000))) for _ in range(30)]
    filters = _filters(spark.createDataFrame(rows, "lang string, text string"), 100, 5)
    batch = pa.RecordBatch.from_pylist([{"lang": lang, "text": text} for lang, text in rows])
    windows = list(_count_windows(filters, 5, iter([batch])))
    assert sum(w.num_rows for w in windows) <= 10 + 100
    assert sum(sum(w.column("n").to_pylist()) for w in windows) == 30_000


def test_windows_of_many_slices_are_written_once():
    everything = [zstandard.compress(np.full(BUCKETS // 8, 255, np.uint8))] * 3
    # Made up for the test; the languages come in another order in the second batch.
    batches = [pa.RecordBatch.from_pydict({"lang": langs, "text": ["red green blue. red", "red green"]}) for langs in (["en", "de"], ["de", "en"])]
    rows = [row for batch in _count_windows(everything, 3, iter(batches * 5)) for row in batch.to_pylist()]
    found = {(r["lang"], r["w1"], r["w2"], r["w3"]): r["n"] for r in rows}
    windows = {("red", "green", "blue"): 5, ("green", "blue", ""): 5, ("blue", "", ""): 5, ("red", "", ""): 5, ("red", "green", ""): 5, ("green", "", ""): 5}
    assert found == {(lang, *words): n for lang in ("en", "de") for words, n in windows.items()}
    assert len(rows) == len(found)


def test_tasks_send_the_windows_they_share_in_few_bytes():
    """Made-up text of 20,000 different windows, read by four tasks."""
    everything = [zstandard.compress(np.full(BUCKETS // 8, 255, np.uint8))] * 2
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [" ".join(f"word{k}" for k in range(20_000))]})
    packed = [b for _ in range(4) for b in _pack_windows(everything, 2, iter([batch]))]
    assert sum(b.num_rows for b in packed) <= 4 * 256
    assert sum(len(x) for b in packed for c in ("windows", "counts") for x in b.column(c).to_pylist()) < 4 * 20_000 * 12
    rows = pa.Table.from_batches(packed).sort_by([("lang", "ascending"), ("part", "ascending")]).to_batches()
    found = [row for b in _sum_windows(iter(rows)) for row in b.to_pylist()]
    assert len(found) == 20_000 and all(r["lang"] == "en" and r["n"] == 4 for r in found)
    assert {"word0 word1", "word19999 "} <= {r["window"] for r in found}
