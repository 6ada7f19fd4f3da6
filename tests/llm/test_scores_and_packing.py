import os
import re
import struct
import zlib

import pytest
from llm_rows import ROWS
from tokenizers import Tokenizer

from churnlens.llm import contamination, jobs, licenses, packing, quality, sharding, toxicity, urls

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_licenses(odd, nothing):
    found = {r.id: r for r in licenses.find_licenses(odd).collect()}
    text = words(dict(ROWS)[9])
    assert (found[9].n_phrases, found[9].first_word, found[9].last_word) == (2, text.index("mit"), text.index("general"))
    assert found[9].phrase_labels == "gpl,mit" and found[10].labels == "cc-by-nc" and found[10].phrase_labels == ""
    assert found[3].n_words == 0 and found[3].score == 0 and found[3].first_word is None and found[6].n_words == 9000
    assert licenses.find_licenses(odd).count() == len(ROWS) and licenses.find_licenses(nothing).count() == 0


def license_labels(spark, texts):
    rows = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [r.labels for r in sorted(rows)]


def test_repeated_words_are_no_license(spark):
    # Texts made up for this test: words of notices, but no notice.
    texts = ["4.0, 4.0, 4.0, 4.0, 4.0, 4.0", "of the terms of the terms of the terms of the terms of the terms", "by 4 0 cc by under cc licensed under"]
    assert license_labels(spark, texts) == ["", "", ""]


def test_notices_with_one_changed_word_keep_their_label(spark):
    # Notices changed for this test.
    texts = {"Licensed under a CC BY 4.0 license": "cc-by", "Licensed under CC BY-SA 4.0": "cc-by-sa", "Licensed under CC BY-ND 4.0": "cc-by-nd",
             "This Source Code File is subject to the terms of the Mozilla Public License": "mpl"}
    assert license_labels(spark, texts) == list(texts.values())
    for name, text in licenses.NOTICES.items():
        own = text.split()
        changed = [" ".join(["x", *own[:k], "other", *own[k + 1:], "y"]) for k in range(len(own)) if own[k] not in ("nc", "sa", "nd")]
        assert all(name in found.split(",") for found in license_labels(spark, changed))


def test_contamination_equals_brute_force(spark, odd, nothing, monkeypatch):
    items = [(1, "quick brown fox jumps over the lazy dog near the old river"), (2, "lazy dog"), (3, None), (4, "..."), (5, dict(ROWS)[6][:400])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        own, n = words(text), min(10, len(words(text)))
        for i in range(len(own) - n + 1) if n else []:
            windows.setdefault(tuple(own[i:i + n]), set()).add(str(item))
    expected = []
    for doc, text in ROWS:
        own, hit, found = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(own) - n + 1):
                if tuple(own[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(own[i:i + n])]
        expected.append((doc or 0, len(own), sorted(hit), sorted(found)))
    for block in (contamination.BLOCK_WORDS, 5):  # one block, and one for every few items
        monkeypatch.setattr(contamination, "BLOCK_WORDS", block)
        rows = contamination.find_contamination(odd, benchmark).collect()
        assert sorted((r.id or 0, r.n_words, r.hit_words, r["items"]) for r in rows) == sorted(expected)
    assert contamination.find_contamination(nothing, benchmark).count() == 0


def test_changed_passages_are_near(spark, tmp_path):
    # Passages made up for this test; "zebra" is the rarest word.
    item = "one two three four zebra six seven eight nine ten"
    texts = [item, item.replace("zebra", "horse"), item.replace("zebra", "zebra and"), item.replace("four", "four or so"), item.replace("six ", ""),
             "three four zebra six seven eight nine ten", " ".join(reversed(item.split())), "one two three four", item.replace("zebra six seven", "a b c")]
    path = str(tmp_path / "documents")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1).write.parquet(path)
    found = contamination.find_contamination(spark.read.parquet(path), spark.createDataFrame([(7, item)], "item_id long, text string"))
    rows = sorted(found.collect())
    assert [r["items"] for r in rows] == [["7"]] + [[]] * 8
    assert [r.near_items for r in rows] == [[]] + [["7"]] * 5 + [[]] * 3


def test_packing_round_trip(odd, nothing):
    path = jobs.tokenizer_file()
    tokenizer, pieces = Tokenizer.from_file(path), {}
    for r in packing.pack_documents(odd.where("doc_id != 9"), path).collect():
        assert r.length & (r.length - 1) == 0 and r.length <= 2048
        pieces.setdefault(r.id, []).append((r.start, struct.unpack(f"<{r.length}I", r.tokens)))
    for doc, text in ROWS:
        if doc not in (9, None):
            assert [t for _, p in sorted(pieces[doc]) for t in p] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    assert packing.pack_documents(nothing, path).count() == 0


def test_shards_hold_every_row_once(odd, nothing):
    rows = sharding.assign_shards(odd, 3).collect()
    assert sorted((r.id or 0, r.size, r.text_crc32) for r in rows) == sorted(
        (d or 0, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for d, t in ROWS)
    for s in {r.shard for r in rows}:
        assert 0 <= s < 3 and sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert sharding.assign_shards(nothing, 3).count() == 0


def test_best_fit_takes_the_tightest_bin():
    assert sharding.best_fit([7, 6, 3, 4], 10) == ([0, 1, 0, 1], 2)
    sizes = [((i * 7919) % 1000) + 1 for i in range(3000)]
    shards = sharding.fill_shards(sizes, 8)
    filled = [sum(s for s, b in zip(sizes, shards) if b == k) for k in range(8)]
    assert max(filled) < 1.01 * sum(sizes) / 8


@pytest.mark.parametrize("score, label, remainder", [(toxicity.score_toxicity, "toxic", 4), (quality.score_quality, "quality", 5)])
def test_scores_on_held_out_rows(spark, data_root, score, label, remainder):
    folder = os.path.join(data_root, "sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = f"crc32(CAST({{id}} AS STRING)) % {remainder} = 0"
    scores = score(documents, labels, train=f"NOT {held_out}").withColumnRenamed("id", "doc_id")
    rows = scores.join(labels, "doc_id").where(held_out.format(id="doc_id")).collect()
    ones, zeros = ([r.score for r in rows if r[label] == k] for k in (1, 0))
    assert sum(a > b for a in ones for b in zeros) > 0.95 * len(ones) * len(zeros)


def test_scores_without_labels_are_even(odd, nothing, spark):
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert {r.score for r in quality.score_quality(odd, none).collect()} == {0.5}
    assert {r.score for r in toxicity.score_toxicity(odd, none).collect()} == {0.5}
    assert toxicity.drop_toxic(odd, none, threshold=0.6).columns == odd.columns
    assert quality.score_quality(nothing, none).count() == 0


def test_url_rules_and_parts(spark):
    cases = {"HTTP://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"), "http://b.net/x": ("b.net", "/x", "net/", "block"),
             "http://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"), "http://anet/x": ("anet", "/x", None, None),
             "http://x.org?a=/fr/": ("x.org", "", None, None), "no scheme": ("", "", None, None), None: ("", "", None, None)}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    for row, (host, path, rule, verdict) in zip(sorted(urls.judge_urls(pages).collect()), cases.values()):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")
