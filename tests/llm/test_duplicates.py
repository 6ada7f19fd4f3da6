import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from llm_rows import ROWS

from churnlens.llm import exact_duplicates, near_duplicates, repeated_lines
from churnlens.llm.components import connected_components


def test_exact_groups_equal_brute_force(odd):
    groups = defaultdict(list)
    for doc, text in ROWS:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc or 0))
    found = exact_duplicates.exact_duplicate_groups(odd).collect()
    assert (sorted((r.id or 0, r.keep_id or 0, r.group_size) for r in found)
            == sorted((doc, min(g)[1], len(g)) for g in groups.values() for _, doc in g))
    assert sum(r.kept for r in found) == len(groups)


def test_dropping_copies_keeps_columns_and_one_of_repeated_rows(odd, nothing):
    kept = exact_duplicates.drop_exact_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 5, 6, 8, 9, 10, 12]
    assert exact_duplicates.drop_exact_duplicates(nothing).count() == 0


def test_trie_finds_equal_strings_only():
    trie, texts = exact_duplicates.PatriciaTrie(), [f"{i % 50:03d}".encode() * 5 for i in range(200)]
    assert [trie.slot(t, i) for i, t in enumerate(texts)] == [i % 50 for i in range(200)]


def test_fingerprints_equal_their_definition():
    texts = ["", None, "A b", "one two three four", " x ", " ".join(map(str, range(900)))]
    for text, found in zip(texts, near_duplicates.simhash(texts)):
        words = (text or "").lower().split()
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert int(found) % 2**64 == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_close_fingerprints_share_an_anchor():
    random = np.random.default_rng(5)
    prints = random.integers(-2**63, 2**63 - 1, 400, dtype=np.int64)
    changed = prints.view(np.uint64).copy()
    for i in range(len(changed)):
        for bit in random.choice(64, 3, replace=False):
            changed[i] ^= np.uint64(1) << np.uint64(bit)
    a, b = (set(zip(*(x.tolist() for x in near_duplicates.anchors(p)))) for p in (prints, changed.view(np.int64)))
    assert {row for row, _ in a & b} == set(range(400))


def test_near_groups_hold_copies_and_blank_texts(odd, nothing):
    found = {r.id: r.component for r in near_duplicates.near_duplicate_groups(odd).collect()}
    assert found[1] == found[2] == found[11] == 1 and found[3] == found[4] == found[5] == 3 and found[7] == 6
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_components_of_chain_star_and_loop(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (-5, 130), (130, -5)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {found[i] for i in range(41)} == {0} and {found[i] for i in range(100, 130)} == {100} and found[130] == -5


def test_repeated_lines_keep_the_first_and_blank_ones(odd, nothing):
    found = repeated_lines.find_repeated_lines(odd).collect()
    assert len(found) == len(ROWS) and all(r.n_lines == (dict(ROWS)[r.id] or "").count("\n") + 1 for r in found)
    assert next(r.repeated for r in found if r.id == 10) == [2]
    assert sorted(len(r.repeated) for r in found if r.id in (6, 7)) == [0, 1]
    kept = repeated_lines.drop_repeated_lines(odd)
    assert kept.columns == odd.columns and kept.count() == len(ROWS)
    assert kept.where("doc_id = 10").first().text == "one\nLicensed under CC BY-NC 4.0."
    assert repeated_lines.find_repeated_lines(nothing).count() == 0


def test_edit_distance():
    for a, b, distance in (("kitten", "sitting", 3), ("", "abc", 3), ("abc", "abc", 0), ("ab", "ba", 2), ("flaw", "lawn", 2)):
        assert repeated_lines.edit_distance(a, b) == distance


def test_similar_lines_equal_brute_force(spark, tmp_path, monkeypatch):
    # Lines made up for this test: each is a copy of an earlier one with some words changed, left out or added.
    random = np.random.default_rng(3)
    word = lambda: "".join(random.choice(list("abcdefgh"), random.integers(2, 11)))
    lines = [[word() for _ in range(n)] for n in (5, 6, 9, 10, 10, 15, 20, 20, 50, 120)]
    while len(lines) < 150:
        line = list(lines[random.integers(len(lines))])
        for _ in range(random.integers(1, len(line) // 4 + 2)):
            at = random.integers(len(line))
            line[at:at + random.integers(2)] = [word()] * random.integers(2)
        lines.append(line)
    root = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            if 5 * repeated_lines.edit_distance(a, b) <= max(len(a), len(b)):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    path = str(tmp_path / "documents")
    spark.createDataFrame([(1, "\n".join(map(" ".join, lines)))], "doc_id long, text string").write.parquet(path)
    for few in (16, 2):  # most groups small, and most large
        monkeypatch.setattr(repeated_lines, "_FEW", few)
        found = repeated_lines.find_repeated_lines(spark.read.parquet(path)).first().repeated
        assert found == [i for i, r in enumerate(root) if r != i]


def test_similar_lines_are_found_among_many_with_one_long_word(spark, tmp_path):
    # Lines made up for this test: all share their only long word, and just the last two are alike.
    lines = [[f"{chr(97 + k % 26)}{i}" for k in range(4)] + ["sharedword"] + [f"{chr(110 + k)}{i}" for k in range(5)] for i in range(60)]
    lines.append([*lines[-1][:-1], "new"])
    path = str(tmp_path / "documents")
    spark.createDataFrame([(1, "\n".join(map(" ".join, lines)))], "doc_id long, text string").write.parquet(path)
    assert repeated_lines.find_repeated_lines(spark.read.parquet(path)).first().repeated == [60]


def test_long_lines_with_a_fifth_of_their_words_changed_are_found(spark, tmp_path):
    pick = np.random.default_rng(3)
    lines = []
    for n in pick.integers(20, 120, 400).tolist():
        words = pick.integers(0, 3000, n).tolist()
        other = words.copy()
        for at in pick.choice(n, n // 5, replace=False):
            other[at] = int(pick.integers(3000, 6000))
        lines += [" ".join(f"w{w}" for w in line) for line in (words, other)]
    path = str(tmp_path / "texts")
    spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string").write.parquet(path)
    found = repeated_lines.find_repeated_lines(spark.read.parquet(path)).first().repeated
    assert set(found) <= set(range(1, 800, 2))
    assert len(found) >= 0.98 * 400


def test_near_copies_of_a_line_are_packed_and_linked_in_proportion():
    # Lines made up for this test: one text of 40 words with another word changed in each copy.
    words = [f"w{k}" for k in range(40)]
    lines = [" ".join([*words[:k], f"new{k}", *words[k + 1:]]) for k in range(16)]
    texts = pa.RecordBatch.from_pydict({"text": ["\n".join(lines)]})
    packed = list(repeated_lines._pack_codes(iter([texts]), np.zeros((2, 0), np.int64)))
    codes = len(lines) * repeated_lines._QUADRUPLES
    assert sum(len(x) for b in packed for c in ("codes", "lines") for x in b.column(c).to_pylist()) <= 10 * codes
    links = [x for b in repeated_lines._meetings(iter(packed), repeated_lines._FEW) for x in zip(*(b.column(c).to_pylist() for c in "xy")) if None not in x]
    assert len({y for link in links for y in link}) == 16
    # All pairs would be 120.
    assert len(set(links)) < 4 * len(lines)


def test_similar_lines_of_a_large_group_are_joined_by_few_links():
    # Lines made up for this test: 40 with one other word each, and 40 that share only a passage of two thirds.
    words = [f"w{k}" for k in range(60)]
    alike = [" ".join([*words[:k], f"new{k}", *words[k + 1:]]) for k in range(40)]
    unlike = [" ".join([f"own{k}x{i}" for i in range(20)] + words[20:]) for k in range(40)]
    rows = pa.RecordBatch.from_pydict({"code": [5] * 80, "n_words": [60] * 80, "key": range(80), "root": range(80), "line_text": alike + unlike})
    links = [link for b in repeated_lines._joining_links(iter([rows])) for link in zip(*(c.to_pylist() for c in b.columns))]
    # All pairs would be 780.
    assert len(links) == 39 and {key for link in links for key in link} == set(range(40))
