import hashlib

import pytest
from pyspark.sql import functions as F

from churnlens.llm.manifest import build_manifest, fold_proof, proof_digest, row_digest


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def combine(nodes, arity):
    """The root of a list of digests, and every node's siblings on the way to it."""
    proofs, inside = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + arity, len(nodes))) for k in range(0, len(nodes), arity)]
        for run in runs:
            for k in run:
                for leaf in inside[k]:
                    proofs[leaf] += [nodes[s] for s in run if s != k]
        inside = [[leaf for k in run for leaf in inside[k]] for run in runs]
        nodes = [digest(*[nodes[k] for k in run]) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_equals_a_tree_built_in_memory(spark, arity):
    sizes = {None: 1, "": 2, "de": 7, "en": 26, "fr": 9, "é": 1}
    rows = [(k * 10 + n, lang, digest(str(lang), str(k))) for n, (lang, size) in enumerate(sizes.items()) for k in range(size)]
    table = spark.createDataFrame(rows, "id long, lang string, leaf string").selectExpr("*", "'x' AS tree", "1 AS place").repartition(5)
    got = build_manifest(table, "leaf", "id", "lang", arity).select(
        "id", "leaf", "subroot", "root", proof_digest(F.col("proof")), fold_proof(F.col("leaf"), F.col("proof")),
        fold_proof(F.lit(digest("forged")), F.col("proof"))).collect()
    groups = [[r for r in sorted(rows, key=lambda r: r[0]) if r[1] == lang] for lang in sizes]
    tops = [combine([r[2] for r in group], arity) for group in groups]
    root, above = combine([top for top, _ in tops], arity)
    want = {r[0]: (r[2], top, root, digest(*proof, *rest), root) for group, (top, proofs), rest in zip(groups, tops, above)
            for r, proof in zip(group, proofs)}
    assert {r[0]: tuple(r)[1:6] for r in got} == want
    assert all(r[6] != root for r in got)


def test_one_row_is_its_own_root(spark):
    row = build_manifest(spark.createDataFrame([(1, None, "ab")], "id int, lang string, leaf string"), "leaf", "id", "lang").first()
    assert (row.subroot, row.root, row.proof) == ("ab", "ab", "")


def test_odd_rows(odd, nothing):
    def build(table):
        return build_manifest(table.withColumn("leaf", row_digest("doc_id", "text")), "leaf", "doc_id", "key")

    rows = build(odd).withColumn("ok", fold_proof(F.col("leaf"), F.col("proof")) == F.col("root")).collect()
    assert len(rows) == odd.count() and all(r.ok for r in rows) and len({r.root for r in rows}) == 1
    assert build(nothing).collect() == []


def test_digest_of_a_row(spark):
    row = spark.sql("SELECT 12 AS a, CAST(NULL AS string) AS b, 'é' AS c").select(row_digest("a", "b", "c")).first()
    assert row[0] == digest("2:12-2:é")
