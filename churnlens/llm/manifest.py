"""A Merkle manifest of a table: one digest for all rows, and a proof for each.

The leaves of a group are combined in runs of ``arity`` neighbours, level by level, until one node is
left; the groups' nodes are then combined in the same way.  On every level each node meets its
siblings by an equality join on their computed places, and the first node of a run stands
for the run's parent.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnlens.plans.joins import join_small
from churnlens.session import work_root
from churnlens.sources.tables import materialize


def row_digest(*columns: str | Column) -> Column:
    """The SHA-256 of a row's values, each written as its byte count, a colon and its text; null as a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _stored(table: DataFrame) -> DataFrame:
    """The table as written to the shared work folder.

    Unlike a checkpoint it has its true size, where estimates would multiply from level to level.
    """
    return materialize(table, f"{work_root(table.sparkSession)}/manifest/{uuid.uuid4().hex}")


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, a row's number within its ``tree`` from 0, and ``size``, the tree's number of rows."""
    keys = ["tree", *order, "at"]
    rows = _stored(leaves.withColumn("at", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn("at", F.monotonically_increasing_id()))
    # A tree's rows follow one another in every partition; number them from where the partitions before it stop.
    part = F.shiftright("at", 33)
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (rows.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
            .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
            .withColumn("size", F.sum("n").over(Window.partitionBy("tree"))))
    return (rows.withColumn("part", part).join(runs, ["tree", "part"])
            .withColumn("place", F.col("at") - F.col("first") + F.col("before")).drop("at", "part", "first", "n", "before"))


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add ``step``: the digests of a node's siblings before it, a dot, those after it and a slash; empty for a tree's last node."""
    place = F.col("place")
    slot, found = place % arity, nodes
    for shift in range(1, arity):
        # The place from which this node is the sibling so many slots further on, around the run's end.
        seen_from = place.bitwiseXOR(F.lit(1)) if arity == 2 else place - slot + (slot + arity - shift) % arity
        others = nodes.select("tree", seen_from.alias("place"), F.col("digest").alias(f"next_{shift}"))
        found = found.join(others, ["tree", "place"], "left")
    # Those that lie around the run's end stand before the node.
    before = [F.when(slot + k >= arity, F.col(f"next_{k}")) for k in range(1, arity)]
    after = [F.when(slot + k < arity, F.col(f"next_{k}")) for k in range(1, arity)]
    step = F.when(F.col("size") > 1, F.concat(F.concat_ws("", *before), F.lit("."), F.concat_ws("", *after), F.lit("/"))).otherwise("")
    return found.withColumn("step", step).drop(*(f"next_{k}" for k in range(1, arity)))


def _combined(digest: Column, step: Column) -> Column:
    """The digest of a run, from one node's digest and its siblings."""
    siblings = F.rtrim(step, F.lit("/"))
    return F.sha2(F.concat(F.substring_index(siblings, ".", 1), digest, F.substring_index(siblings, ".", -1)), 256)


def _climb(leaves: DataFrame, arity: int) -> DataFrame:
    """Add ``top``, the digest that is left of each tree, and ``path``, the steps from the leaf to it."""
    level, levels = leaves, []
    most = leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        levels.append(_stored(_with_siblings(level, arity)))
        level = levels[-1].where(F.col("place") % arity == 0).select(
            "tree", F.expr(f"place DIV {arity}").alias("place"), F.expr(f"(size + {arity - 1}) DIV {arity}").alias("size"),
            F.when(F.col("step") == "", F.col("digest")).otherwise(_combined(F.col("digest"), F.col("step"))).alias("digest"))
        most = -(-most // arity)
    found = level.withColumns({"top": F.col("digest"), "path": F.lit("")})
    for nodes in reversed(levels):
        parents = found.select("tree", F.col("place").alias("parent"), "top", "path")
        found = (nodes.withColumn("parent", F.expr(f"place DIV {arity}")).join(parents, ["tree", "parent"])
                 .withColumn("path", F.concat("step", "path")).drop("parent", "step"))
    return found


def build_manifest(rows: DataFrame, leaf: str, order: str, group: str, arity: int = 2) -> DataFrame:
    """Add ``subroot, root, proof`` to ``rows``, whose column ``leaf`` holds their digests (see :func:`row_digest`).

    The leaves of a ``group`` ascend by ``order`` and combine to its subroot; the subroots, by
    group in byte order with null first, combine to the root.  A run of fewer nodes than ``arity``,
    even of one, is combined like any other.  ``proof`` is read by :func:`fold_proof`.

    Rows of one ``order`` value, nulls first, stand side by side by their digests.  A table
    of one row has that row's leaf as its root; an empty table gives an empty result.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
                         F.col(order).alias("key"), F.col(leaf).alias("digest"))
    groups = _climb(_stored(_placed(leaves, ["key", "digest"]).drop("key")), arity)
    groups = _stored(groups.select("tree", "row", "top", "path"))
    tops = groups.groupBy(F.lit("").alias("tree"), F.col("tree").alias("name")).agg(F.first("top").alias("digest"))
    whole = _climb(_stored(_placed(tops, ["name"])), arity).select(
        F.col("name").alias("tree"), F.col("top").alias("root"), F.col("path").alias("rest"))
    return join_small(groups, whole, "tree").select("row.*", F.col("top").alias("subroot"), "root", F.concat("path", "rest").alias("proof"))


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(F.filter(F.split(proof, "/"), lambda step: step != ""), leaf, _combined)


def proof_digest(proof: Column) -> Column:
    """The SHA-256 of a proof's sibling digests, from the leaf to the root."""
    return F.sha2(F.translate(proof, "./", ""), 256)
