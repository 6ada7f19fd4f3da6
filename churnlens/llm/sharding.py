"""Shards of near-equal size by best-fit-decreasing bin packing of indivisible groups.

Groups are packed twice.  First every task packs its own small groups into
pallets, each a small fixed part of a shard, so no task sees all groups.  Then
the pallets and the few groups larger than one, whose number depends on the
number of shards and not on the data, are packed into the shards.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import partial
from heapq import heapify, heapreplace

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnlens.session import work_root

# Pallets that fill one shard.
PALLETS_PER_SHARD = 64
# A row's size is its text's bytes plus this.
ROW_BYTES = 16


class CapacityTree:
    """Open bins ordered by remaining capacity, in a two-level B-tree."""

    _LEAF = 512

    def __init__(self) -> None:
        self.leaves: list[list[tuple[int, int]]] = [[]]
        self.largest: list[tuple[int, int]] = [(-1, -1)]

    def add(self, remaining: int, bin_: int) -> None:
        at = min(bisect_left(self.largest, (remaining, bin_)), len(self.leaves) - 1)
        leaf = self.leaves[at]
        insort(leaf, (remaining, bin_))
        if len(leaf) > self._LEAF:
            half = len(leaf) // 2
            self.leaves[at:at + 1] = [leaf[:half], leaf[half:]]
            self.largest[at:at + 1] = [leaf[half - 1], leaf[-1]]
        else:
            self.largest[at] = leaf[-1]

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least remaining capacity that holds ``size``."""
        at = bisect_left(self.largest, (size, -1))
        if at == len(self.leaves):
            return None
        leaf = self.leaves[at]
        found = leaf.pop(bisect_left(leaf, (size, -1)))
        if leaf:
            self.largest[at] = leaf[-1]
        elif len(self.leaves) > 1:
            del self.leaves[at], self.largest[at]
        else:
            self.largest[at] = (-1, -1)
        return found


def best_fit(sizes: Iterable[int], capacity: int) -> tuple[list[int], int]:
    """The bin of every item and the number of bins; items come in descending size."""
    tree, bins, count = CapacityTree(), [], 0
    for size in sizes:
        remaining, bin_ = tree.take_tightest(size) or (max(capacity, size), count)
        count += bin_ == count
        tree.add(remaining - size, bin_)
        bins.append(bin_)
    return bins, count


def fill_shards(sizes: list[int], shards: int) -> list[int]:
    """The shard of every item by best fit into even shares; what needs further bins goes to the emptiest shards."""
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    bins, _ = best_fit((sizes[i] for i in order), max(1, math.ceil(sum(sizes) / shards)))
    place = dict(zip(order, bins))
    loads = [0] * shards
    for i, shard in place.items():
        if shard < shards:
            loads[shard] += sizes[i]
    emptiest = [(load, shard) for shard, load in enumerate(loads)]
    heapify(emptiest)
    for i in order:
        if place[i] >= shards:
            load, place[i] = emptiest[0]
            heapreplace(emptiest, (load + sizes[i], place[i]))
    return [place[i] for i in range(len(sizes))]


def _to_pallets(capacity: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a task's groups, which come in descending size, and number its pallets apart from other tasks'."""
    first = TaskContext.get().partitionId() << 32
    tree, count = CapacityTree(), 0
    for batch in batches:
        bins = []
        for size in batch.column("bytes").to_pylist():
            remaining, bin_ = tree.take_tightest(size) or (capacity, count)
            count += bin_ == count
            tree.add(remaining - size, bin_)
            bins.append(first + bin_)
        yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("bytes"), pa.array(bins, pa.int64())], ["key", "bytes", "pallet"])


def assign_shards(documents: DataFrame, shards: int, id_column: str = "doc_id") -> DataFrame:
    """Return ``id, size, text_crc32, shard, slot`` for every row of ``documents(id_column, text)``.

    ``size`` is the text's UTF-8 bytes plus ``ROW_BYTES``; null counts as
    empty.  Rows of equal text form a group and share a shard.  A group larger
    than an even share of the whole can't fit any shard and is cut into as few
    parts as do.  ``slot`` numbers the rows of a shard from 0 without gaps.
    Shards may stay empty if there are fewer groups; an empty table gives an
    empty result; other columns are ignored.
    """
    work_root(documents.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(
        F.col(id_column).cast("long").alias("id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"),
        F.monotonically_increasing_id().alias("row_id")).checkpoint()
    groups = rows.groupBy("key").agg(F.sum("size").alias("bytes"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    share = max(1, math.ceil(total / shards))
    pallet = max(1, share // PALLETS_PER_SHARD)

    packed = (groups.where(F.col("bytes") <= pallet).repartition("key").sortWithinPartitions(F.desc("bytes"), "key")
              .mapInArrow(partial(_to_pallets, pallet), "key long, bytes long, pallet long").checkpoint())
    pallets = [tuple(r) for r in packed.groupBy("pallet").agg(F.sum("bytes")).collect()]
    # At most shards * (PALLETS_PER_SHARD + 1) groups exceed a pallet.
    large = {key: -(-size // share) for key, size in groups.where(F.col("bytes") > pallet).collect()}
    spark = documents.sparkSession
    parts = spark.createDataFrame(list(large.items()), "key long, parts int")
    big = rows.join(F.broadcast(parts), "key").withColumn("part", F.pmod(F.xxhash64("row_id"), "parts").cast("int"))
    pieces = [(*r[:2], r[2]) for r in big.groupBy("key", "part").agg(F.sum("size")).collect()]

    shard = fill_shards([size for *_, size in pallets + pieces], shards)
    of_pallet = spark.createDataFrame([(p, s) for (p, _), s in zip(pallets, shard)], "pallet long, shard int")
    of_piece = spark.createDataFrame([(k, n, s) for (k, n, _), s in zip(pieces, shard[len(pallets):])],
                                     "key long, part int, shard int")
    columns = ["id", "size", "text_crc32", "shard"]
    small = (rows.join(F.broadcast(parts), "key", "left_anti")
             .join(packed.join(F.broadcast(of_pallet), "pallet").select("key", "shard"), "key"))
    placed = small.select(columns).union(big.join(F.broadcast(of_piece), ["key", "part"]).select(columns)).checkpoint()

    # Rows are numbered within a partition and shard, from where the shard's rows of the partitions before stop.
    at = placed.withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id())
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = (at.groupBy("part", "shard").agg(F.count("*").alias("n"))
             .select("part", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    slot = F.row_number().over(Window.partitionBy("part", "shard").orderBy("at")) - 1
    return at.withColumn("slot", slot).join(first, ["part", "shard"]).select(*columns, (F.col("slot") + F.col("first")).alias("slot"))
