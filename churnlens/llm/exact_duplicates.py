"""Exact duplicates: full texts inserted into compressed tries, whose terminal nodes name an owner.

Rows are dealt out by length and content hash, so equal texts meet in one
partition and a trie never holds texts of unequal length.  Before that shuffle
every task folds its own copies with the same trie, so a text that fills a
third of the table sends one row per task.  Within a partition rows arrive
sorted by length and hash; once the hash moves on, the finished subtree is
written out and freed, and Spark's sort spills what has not been reached yet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.llm.words import slices

# Bytes of text a task folds before it passes rows on.
FOLD_BYTES = 16 << 20
_BLANKS = b" \t\n\x0b\x0c\r"


class PatriciaTrie:
    """A radix trie over byte strings of one length.

    An inner node is ``[position, {byte: child}]``: below it all strings agree
    before ``position`` and differ there.  A leaf is ``(string, slot)``.
    """

    def __init__(self) -> None:
        self.root = None

    def slot(self, text: bytes, new: int) -> int:
        """The slot stored for ``text``, which becomes ``new`` if it is not in the trie yet."""
        if self.root is None:
            self.root = (text, new)
            return new
        node = self.root
        while type(node) is list:
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        if node[0] == text:
            return node[1]
        split = _first_difference(node[0], text)
        parent, below = None, self.root
        while type(below) is list and below[0] < split:
            parent, below = below, below[1][text[below[0]]]
        if type(below) is list and below[0] == split:
            below[1][text[split]] = (text, new)
            return new
        branch = [split, {node[0][split]: below, text[split]: (text, new)}]
        if parent is None:
            self.root = branch
        else:
            parent[1][text[parent[0]]] = branch
        return new


def _first_difference(a: bytes, b: bytes) -> int:
    low, step = 0, 64
    while a[low:low + step] == b[low:low + step]:
        low, step = low + step, 2 * step
    high = min(low + step, len(a))
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def normalised(text: str | None) -> bytes:
    """The text's UTF-8 bytes without ASCII white space; null is empty."""
    return (text or "").encode("utf-8", "surrogatepass").translate(None, _BLANKS)


def _fold(rows: pa.Table) -> pa.Table:
    """One row per distinct normalised text: that of its owner, with the copies counted."""
    texts, sizes = rows.column("text").to_pylist(), rows.column("copies").to_pylist()
    points, ids, marks = (rows.column(k).to_pylist() for k in ("points", "id", "row_id"))
    tries: dict[int, PatriciaTrie] = {}
    owner, copies = {}, {}
    for i, text in enumerate(texts):
        text = normalised(text)
        at = tries.setdefault(len(text), PatriciaTrie()).slot(text, i)
        rank = (-points[i], ids[i] is None, ids[i] or 0, marks[i])
        if at not in owner or rank < owner[at][0]:
            owner[at] = (rank, i)
        copies[at] = copies.get(at, 0) + sizes[i]
    rows = rows.take(pa.array([i for _, i in owner.values()], pa.int64()))
    return rows.set_column(rows.column_names.index("copies"), rows.schema.field("copies"), pa.array([copies[k] for k in owner], pa.int64()))


def _fold_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold a task's own copies, and add what deals the rows out."""
    def out() -> Iterator[pa.RecordBatch]:
        folded = _fold(pa.Table.from_batches(held))
        keys = [normalised(x) for x in folded.column("text").to_pylist()]
        folded = folded.append_column("length", pa.array(map(len, keys), pa.int64()))
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys)).view(np.int64)
        yield from folded.append_column("hash", pa.array(hashes)).to_batches()

    held, size = [], 0
    for part in slices(batches):
        held.append(part)
        size += part.nbytes
        if size > FOLD_BYTES:
            yield from out()
            held, size = [], 0
    if held:
        yield from out()


def _fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold rows sorted by length and hash; only the last hash stays open between batches."""
    def out(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        digests = [hashlib.sha256(normalised(x)).hexdigest() for x in rows.column("text").to_pylist()]
        yield from rows.append_column("text_sha256", pa.array(digests, pa.string())).to_batches()

    held = None
    for part in slices(batches):
        rows = pa.Table.from_batches([part])
        rows = _fold(pa.concat_tables([held, rows]) if held is not None else rows)
        keys = list(zip(rows.column("length").to_pylist(), rows.column("hash").to_pylist()))
        last = (part.column("length")[-1].as_py(), part.column("hash")[-1].as_py())
        open_ = np.array([k == last for k in keys])
        if not open_.all():
            yield from out(rows.filter(pa.array(~open_)))
        held = rows.filter(pa.array(open_))
    if held is not None:
        yield from out(held)


def owners(documents: DataFrame, id_column: str = "doc_id", keep_columns: bool = False) -> DataFrame:
    """Return the owner of every distinct text: ``text_sha256, keep_id, row_id, copies``, and with
    ``keep_columns`` its whole row as struct ``row``.

    Texts are equal if their bytes without ASCII white space are; null counts
    as empty.  The row with the most code points in its original text owns the
    others, then the smallest id (null last), then the first row; so of rows
    repeated in full exactly one is kept.  An empty table gives no owners.
    ``documents`` must give the same rows in the same order when read again,
    as stored tables do.
    """
    rows = documents.select(
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.col(id_column).cast("long").alias("id"), F.monotonically_increasing_id().alias("row_id"),
        F.length(F.coalesce(F.col("text").cast("string"), F.lit(""))).cast("long").alias("points"), F.lit(1).cast("long").alias("copies"),
        *([F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"],
                    F.col("text").isNull().alias("_no_text")).alias("row")] if keep_columns else []))
    keyed = T.StructType([*rows.schema, T.StructField("length", T.LongType()), T.StructField("hash", T.LongType())])
    owned = T.StructType([*keyed, T.StructField("text_sha256", T.StringType())])
    found = (rows.mapInArrow(_fold_task, keyed)
             .repartition("length", "hash").sortWithinPartitions("length", "hash")
             .mapInArrow(_fold_partition, owned))
    if not keep_columns:
        return found.select("text_sha256", F.col("id").alias("keep_id"), "row_id", "copies")
    return found


def drop_exact_duplicates(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``documents`` that own their text, with the same columns; see ``owners``."""
    text = F.when(~F.col("row._no_text"), F.col("text"))
    return owners(documents, id_column, keep_columns=True).select(
        *[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in documents.columns])


def exact_duplicate_groups(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return ``id, keep_id, group_size, kept, text_sha256`` for every row; see ``owners``.

    Only narrow rows meet in the join; adaptive execution splits it where one
    text is frequent.
    """
    blanks = _BLANKS.decode()
    rows = documents.select(
        F.col(id_column).cast("long").alias("id"), F.monotonically_increasing_id().alias("own_row"),
        F.sha2(F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), blanks, ""), 256).alias("text_sha256"))
    return rows.join(owners(documents, id_column), "text_sha256").select(
        "id", "keep_id", F.col("copies").alias("group_size"), (F.col("own_row") == F.col("row_id")).alias("kept"), "text_sha256")
