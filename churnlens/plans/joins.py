"""Join strategies with explicit size and skew handling.

* :func:`join_small` broadcasts a side only after its row count is known to
  be under a bound; above the bound it falls back to a shuffle join.
* :func:`salted_join` spreads the rows of hot keys of the big side over
  several tasks.  Hot keys are found with a frequent-items sketch, so the
  list is bounded by construction; only the small side's rows of those
  keys are replicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.sketches import frequent_items
from churnlens.session import work_root

# Broadcast bounds for sides whose size is only known at run time.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def _keys(on) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def bounded(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
            max_bytes: int = DEFAULT_BROADCAST_BYTES):
    """Checkpoint ``small`` and return ``(table, fits)``.

    ``fits`` is true when the table has at most ``max_rows`` rows and its
    rows, measured as JSON text, total at most ``max_bytes``.  The
    checkpoint goes to the session's checkpoint folder (shared storage on a
    cluster), so both checks read the written table and the side is not
    recomputed.
    """
    work_root(small.sparkSession)
    table = small.checkpoint(eager=True)
    if table.limit(max_rows + 1).count() > max_rows:
        return table, False
    size = table.select(F.sum(F.octet_length(F.to_json(F.struct(*[F.col(c) for c in table.columns]))))
                        .alias("b")).first().b
    return table, (size or 0) <= max_bytes


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = DEFAULT_BROADCAST_ROWS, null_safe: bool = False,
               known_rows: int | None = None) -> DataFrame:
    """Join ``big`` with a side expected to be small.

    The side is broadcast when its checked size is at most ``max_rows``
    rows and the default byte bound; otherwise Spark plans a shuffle join
    (and AQE splits skewed partitions).  ``known_rows`` passes a count already proven for an
    already written ``small`` (skipping the check).  With ``null_safe`` the
    keys match NULL to NULL.
    """
    keys = _keys(on)
    if known_rows is None:
        table, fits = bounded(small, max_rows)
    else:
        table, fits = small, known_rows <= max_rows
    side = F.broadcast(table) if fits else table
    if not null_safe:
        return big.join(side, keys, how)
    renamed = side.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c)
                            for c in side.columns])
    cond = None
    for k in keys:
        term = big[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = term if cond is None else cond & term
    return big.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def salted_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                how: str = "inner", salt_columns=None, hot_share: float = 0.001,
                partitions: int | None = None) -> DataFrame:
    """Equi-join where ``small`` has at most one row per key and ``big`` may
    hold a few very hot keys.

    Keys with at least ``hot_share`` of ``big``'s rows get ``ceil(share *
    partitions)`` salt values; each big row picks one from a hash of
    ``salt_columns`` (deterministic, so retried tasks route rows the same
    way) and the small side's row for that key is copied once per salt.
    Cold keys keep salt 0, and rows with a NULL key (which match nothing)
    spread over all partitions.  At most ``1 / hot_share`` keys are hot and the
    copies total at most ``partitions`` plus the number of hot keys, so the
    hot-key table is broadcast with a proven bound.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    spark = big.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot = (frequent_items(big.select(F.col(big_key).alias("__hk")), "__hk", hot_share)
           .select(F.col("value").alias("__hk"),
                   F.least(F.lit(parts), F.greatest(F.lit(1), F.ceil(F.col("share") * parts)))
                   .cast("int").alias("__salts")))
    # Both sides must see the same hot keys and salt counts, so the table
    # is computed once and read back (never recomputed on a retry).
    work_root(spark)
    hot = F.broadcast(hot.checkpoint(eager=True))
    salt_cols = [F.col(c) for c in (salt_columns or big.columns)]
    row_hash = F.xxhash64(*salt_cols)
    # Rows without a key never match; left alone they would all hash to one
    # shuffle partition, so they are spread over every partition instead.
    salt = (F.when(F.col(big_key).isNull(), F.pmod(row_hash, F.lit(parts)))
            .otherwise(F.pmod(row_hash, F.coalesce(F.col("__salts"), F.lit(1)))))
    big_s = (big.join(hot, big[big_key] == hot["__hk"], "left")
             .withColumn("__salt", salt.cast("int"))
             .drop("__hk", "__salts"))
    small_s = (small.join(hot, small[small_key] == hot["__hk"], "left")
               .withColumn("__salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("__salts"), F.lit(1)) - 1)))
               .drop("__hk", "__salts"))
    if big_key == small_key:
        small_s = small_s.withColumnRenamed(small_key, "__sk")
        small_key = "__sk"
    small_s = small_s.withColumnRenamed("__salt", "__ssalt")
    cond = (big_s[big_key] == small_s[small_key]) & (big_s["__salt"] == small_s["__ssalt"])
    out = big_s.join(small_s, cond, how).drop("__salt", "__ssalt")
    if small_key == "__sk":
        out = out.drop("__sk")
    return out

