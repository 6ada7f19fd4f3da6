"""The wide-column profile store held as cells.

A cell is ``(row_key, family, qualifier, value bytes, cell_ts)``; the store
keeps versions, and the current value of a cell is its newest version.
The serving layer folds a row key's cells into a record by qualifier (the
family is dropped; the greatest family name wins a clash), decodes the
bytes as UTF-8 and trims them.

Every fold here is a single ``groupBy`` keyed by the row key (or the cell
address) with ``max_by`` aggregates, which combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.cells import decode_cell, is_padded, is_valid_text
from churnlens.functions.tiers import days_to_expiry, risk_tier
from churnlens.operators.analysis import DEFAULT_AS_OF

# Column families of the profile store and the view columns each holds.
PROFILE_FAMILIES = (
    ("info", ("name", "email_address", "location")),
    ("subscription", ("subscription_plan", "usage_frequency", "days_to_expiry", "risk_level")),
    ("preferences", ("favorite_genres", "devices_used", "personalized_recommendation")),
    ("metrics", ("renew_count", "cancel_count")),
)
FAMILY_NAMES = tuple(f for f, _ in PROFILE_FAMILIES)
PROFILE_FIELDS = tuple(q for _, qs in PROFILE_FAMILIES for q in qs)
FIELD_FAMILY = {q: f for f, qs in PROFILE_FAMILIES for q in qs}

# Served sentence when a known user has no recommendation, and the
# printable report's mark for a missing field.
NO_RECOMMENDATION = "No recommendations available."
PLACEHOLDER = "-"

CELL_KEY = ("row_key", "family", "qualifier")
# The same columns for grouping.  Sorted so, like values lie side by side and
# compress far better in a shuffle than a row key's mixed fields.
BY_FIELD = ("family", "qualifier", "row_key")


def current_cells(cells: DataFrame) -> DataFrame:
    """Newest version of every cell: ``row_key, family, qualifier, value,
    cell_ts``.  Row keys compare as exact text."""
    return (cells.groupBy(*BY_FIELD)
            .agg(F.max_by("value", "cell_ts").alias("value"), F.max("cell_ts").alias("cell_ts"))
            .select(*CELL_KEY, "value", "cell_ts"))


def profile_records(cells: DataFrame, fields=PROFILE_FIELDS) -> DataFrame:
    """One record per row key: ``user_id`` and one trimmed text column per
    field (NULL without a cell).

    Per field the winner is the greatest ``(family, cell_ts)`` among the
    key's cells with that qualifier, which is the current version of the
    greatest family: one aggregation does both the version and the family
    choice, and decoding runs on winners only.
    """
    q = F.col("qualifier")
    order = F.struct("family", "cell_ts")
    aggs = [F.max_by(F.col("value"), F.when(q == F.lit(f), order)).alias(f) for f in fields]
    folded = cells.select("row_key", "family", "qualifier", "value", "cell_ts").groupBy("row_key").agg(*aggs)
    return folded.select(F.col("row_key").alias("user_id"),
                         *[decode_cell(F.col(f)).alias(f) for f in fields])


def profile_report(records: DataFrame, fields=PROFILE_FIELDS,
                   placeholder: str = PLACEHOLDER) -> DataFrame:
    """Printable records: missing or empty fields become ``-``."""
    return records.select("user_id", *[
        F.when(F.col(f).isNull() | (F.col(f) == ""), F.lit(placeholder)).otherwise(F.col(f)).alias(f)
        for f in fields])


# Cell anomaly labels, in the order they are tested.
INVALID_UTF8 = "invalid_utf8"
PADDED = "padded"
UNKNOWN_FAMILY = "unknown_family"


def cell_anomalies(cells: DataFrame) -> DataFrame:
    """Current cells that serve badly, with the first anomaly found:
    invalid UTF-8, padded text, or a family outside the store's four."""
    cur = current_cells(cells)
    text = F.col("value").cast("string")
    anomaly = (F.when(~is_valid_text("value"), F.lit(INVALID_UTF8))
               .when(is_padded(text), F.lit(PADDED))
               .when(~F.col("family").isin(*FAMILY_NAMES), F.lit(UNKNOWN_FAMILY)))
    return (cur.select(*CELL_KEY, anomaly.alias("anomaly"))
            .where(F.col("anomaly").isNotNull()))


def encode_cells(view: DataFrame, keep=()) -> DataFrame:
    """Analysis-view rows as text cells: one per non-NULL field.

    ``row_key`` is the user id as decimal text; rows without an id give no
    cells; empty text still gives a cell.  ``keep`` names columns to carry on.
    """
    keyed = view.where(F.col("user_id").isNotNull())
    entries = F.array(*[F.struct(F.lit(FIELD_FAMILY[q]).alias("family"), F.lit(q).alias("qualifier"),
                                 F.col(q).cast("string").alias("value"))
                        for q in PROFILE_FIELDS])
    return (keyed.select(F.col("user_id").cast("string").alias("row_key"), *keep, F.inline(entries))
            .where(F.col("value").isNotNull()))


def upsert_cells(store: DataFrame, new_cells: DataFrame) -> DataFrame:
    """Load new text cells into the store.

    ``store`` is either the versioned store (with ``cell_ts``) or a current
    one (one value per cell).  A cell with a new value takes it (as UTF-8
    bytes); every other cell keeps its current bytes, including all cells
    of keys absent from the load.  Version choice and load are one
    aggregation: new cells rank above stored ones, stored versions order by
    time.  When several new rows write one cell, the greatest value wins,
    so the load is deterministic and loading the same cells again changes
    nothing.
    """
    ts = F.col("cell_ts") if "cell_ts" in store.columns else F.lit(None).cast("timestamp_ntz")
    old = store.select(*CELL_KEY, "value", ts.alias("__ts"), F.lit(0).alias("__rank"))
    new = new_cells.select(*CELL_KEY, F.encode(F.col("value"), "UTF-8").alias("value"),
                           F.lit(None).cast("timestamp_ntz").alias("__ts"), F.lit(1).alias("__rank"))
    # The aggregation combines map-side before its one shuffle, so a user id
    # repeated on many snapshot rows never lands whole in one task.  Sorted
    # output lets key lookups skip row groups of the written files.
    both = old.unionByName(new)
    order = F.struct("__rank", "__ts", "value")
    return (both.groupBy(*CELL_KEY)
            .agg(F.max_by("value", order).alias("value"))
            .sortWithinPartitions(*CELL_KEY))


def tier_migration(subscribers: DataFrame, records: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows per (stored tier, new tier): how subscribers move between the
    tier in the profile store and their tier in the new snapshot.

    ``none`` marks rows whose id has no stored profile.  Subscriber rows are
    first counted per (id text, new tier) so repeated and hot ids collapse
    before the join with the profile records.
    """
    new = risk_tier(days_to_expiry("membership_end_date", as_of))
    per_id = (subscribers.where(F.col("user_id").isNotNull())
              .select(F.col("user_id").cast("string").alias("__key"), new.alias("new_risk_level"))
              .groupBy("__key", "new_risk_level").agg(F.count(F.lit(1)).alias("__n")))
    stored = records.select(F.col("user_id").alias("__key"), F.col("risk_level").alias("__old"),
                            F.lit(True).alias("__found"))
    j = per_id.join(stored, "__key", "left")
    old = F.when(F.col("__found").isNull(), F.lit("none")).otherwise(F.col("__old"))
    return (j.groupBy(old.alias("old_risk_level"), "new_risk_level")
            .agg(F.sum("__n").cast("bigint").alias("subscribers")))


def audit_store(cells: DataFrame, new_cells: DataFrame) -> DataFrame:
    """Per family and qualifier, how the store's current cells compare with
    the cells a view would write: ``matching``, ``differing``, ``missing``
    from the store and ``left_over`` in it.

    Values compare byte for byte; where repeated ids give a cell several
    expected values, one of them is enough.  Three aggregations that combine
    map-side, and no join, so a user on very many rows costs one task little.
    """
    expected = new_cells.select(*CELL_KEY, F.encode("value", "UTF-8").alias("value"),
                                F.lit(True).alias("expected"), F.lit(False).alias("stored"))
    stored = current_cells(cells).select(*CELL_KEY, "value", F.lit(False).alias("expected"), F.lit(True).alias("stored"))
    either = [F.bool_or("expected").alias("expected"), F.bool_or("stored").alias("stored")]
    per_cell = (expected.unionByName(stored).groupBy(*BY_FIELD, "value").agg(*either)
                .groupBy(*BY_FIELD).agg(F.bool_or(F.col("expected") & F.col("stored")).alias("same"), *either))
    return per_cell.groupBy("family", "qualifier").agg(
        F.count_if("same").alias("matching"),
        F.count_if(F.expr("expected AND stored AND NOT same")).alias("differing"),
        F.count_if(F.expr("expected AND NOT stored")).alias("missing"),
        F.count_if(F.expr("stored AND NOT expected")).alias("left_over"))
