"""Positional reading of comma-delimited subscriber exports.

By default the export has no quoting or escaping: every comma splits, so a
quoted genre list or a name holding a comma shifts later fields, exactly as the
batch layer's external table reads it.  With ``quoted=True`` double quotes
around a whole field enclose its text, commas included.  One header line per file is skipped
(the smallest line number of each file), empty lines give no row, ``\\N``
is NULL, missing fields are NULL and extra fields are ignored.  Values that
do not read as their column type become NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.plans.joins import join_small
from churnlens.sources.tables import SUBSCRIBER_COLUMNS

NULL_MARKER = "\\N"
FIELD_COUNT = len(SUBSCRIBER_COLUMNS)

# Typed reads of a field's text.
_INTEGER_TEXT = r"^([+-]?[0-9]+)(\.[0-9]+)?\z"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def read_field(text: Column, kind: str) -> Column:
    """Read one field's text as ``kind``; NULL when it does not read."""
    if kind == "string":
        return text
    if kind in ("bigint", "int"):
        # Sign and digits, an optional fraction truncated toward zero.
        return F.regexp_extract(text, _INTEGER_TEXT, 1).try_cast(kind)
    if kind == "date":
        return F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
    if kind == "float":
        return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("float"))
    raise ValueError(kind)


def split_fields(line: Column) -> Column:
    """Every comma splits; trailing empty fields are kept."""
    return F.split(line, ",", -1)


# A quoted field up to its closing quote; possessive, so long texts need no backtracking.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'


def split_quoted_fields(line: Column) -> Column:
    """Commas split, except inside a field that double quotes enclose.

    A doubled quote inside such a field is one quote.  A field whose closing
    quote is not at its end is plain text, quotes included.
    """
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_QUOTED}(?=,)|[^,]*+),"), F.lit(1))
    inner = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(raw, lambda f: F.when(f.rlike(rf"^{_QUOTED}\z"), inner(f)).otherwise(f))


def _field(fields: Column, i: int) -> Column:
    raw = F.get(fields, i)
    return F.when(raw != F.lit(NULL_MARKER), raw)


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop the header of each file: the line with its smallest line number.

    The per-file minimum is an aggregate with one row per file; it is joined
    back with a size-checked broadcast, so lines are never shuffled.
    """
    firsts = lines.groupBy("file_name").agg(F.min("line_no").alias("__header_no"))
    joined = join_small(lines, firsts, on="file_name", how="inner", max_rows=1_000_000)
    return joined.where(F.col("line_no") != F.col("__header_no")).drop("__header_no")


def parse_lines(lines: DataFrame, quoted: bool = False, keep=("file_name", "line_no")) -> DataFrame:
    """Typed subscriber rows from data lines (headers already removed).

    Output: the columns in ``keep``, then the 19 subscriber columns.
    """
    fields = (split_quoted_fields if quoted else split_fields)(F.col("line"))
    typed = [read_field(_field(F.col("__f"), i), kind).alias(name)
             for i, (name, kind) in enumerate(SUBSCRIBER_COLUMNS)]
    return (lines.where(F.col("line") != F.lit(""))
            .select(*keep, fields.alias("__f"))
            .select(*keep, *typed))


def ingest_export(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """The whole export drop as the typed subscriber table."""
    return parse_lines(data_lines(lines), quoted)


def _drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out the line that opens each file; later parts of a split file have none."""
    last = None
    for batch in batches:
        path, begins = batch.column("file_name").to_pylist(), batch.column("begins").to_pylist()
        starts = list(zip(path, begins))
        keep = [at[1] != 0 or at == before for before, at in zip([last, *starts], starts)]
        last = starts[-1] if starts else last
        yield batch.select(["file_name", "line"]).filter(pa.array(keep, pa.bool_()))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of a folder of delimited text files, one header skipped
    per file: ``file_name, line``.

    The text reader keeps every line as it is, blank ones and control
    characters included.  A large file is split over several tasks; only the
    task that reads its beginning drops a line.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"),
                                         F.col("_metadata.file_block_start").alias("begins"),
                                         F.col("value").alias("line"))
    return lines.mapInArrow(_drop_headers, "file_name string, line string")


def scan_delimited(spark: SparkSession, path: str, quoted: bool = False) -> DataFrame:
    """The typed 19-column subscriber table straight from delimited files;
    fields as in :func:`parse_lines`."""
    return parse_lines(read_lines(spark, path), quoted, keep=())


def write_delimited(lines: DataFrame, target: str) -> None:
    """Write ``file_name, line_no, line`` rows back as text files: one
    folder and one file per source file, lines in order (header first)."""
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("line", "file_name").write.partitionBy("file_name").mode("errorifexists").text(target))


# Quarantine reasons, in the order they are tested.
BLANK = "blank"
FIELD_COUNT_REASON = "field_count"
BAD_USER_ID = "bad_user_id"
BAD_VALUE = "bad_value"


def line_quality(lines: DataFrame) -> DataFrame:
    """One row per data line the positional read cannot take cleanly.

    Reasons, first that applies: ``blank`` (empty text), ``field_count``
    (not exactly 19 fields), ``bad_user_id`` (first field empty, ``\\N`` or
    not an integer), ``bad_value`` (a date, integer or float field that is
    present but reads as NULL).
    """
    body = data_lines(lines)
    f = F.col("__f")
    n = F.size(f)
    user_text = F.get(f, 0)
    bad_user = (user_text.isNull() | (user_text == "") | (user_text == NULL_MARKER)
                | read_field(user_text, "bigint").isNull())
    bad_values = F.lit(False)
    for i, (name, kind) in enumerate(SUBSCRIBER_COLUMNS):
        if i == 0 or kind == "string":
            continue
        t = F.get(f, i)
        present = t.isNotNull() & (t != "") & (t != NULL_MARKER)
        bad_values = bad_values | (present & read_field(t, kind).isNull())
    reason = (F.when(F.col("line") == "", F.lit(BLANK))
              .when(n != FIELD_COUNT, F.lit(FIELD_COUNT_REASON))
              .when(bad_user, F.lit(BAD_USER_ID))
              .when(bad_values, F.lit(BAD_VALUE)))
    return (body.select("file_name", "line_no", "line", split_fields(F.col("line")).alias("__f"))
            .select("file_name", "line_no", reason.alias("reason"), n.cast("int").alias("n_fields"))
            .where(F.col("reason").isNotNull()))
