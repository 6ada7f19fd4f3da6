import os
import tempfile

from pyspark.sql import functions as F

from churnlens.operators.profiles import profile_records
from churnlens.operators.serving import lookup_profiles
from churnlens.sources.delimited import ingest_export, read_lines, scan_delimited, write_delimited
from churnlens.sources.tables import load


def test_text_files_read_like_the_line_table(spark, mid_dir):
    lines = load(spark, mid_dir, "export_lines")
    target = os.path.join(tempfile.mkdtemp(prefix="drop-"), "drop")
    write_delimited(lines, target)
    cols = [c for c in ingest_export(lines).columns if c not in ("file_name", "line_no")]
    def order(r):
        return tuple((x is None, str(x)) for x in r)
    want = sorted((tuple(r) for r in ingest_export(lines).select(*cols).collect()), key=order)
    got = sorted((tuple(r) for r in scan_delimited(spark, target).collect()), key=order)
    assert got == want
    headers = read_lines(spark, target).where(F.col("line").contains("membership_end_date")).count()
    assert headers == 0


def test_lookup_profiles_matches_exact_text(spark, small_dir):
    records = profile_records(load(spark, small_dir, "profile_cells"))
    some = records.select("user_id").orderBy("user_id").first().user_id
    keys = spark.createDataFrame([(some,), ("0" + some,), (" " + some,), ("",), (None,)], "user_key string")
    assert [r.user_id for r in lookup_profiles(records, keys).collect()] == [some]


def test_header_skipped_once_per_file_when_files_split(spark, mid_dir):
    lines = load(spark, mid_dir, "export_lines")
    target = os.path.join(tempfile.mkdtemp(prefix="drop-split-"), "drop")
    write_delimited(lines, target)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        raw = read_lines(spark, target)
        assert raw.rdd.getNumPartitions() > 4
        got = raw.where(F.col("line") != "").count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = ingest_export(lines).count()
    assert got == want
