"""Clean and pack a text corpus in stages, each written as Parquet before the next one reads it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from churnlens.llm import jobs, toxicity
from churnlens.llm.contamination import find_contamination
from churnlens.llm.exact_duplicates import drop_exact_duplicates
from churnlens.llm.near_duplicates import near_duplicate_groups
from churnlens.llm.packing import pack_documents
from churnlens.llm.rows import numbered, without_rows
from churnlens.session import work_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, labels, train=f"NOT {jobs.TOXICITY_HELD_OUT}")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group with the same text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the first, of every group of near duplicates."""
    rows, number = numbered(docs)
    groups = near_duplicate_groups(rows, number)
    return without_rows(rows, number, groups.where("id != component").select("id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    rows, number = numbered(docs)
    found = find_contamination(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), row_column=number)
    return without_rows(rows, number, found.where("size(hit_words) > 0").select("row_id"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the remaining documents into training sequences."""
    return pack_documents(docs, jobs.tokenizer_file()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result.

    Each stage's rows are written below the session's shared work folder, so
    a later stage never repeats an earlier one.
    """
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
