"""The operators applied to the stored tables of a data folder.

Every job takes ``(spark, data_dir)``, reads whole tables at
``<data_dir>/<name>.parquet`` and returns one row per document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.byte_pairs import decode_documents, encode_documents
from churnlens.llm.collocations import find_collocations
from churnlens.llm.contamination import find_contamination
from churnlens.llm.exact_duplicates import exact_duplicate_groups
from churnlens.llm.licenses import find_licenses
from churnlens.llm.manifest import build_manifest, fold_proof, proof_digest, row_digest
from churnlens.llm.near_duplicates import near_duplicate_groups
from churnlens.llm.packing import pack_documents
from churnlens.llm.quality import THRESHOLD as QUALITY_THRESHOLD
from churnlens.llm.quality import score_quality
from churnlens.llm.repeated_lines import find_repeated_lines
from churnlens.llm.sharding import assign_shards
from churnlens.llm.toxicity import THRESHOLD as TOXICITY_THRESHOLD
from churnlens.llm.toxicity import score_toxicity
from churnlens.llm.urls import judge_urls

SHARDS = 40
# A label is learnt from only if the CRC-32 of its document's id leaves another remainder.
TOXICITY_HELD_OUT = "crc32(CAST({id} AS STRING)) % 4 = 2"
QUALITY_HELD_OUT = "crc32(CAST({id} AS STRING)) % 5 = 0"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return find_licenses(_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.col("phrase_labels").alias("base_labels"), "labels", "score")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of every document that repeat an earlier one of the corpus, by number."""
    return find_repeated_lines(_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_lines", (F.col("n_lines") - F.size("repeated")).alias("n_kept"), "repeated")


def _predictions(scores: DataFrame, held_out: str, threshold: float) -> DataFrame:
    return scores.select(F.col("id").alias("doc_id"), F.coalesce(F.expr(held_out.format(id="id")), F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labels that are not held out."""
    scores = score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"),
                            train=f"NOT {TOXICITY_HELD_OUT}")
    return _predictions(scores, TOXICITY_HELD_OUT, TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labels that are not held out."""
    scores = score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"),
                           train=f"NOT {QUALITY_HELD_OUT}")
    return _predictions(scores, QUALITY_HELD_OUT, QUALITY_THRESHOLD)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's address."""
    return judge_urls(_table(spark, data_dir, "pages")).withColumnRenamed("id", "page_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint as hex digits."""
    return near_duplicate_groups(_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items found in every document, and how many of its words they cover."""
    found = find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard of near-equal size for every document, copies together."""
    return assign_shards(_table(spark, data_dir, "documents"), SHARDS).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training sequence with a checksum of its tokens; each is a whole piece, so it starts at 0."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_file()).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
        "sequence_id", F.lit(0).cast("long").alias("offset"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for every document's text, and the size of its group of copies."""
    return exact_duplicate_groups(_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level tokens and of the text they decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    decoded = decode_documents(encode_documents(_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        F.col("id").alias("doc_id"), (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's digest and proof in a Merkle manifest, and whether a copy of the table passes it.

    In the copy a seventh of the documents, chosen by their ids, claim one character more.
    """
    documents = _table(spark, data_dir, "documents")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    rows = documents.select("doc_id", "lang", row_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
                            row_digest("doc_id", "source", "lang", changed, "text").alias("copied"))
    found = build_manifest(rows, "leaf", "doc_id", "lang").withColumn("folded_root", fold_proof(F.col("copied"), F.col("proof")))
    return found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    found = find_collocations(_table(spark, data_dir, "documents"))
    return found.select("lang", "rank", "phrase", F.col("n").alias("a"), F.col("n_left").alias("l"), F.col("n_right").alias("r"),
                        F.col("n_words").alias("n"), "score")
