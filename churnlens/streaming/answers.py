"""Lookup requests answered as they arrive.

Each micro-batch of requests is answered against fixed, already written
inputs (the profile answers and the merged totals) and written once per
batch id; a restart from the checkpoint replays unfinished batches without
answering a request twice.  A micro-batch asks for a bounded set of keys,
so those keys are broadcast to pick their profiles with a map-side scan
instead of shuffling the whole profile table every batch.  If the table lies in
folders by key (column ``bucket``), only theirs are read.  An unusually
large batch falls back to the salted join of the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from churnlens.operators.serving import answer_requests, answers_for_keys
from churnlens.streaming.profile_updates import key_bucket
from churnlens.streaming.versions import read_batches, write_once

ANSWER_SCHEMA = "request_id bigint, route string, status int, risk_total bigint, recommendation string"


def run_request_answers(requests: DataFrame, answers: DataFrame, totals: DataFrame, out: str,
                        checkpoint: str, trigger: dict | None = None,
                        totals_rows: int | None = None) -> StreamingQuery:
    """Start answering a streaming request log into ``out``."""
    rows = totals.count() if totals_rows is None else totals_rows

    def answer(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            matched = answers_for_keys(batch, answers, bucket_of=key_bucket if "bucket" in answers.columns else None)
            if matched is None:
                result = answer_requests(batch, answers, totals, rows)
            else:
                result = answer_requests(batch, matched, totals, rows, answers_are_small=True)
            write_once(result, out, batch_id)
        finally:
            batch.unpersist()

    # A micro-batch is kept while it is answered, so it carries only what answers need.
    needed = requests.select("request_id", "route", "user_key", "risk_level")
    return (needed.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "2 seconds"})).start())


def read_answers(spark: SparkSession, out: str) -> DataFrame:
    """All answers written so far."""
    return read_batches(spark, out, ANSWER_SCHEMA)
