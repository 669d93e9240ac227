"""Stateful fingerprint dedup over a stream of merged batch rows.

Rows arrive as files; within a micro-batch the earliest row per fingerprint
(by file name, then row) is taken with a partial-aggregating ``min``, and
fingerprints already emitted by an earlier micro-batch are dropped against
the ``emitted`` table, which each micro-batch extends with a part of its own
and reads only in the hash buckets that its rows fall into.
The stream's checkpoint plus that table are the state: a restart resumes
after the last committed batch and never emits a fingerprint again, and a
replayed batch rewrites only its own folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators.articles import project_articles, with_fingerprint
from newsloom.operators.dedup import first_wins
from newsloom.session import work_dir
from newsloom.sources import ledger, tables
from newsloom.streaming.ingest import payload_stream

EMITTED_SCHEMA = "content_hash string, file_name string, row_in_file long"


class FirstEmissionWriter:
    """``foreachBatch`` body: emit each fingerprint's first row once."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = with_fingerprint(project_articles(batch))
        first = first_wins(rows, ["content_hash"], ["file_name", "row_in_file"], ["file_name", "row_in_file"])
        staged, path = (os.path.join(self.out_dir, name) for name in (f"staged/batch_id={batch_id}", "emitted"))
        first.write.mode("overwrite").parquet(staged)
        first = spark.read.schema(first.schema).parquet(staged)
        earlier = ledger.read_parts(spark, path, EMITTED_SCHEMA).where(F.col("part") < batch_id)
        ledger.add_part(first.join(ledger.rows_of(earlier, first), "content_hash", "left_anti"), path, batch_id)


def run_dedup_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str, schema=None,
                     max_files_per_trigger: int | None = None):
    stream = payload_stream(spark, source, max_files_per_trigger, schema)
    q = stream.writeStream.foreachBatch(FirstEmissionWriter(out_dir)) \
              .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def emitted(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every fingerprint emitted so far, with its first row."""
    return ledger.read_parts(spark, os.path.join(out_dir, "emitted"), EMITTED_SCHEMA) \
                 .select("content_hash", "file_name", "row_in_file")


def stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fingerprint of the merged-row stream once, with its first row."""
    out = work_dir(spark, "stream-dedup")
    landed = tables.landed_items(spark, tables_dir)
    run_dedup_stream(spark, tables.stream_path(tables_dir, "landed_items"), os.path.join(out, "output"), os.path.join(out, "checkpoint"),
                     schema=landed.schema)
    return emitted(spark, os.path.join(out, "output"))
