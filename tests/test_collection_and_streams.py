"""Collection runs: rerun safety, partition independence, streams equal to batch."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from newsloom.sources import tables
from newsloom.streaming import dedup as stream_dedup
from tests.compare import spark_rows
from tests.conftest import sf_dir

FOLDER = sf_dir("0.01")


def _split_payloads(spark, parts):
    """Payload files split by payload_id ranges, as they would land over time."""
    src = tempfile.mkdtemp(prefix="landing-")
    p = tables.payloads(spark, FOLDER)
    ids = sorted(r[0] for r in p.select("payload_id").distinct().collect())
    bounds = [ids[int(len(ids) * i / parts)] for i in range(parts)] + [ids[-1] + 1]
    for i in range(parts):
        p.where((F.col("payload_id") >= bounds[i]) & (F.col("payload_id") < bounds[i + 1])).coalesce(1) \
         .write.parquet(os.path.join(src, f"part{i:03d}"))
    return src, p.schema


def test_stream_dedup_emits_each_hash_once(spark):
    work = tempfile.mkdtemp(prefix="dedup-")
    src = os.path.join(work, "src")
    landed = tables.landed_items(spark, FOLDER)
    files = sorted(r[0] for r in landed.select("file_name").distinct().collect())
    for i, f in enumerate(files):
        landed.where(F.col("file_name") == f).coalesce(1).write.parquet(os.path.join(src, f"f{i:03d}"))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    stream_dedup.run_dedup_stream(spark, os.path.join(src, "*"), out, ckpt, schema=landed.schema,
                                  max_files_per_trigger=2)
    stream_dedup.run_dedup_stream(spark, os.path.join(src, "*"), out, ckpt, schema=landed.schema,
                                  max_files_per_trigger=2)
    got = stream_dedup.emitted(spark, out)
    assert got.count() == got.select("content_hash").distinct().count()
    from newsloom.operators.articles import project_articles, with_fingerprint
    from newsloom.operators.dedup import first_wins

    exp = first_wins(with_fingerprint(project_articles(landed)), ["content_hash"], ["file_name", "row_in_file"],
                     ["file_name", "row_in_file"])
    assert spark_rows(got) == spark_rows(exp.select("content_hash", "file_name", "row_in_file"))
