"""Takes over merged batch files of an older collector, whose clock ran on local time.

The older collector stamped its files with the local time of its machine and
wrote no offset.  The import reads those stamps in a given zone, folds each
story's rows into one article and adds the fingerprints that the ledger lacks.
It can be repeated: what was taken over once is known the next time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.timestamps import parse_timestamp
from newsloom.operators.articles import null_tokens_to_null, project_articles, with_fingerprint
from newsloom.session import work_dir
from newsloom.sources import ledger, tables

LEDGER_COLUMNS = "content_hash string, first_seen_at timestamp"


def dated_stories(landed: DataFrame, zone: str) -> DataFrame:
    """``(content_hash, published_at, retrieved_at)``: one row per story, with its earliest times in UTC.

    ``retrieved_date`` and ``created_utc`` without an offset are local times in
    ``zone``; every other time without one is UTC.  Rows without title, link
    and summary are passed over.
    """
    rows = null_tokens_to_null(landed)
    by_local_clock = F.col("published").isNull() & F.col("publishedAt").isNull() & F.col("created_utc").isNotNull()
    folded = project_articles(rows.withColumn("local", by_local_clock), extra=["local", "retrieved_date"]) \
        .where(F.col("title").isNotNull() | F.col("url").isNotNull() | F.col("summary").isNotNull())
    published = F.when(F.col("local"), parse_timestamp("published_raw", zone)).otherwise(parse_timestamp("published_raw"))
    return with_fingerprint(folded).groupBy("content_hash").agg(
        F.min(published).alias("published_at"), F.min(parse_timestamp("retrieved_date", zone)).alias("retrieved_at"))


def import_stories(landed: DataFrame, seen: DataFrame, added_path: str, articles_path: str,
                   zone: str = "Europe/Paris") -> DataFrame:
    """Import ``landed`` and return its articles with ``first_seen_at`` and ``in_ledger``.

    The ledger is ``seen`` plus what earlier imports wrote to ``added_path``.
    Articles it lacks are written to ``articles_path``, and their fingerprints
    to ``added_path``, each import as a part of its own.
    """
    spark = landed.sparkSession
    earlier = ledger.read_parts(spark, added_path, LEDGER_COLUMNS)
    number = (earlier.agg(F.max("part")).first()[0] or 0) + 1
    stories = dated_stories(landed, zone)
    known = seen.select("content_hash", "first_seen_at").unionByName(earlier.select("content_hash", "first_seen_at")) \
                .groupBy("content_hash").agg(F.min("first_seen_at").alias("ledger_at"), F.lit(True).alias("in_ledger"))
    merged = stories.join(known, "content_hash", "left").select(
        "content_hash", "published_at", "retrieved_at", F.least("retrieved_at", "ledger_at").alias("first_seen_at"),
        F.coalesce("in_ledger", F.lit(False)).alias("in_ledger"))
    # Staged under the import's own number, so that an import that stops halfway writes the same again.
    staged = os.path.join(articles_path, f"import={number}")
    merged.write.mode("overwrite").parquet(staged)
    done = spark.read.parquet(staged)
    new = done.where(~F.col("in_ledger"))
    if not new.isEmpty():
        ledger.add_part(new.select("content_hash", "first_seen_at"), added_path, number)
    return done


def import_old_batches(spark: SparkSession, tables_dir: str, zone: str = "Europe/Paris") -> DataFrame:
    """Articles of all merged batch files with UTC times, their local times read in ``zone``; the ledger grows by them."""
    out = work_dir(spark, "import")
    return import_stories(tables.landed_items(spark, tables_dir), tables.seen_hashes(spark, tables_dir),
                          os.path.join(out, "ledger"), os.path.join(out, "articles"), zone)
