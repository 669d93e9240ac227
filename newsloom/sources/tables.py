"""Access to the Parquet tables of a landed-data folder.

A folder holds one ``<name>.parquet`` per table: ``payloads``,
``landed_items``, ``seen_hashes``, ``collection_runs``, ``feed_sources``,
``search_terms``, ``lemma_lexicon`` and ``search_queries``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from newsloom.session import ensure_utc, ship_package

# Columns of a merged batch row besides its file identity (file_name, row_in_file).
LANDED_DATA_COLUMNS = [
    "source_type", "source", "title", "link", "url", "published", "publishedAt",
    "created_utc", "created_at", "summary", "description", "selftext", "text",
    "content", "country", "category", "subreddit", "post_type", "score",
    "num_comments", "author", "author_id", "query", "language", "retweet_count",
    "like_count", "urlToImage", "retrieved_date",
]
LANDED_LONG_COLUMNS = ["score", "num_comments", "retweet_count", "like_count"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a landed-data folder."""
    ensure_utc(spark)
    ship_package(spark)
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def payloads(spark, tables_dir):
    return read_table(spark, tables_dir, "payloads")


def landed_items(spark, tables_dir):
    return read_table(spark, tables_dir, "landed_items")


def seen_hashes(spark, tables_dir):
    return read_table(spark, tables_dir, "seen_hashes")


def collection_runs(spark, tables_dir):
    return read_table(spark, tables_dir, "collection_runs")


def feed_sources(spark, tables_dir):
    return read_table(spark, tables_dir, "feed_sources")


def search_terms(spark, tables_dir):
    return read_table(spark, tables_dir, "search_terms")


def lemma_lexicon(spark, tables_dir):
    return read_table(spark, tables_dir, "lemma_lexicon")


def search_queries(spark, tables_dir):
    return read_table(spark, tables_dir, "search_queries")


def stream_path(tables_dir: str, name: str) -> str:
    """Path from which a stream reads a table, be it one Parquet file or a folder of them.

    A streaming source takes a plain path for a folder only; as a pattern,
    the same name fits both.
    """
    return os.path.join(tables_dir, f"{name}.parque[t]")
