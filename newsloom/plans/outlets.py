"""How reliably outlets answer: rejected and unanswered requests, and the health of every catalog source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.plans.collection import accepted_items
from newsloom.sources import tables
from newsloom.sources.payloads import reject_reason


def requests(payloads: DataFrame, failed: DataFrame) -> DataFrame:
    """Every request once: ``source``, ``source_type``, ``params``, ``at`` and ``reason``, null when it succeeded.

    Answered requests are the distinct payloads; the others ended before any
    response arrived and have their error as reason.
    """
    answered = payloads.select("payload_id", "source", "source_type", F.col("params")["subreddit"].alias("subreddit"),
                               F.col("fetched_at").alias("at"), reject_reason().alias("reason")) \
                       .dropDuplicates(["payload_id"]).drop("payload_id")
    return answered.unionByName(failed.select(
        "source", "source_type", F.col("params")["subreddit"].alias("subreddit"), F.col("attempted_at").alias("at"),
        F.col("error").alias("reason")))


def failures_by_outlet(all_requests: DataFrame) -> DataFrame:
    """Failed requests per outlet, source type, day and reason, beside all requests of that outlet and day.

    The outlet of a forum listing is its subreddit.
    """
    outlet = F.when(F.col("source_type") == "reddit", F.col("subreddit")).otherwise(F.col("source"))
    counts = all_requests.groupBy(outlet.alias("outlet"), "source_type", F.to_date("at").alias("day"), "reason") \
                         .agg(F.count(F.lit(1)).alias("n"))
    # The window runs over a few counts per outlet and day, not over requests.
    same_day = Window.partitionBy("outlet", "source_type", "day")
    return counts.withColumn("requests", F.sum("n").over(same_day)).where(F.col("reason").isNotNull())


def health_of_sources(catalog: DataFrame, all_requests: DataFrame, stories: DataFrame) -> DataFrame:
    """One row per catalog source: its requests, failures since the last success, and accepted stories.

    ``stories`` has the ``source`` and ``fetched_at`` of the payload behind
    each accepted story.  Names are compared exactly.
    """
    failed = F.col("reason").isNotNull()
    per_source = all_requests.groupBy("source").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(failed).alias("failed"), F.max(F.when(~failed, F.col("at"))).alias("last_ok_at"))
    since = all_requests.where(failed).join(per_source.select("source", "last_ok_at"), "source") \
                        .where(F.col("last_ok_at").isNull() | (F.col("at") > F.col("last_ok_at"))) \
                        .groupBy("source").agg(F.count(F.lit(1)).alias("failing"))
    brought = stories.groupBy("source").agg(F.count(F.lit(1)).alias("articles"), F.max("fetched_at").alias("last_article_at"))
    joined = catalog.select("source", "source_type").join(per_source, "source", "left").join(since, "source", "left") \
                    .join(brought, "source", "left")
    return joined.fillna(0, ["requests", "failed", "failing", "articles"]).select(
        "source", "source_type", "requests", "failed", "failing", "last_ok_at", "articles", "last_article_at")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests(tables.payloads(spark, tables_dir), tables.read_table(spark, tables_dir, "failed_requests"))


def reject_report_by_outlet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected and unanswered requests per outlet, day and reason, to find feeds that keep failing."""
    return failures_by_outlet(_requests(spark, tables_dir))


def source_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every catalog source: is it fetched, does it keep failing, and does it still bring new stories?"""
    payloads = tables.payloads(spark, tables_dir)
    accepted = accepted_items(payloads, tables.seen_hashes(spark, tables_dir), tables.collection_runs(spark, tables_dir))
    owner = payloads.select("payload_id", "source").dropDuplicates(["payload_id"])
    stories = accepted.select("payload_id", "fetched_at").join(owner, "payload_id")
    return health_of_sources(tables.feed_sources(spark, tables_dir), _requests(spark, tables_dir), stories)
