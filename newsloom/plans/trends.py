"""Topic popularity over time.

Articles are labelled by the keyword classifier and bucketed by UTC day.
The day-by-topic grid is built from the first to the last day with any
article (a ``sequence`` exploded for each topic), so quiet days show 0 instead of disappearing.  Growth compares each day with
the mean of up to seven previous days of the same topic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.functions.fingerprint import title_link_hash
from newsloom.functions.keywords import TOPIC_LABELS, with_news_type
from newsloom.functions.timestamps import parse_timestamp
from newsloom.operators.articles import null_tokens_to_null, project_articles, with_fingerprint
from newsloom.operators.dedup import first_wins
from newsloom.session import cut_lineage
from newsloom.sources import tables

EMERGING, DECLINING, STABLE = "emerging", "declining", "stable"


def dated_topics(arts: DataFrame) -> DataFrame:
    """First arrival per fingerprint with its topic and UTC day (undated dropped)."""
    first = first_wins(arts, ["content_hash"], ["file_name", "row_in_file"],
                       ["source_type", "title", "summary", "category", "published_raw", "retrieved_at"])
    labelled = with_news_type(first, out="topic")
    when = F.coalesce(parse_timestamp("published_raw"), F.col("retrieved_at"))
    return labelled.select("content_hash", "topic", F.to_date(when).alias("day")).where(F.col("day").isNotNull())


def daily_counts(articles: DataFrame) -> DataFrame:
    """Articles per (topic, day) that occurs."""
    return articles.groupBy("topic", "day").agg(F.count(F.lit(1)).alias("n"))


def daily_series(articles: DataFrame, topics=TOPIC_LABELS) -> DataFrame:
    """Count and share per topic and day over the full calendar of the data.

    ``share`` is the topic's articles over all articles that day (0 when the
    day has none).
    """
    return series_from_counts(daily_counts(articles), topics)


def series_from_counts(counts: DataFrame, topics=TOPIC_LABELS, observed: bool = False) -> DataFrame:
    """:func:`daily_series` from counts per (topic, day); ``observed`` adds all other topics that occur."""
    totals = counts.groupBy("day").agg(F.sum("n").alias("_total"))
    named = counts.sparkSession.range(0, 1, 1, 1).select(F.explode(F.array(*[F.lit(t) for t in topics])).alias("topic"))
    if observed:
        named = named.union(counts.select("topic").where(F.col("topic").isNotNull())).distinct()
    days = counts.agg(F.sequence(F.min("day"), F.max("day"), F.expr("INTERVAL 1 DAY"))).scalar()
    grid = named.select("topic", F.explode(days).alias("day"))
    out = grid.join(counts, ["topic", "day"], "left").join(totals, "day", "left")
    return out.select("topic", "day", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                      F.coalesce(F.try_divide(F.col("n").cast("double"), F.col("_total")), F.lit(0.0)).alias("share"))


def with_direction(series: DataFrame, history: int = 7, up: float = 0.5, down: float = -0.5) -> DataFrame:
    """Growth against the mean of up to ``history`` previous days, and its verdict.

    The window is per topic over its days, a short calendar, never over
    article rows.
    """
    w = Window.partitionBy("topic").orderBy("day").rowsBetween(-history, -1)
    b = F.avg(F.col("n").cast("double")).over(w)
    out = series.withColumn("_b", b).withColumn("growth", (F.col("n") - F.col("_b")) / (F.col("_b") + 1))
    direction = (F.when(F.col("growth").isNull(), F.lit(None).cast("string"))
                 .when(F.col("growth") >= up, F.lit(EMERGING))
                 .when(F.col("growth") <= down, F.lit(DECLINING))
                 .otherwise(F.lit(STABLE)))
    return out.withColumn("direction", direction).drop("_b")


def _landed_topics(spark, tables_dir):
    return dated_topics(with_fingerprint(project_articles(tables.landed_items(spark, tables_dir))))


def topic_timeseries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article count and share per keyword topic and day, gaps filled with 0."""
    return daily_series(_landed_topics(spark, tables_dir))


def trend_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emerging, stable or declining verdict per topic and day."""
    return with_direction(daily_series(_landed_topics(spark, tables_dir))) \
        .select("topic", "day", "n", "growth", "direction")


def trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and day: count, share, growth and verdict, over cleaned merged rows.

    Missing-value tokens are nulled first and articles are keyed by title
    then link (or url).  Topics are the keyword labels plus any other label
    that occurs (a given request category).
    """
    landed = null_tokens_to_null(tables.landed_items(spark, tables_dir))
    arts = project_articles(landed).withColumn("content_hash", title_link_hash("title", "url"))
    # The series reads the counts per (topic, day) several times.
    counts = cut_lineage(daily_counts(dated_topics(arts)))
    return with_direction(series_from_counts(counts, observed=True)).select("topic", "day", "n", "share", "growth",
                                                                            "direction")


def top_topics_in(articles: DataFrame, k: int = 5, start: dt.datetime | None = None,
                  end: dt.datetime | None = None) -> DataFrame:
    """Top ``k`` topics by article count in ``[start, end)``, with share; ties by name."""
    a = articles
    if start is not None:
        a = a.where(F.col("ts") >= F.lit(start))
    if end is not None:
        a = a.where(F.col("ts") < F.lit(end))
    counts = a.groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    # One row per topic: a global order over a handful of rows.
    ranked = counts.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), "topic")))
    return ranked.where(F.col("rank") <= k).select(
        F.col("rank").cast("int").alias("rank"), "topic", "n",
        F.coalesce(F.try_divide(F.col("n").cast("double"), total), F.lit(0.0)).alias("share"))


def top_topics(spark: SparkSession, tables_dir: str, k: int = 5, start=None, end=None) -> DataFrame:
    """Top keyword topics by article count over the data (or a period)."""
    arts = with_fingerprint(project_articles(tables.landed_items(spark, tables_dir)))
    first = first_wins(arts, ["content_hash"], ["file_name", "row_in_file"],
                       ["source_type", "title", "summary", "category", "published_raw", "retrieved_at"])
    labelled = with_news_type(first, out="topic").withColumn(
        "ts", F.coalesce(parse_timestamp("published_raw"), F.col("retrieved_at")))
    return top_topics_in(labelled, k, start, end)
