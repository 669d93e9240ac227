"""Results on small invented inputs, worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from newsloom.plans import corpus, trends
from newsloom.sources import tables
from tests.conftest import sf_dir


def day(n, hour=0):
    return dt.datetime(2025, 3, n, hour)


def test_topic_days_shares_and_directions(spark):
    articles = [("a", day(1))] * 4 + [("b", day(1))] + [("a", day(3))] * 2 + [("a", day(4))] * 9
    frame = spark.createDataFrame([(t, d.date()) for t, d in articles], "topic string, day date")
    got = {(r.topic, r.day.day): (r.n, round(r.share, 6), r.growth and round(r.growth, 6), r.direction)
           for r in trends.with_direction(trends.daily_series(frame, ["a", "b"])).collect()}
    assert got == {("a", 1): (4, 0.8, None, None), ("a", 2): (0, 0.0, -0.8, "declining"), ("a", 3): (2, 1.0, 0.0, "stable"),
                   ("a", 4): (9, 1.0, round(7 / 3, 6), "emerging"), ("b", 1): (1, 0.2, None, None),
                   ("b", 2): (0, 0.0, -0.5, "declining"), ("b", 3): (0, 0.0, round(-0.5 / 1.5, 6), "stable"),
                   ("b", 4): (0, 0.0, -0.25, "stable")}


def test_top_topics_in_a_period(spark):
    rows = [("x", day(1))] * 3 + [("y", day(2))] * 2 + [("z", day(2))] * 2 + [("w", day(3))] * 9
    frame = spark.createDataFrame(rows, "topic string, ts timestamp")
    got = trends.top_topics_in(frame, k=2, end=day(3)).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(1, "x", 3, 3 / 7), (2, "y", 2, 2 / 7)]


def landed(spark, rows):
    schema = tables.landed_items(spark, sf_dir("0.001")).schema
    return spark.createDataFrame([[dict(r, file_name="f", row_in_file=i).get(f.name) for f in schema]
                                  for i, r in enumerate(rows)], schema)


def test_article_table_and_clean_corpus(spark):
    rows = [{"source_type": "rss", "title": "Court ruling on election law", "link": "l", "published": "2025-03-01T10:00:00Z"},
            {"source_type": "newsapi", "title": "Court ruling on election law", "url": "l", "category": "sports"},
            {"source_type": "rss", "title": "NA", "link": "m", "summary": "s", "source": "A"}, {}]
    ledger = spark.range(1).select(F.md5(F.lit("m")).alias("content_hash"))
    got = sorted((r.title or "", r.source_type, r.published_at, r.seen)
                 for r in corpus.article_table(landed(spark, rows[:3]), ledger).collect())
    assert [g[:3] for g in got] == [("", "rss", None), ("Court ruling on election law", "rss", day(1, 10))]
    cleaned, _, report = corpus.clean_corpus(landed(spark, rows + rows[:1]))
    found = sorted((r.title, r.source, r.text) for r in cleaned.collect())
    assert found == [("Court ruling on election law", "Unknown", "Court ruling on election law ")] * 2 + [("No Title", "A", " s")]
    assert "subreddit" not in cleaned.columns
