"""Failures per outlet and health of sources, on a handful of made-up requests."""

import datetime as dt

from newsloom.plans import outlets

HOUR = dt.datetime(2025, 11, 3, 10)


def made_up_requests(spark):
    at = lambda h: HOUR + dt.timedelta(hours=h)
    payloads = [(1, "Wire", "rss", {}, 200, at(0), "<rss/>"), (1, "Wire", "rss", {}, 200, at(0), "<rss/>"),
                (2, "Wire", "rss", {}, 500, at(1), None), (3, "Wire", "rss", {}, 200, at(20), "<rss"),
                (4, "r/x", "reddit", {"subreddit": "x"}, 200, at(0), "{}"), (5, "r/y", "reddit", {}, 404, at(0), None)]
    failed = [("Wire", "rss", {}, at(2), "timeout"), ("Wire", "rss", {}, at(3), "timeout"), ("Mute", "rss", {}, at(0), "dns")]
    return outlets.requests(
        spark.createDataFrame(payloads, "payload_id long, source string, source_type string, params map<string,string>, "
                                        "http_status int, fetched_at timestamp, body string"),
        spark.createDataFrame(failed, "source string, source_type string, params map<string,string>, attempted_at timestamp, "
                                      "error string"))


def test_failures_by_outlet(spark):
    day, next_day = dt.date(2025, 11, 3), dt.date(2025, 11, 4)
    got = {(r.outlet, r.source_type, r.day, r.reason, r.n, r.requests)
           for r in outlets.failures_by_outlet(made_up_requests(spark)).collect()}
    assert got == {("Wire", "rss", day, "http", 1, 4), ("Wire", "rss", day, "timeout", 2, 4),
                   ("Wire", "rss", next_day, "malformed", 1, 1), (None, "reddit", day, "http", 1, 1),
                   ("Mute", "rss", day, "dns", 1, 1)}


def test_health_of_sources(spark):
    catalog = spark.createDataFrame([("Wire", "rss"), ("Mute", "rss"), ("wire", "rss")], "source string, source_type string")
    stories = spark.createDataFrame([("Wire", HOUR), ("Wire", HOUR)], "source string, fetched_at timestamp")
    got = {tuple(r) for r in outlets.health_of_sources(catalog, made_up_requests(spark), stories).collect()}
    assert got == {("Wire", "rss", 5, 4, 4, HOUR, 2, HOUR), ("Mute", "rss", 1, 1, 1, None, 0, None),
                   ("wire", "rss", 0, 0, 0, None, 0, None)}
