"""Bodies with values of unexpected types, and pages with odd text and links."""

import datetime as dt
import json

from newsloom.functions.markup import extract_headings, resolve_href, resolve_href_from_root
from newsloom.sources import payloads as P

SCHEMA = ("payload_id long, run_id long, source_type string, source string, url string, params map<string,string>, "
          "http_status int, fetched_at timestamp, body string")


def landed(spark, *bodies):
    # Made-up responses.
    when = dt.datetime(2025, 11, 1)
    return spark.createDataFrame([(i, 1, kind, "s", "https://site.example/news/", {}, 200, when,
                                   body if isinstance(body, str) else json.dumps(body))
                                  for i, (kind, body) in enumerate(bodies)], SCHEMA)


def test_one_odd_value_costs_no_item(spark):
    api = {"status": "ok", "articles": [{"title": "a", "source": {"id": None, "name": "Paper"}}, {"title": "b", "source": "Paper"},
                                        {"title": "c", "source": None}, {"title": 7}]}
    posts = {"data": {"children": [{"data": {"title": "a", "score": 3.5, "num_comments": "many", "created_utc": "1760000000"}},
                                   {"data": {"title": "b", "score": 4, "num_comments": 2, "created_utc": 1760000000.0}}]}}
    tweets = {"data": [{"text": "a", "public_metrics": {"retweet_count": "x", "like_count": 2}, "referenced_tweets": "none"},
                       {"text": "b", "public_metrics": [], "referenced_tweets": [{"type": "quoted", "id": 5}]}, {"text": "c"}]}
    rows = landed(spark, ("newsapi", api), ("reddit", posts), ("twitter", tweets))
    assert [(r.title, r.outlet) for r in P.api_items(rows).orderBy("item_pos").collect()] == [
        ("a", "Paper"), ("b", "Unknown"), ("c", "Unknown"), ("7", "Unknown")]
    assert [(r.title, r.score, r.num_comments, r.created_at) for r in P.forum_posts(rows).orderBy("item_pos").collect()] == [
        ("a", 3, None, dt.datetime(2025, 10, 9, 8, 53, 20)), ("b", 4, 2, dt.datetime(2025, 10, 9, 8, 53, 20))]
    assert [(r.text, r.retweet_count, r.like_count, r.is_original) for r in P.social_posts(rows).orderBy("item_pos").collect()] == [
        ("a", 0, 2, True), ("b", 0, 0, False), ("c", 0, 0, True)]
    assert P.structured_items(rows).count() == 9
    assert P.quarantine_payloads(rows).count() == 0


def test_heading_text_nodes_are_whole():
    page = "<h1> Profit < loss &amp; tax </h1><h2>a <b> b </b> c</h2><h3>x<!-- --> y</h3>"
    assert [t for _, t, _ in extract_headings(page)] == ["Profit < loss & tax", "abc", "x y"]


def test_links_that_are_empty_or_no_url(spark):
    page = "https://site.example/news/world/"
    for resolve in (resolve_href, resolve_href_from_root):
        assert resolve(page, "//[bad") is None
        assert resolve(page, "") == page
        assert resolve(page, None) is None
    html = '<h1><a href="//[bad">A headline with a bad link</a></h1><h2><a href="">A headline with an empty link</a></h2>'
    got = P.page_headlines(landed(spark, ("scraping", html))).orderBy("pos").collect()
    assert [(r.href, r.link) for r in got] == [("//[bad", None), ("", "https://site.example/news/")]
