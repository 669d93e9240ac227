"""Payload parsers agree with straightforward Python parsers of the same bodies."""

import json
import xml.etree.ElementTree as ET

import pytest

from newsloom.plans import payload_views
from newsloom.sources import tables
from tests.compare import rows
from tests.conftest import sf_dir

CONTENT = "{http://purl.org/rss/1.0/modules/content/}encoded"
DC_DATE = "{http://purl.org/dc/elements/1.1/}date"
ATOM = "{http://www.w3.org/2005/Atom}"
RDF_ITEM = "{http://purl.org/rss/1.0/}item"


def _payload_rows(spark, folder, source_type):
    p = tables.payloads(spark, folder).where(f"source_type = '{source_type}' AND http_status = 200 AND body IS NOT NULL")
    seen, out = set(), []
    for r in p.collect():
        if r["payload_id"] not in seen:
            seen.add(r["payload_id"])
            out.append(r)
    return out


def _text(el, tag):
    child = el.find(tag)
    if child is None:
        return None
    return "".join(child.itertext())


def _first(*vals):
    for v in vals:
        if v is not None:
            return v
    return None


def brute_feed_items(payload_rows):
    out = []
    for r in payload_rows:
        try:
            root = ET.fromstring(r["body"])
        except ET.ParseError:
            continue
        if root.tag == "rss":
            entries = root.find("channel").findall("item") if root.find("channel") is not None else []
        elif root.tag == ATOM + "feed":
            entries = root.findall(ATOM + "entry")
        else:
            entries = root.findall("item") or root.findall(RDF_ITEM)
        for pos, e in enumerate(entries):
            ns = ATOM if root.tag == ATOM + "feed" else ("{http://purl.org/rss/1.0/}" if e.tag == RDF_ITEM else "")
            if ns == ATOM:
                link = None
                for l in e.findall(ATOM + "link"):
                    if l.get("rel") in (None, "alternate"):
                        link = l.get("href")
                        break
            else:
                link = _text(e, ns + "link")
            summary = _first(_text(e, ns + "description"), _text(e, ns + "summary"), _text(e, CONTENT),
                             _text(e, ns + "content"))
            published = _first(_text(e, ns + "pubDate"), _text(e, ns + "published"), _text(e, ns + "updated"),
                               _text(e, DC_DATE))
            out.append((r["payload_id"], pos, r["source"], _text(e, ns + "title"), link, summary, published))
    return sorted(out, key=repr)


@pytest.mark.parametrize("sf", ["0.001", "0.01"])
def test_feed_items_match_element_tree(spark, sf):
    folder = sf_dir(sf)
    got = payload_views.feed_items(spark, folder)
    assert rows(got.toPandas(), got.columns) == rows(
        __import__("pandas").DataFrame(brute_feed_items(_payload_rows(spark, folder, "rss")), columns=got.columns),
        got.columns)


@pytest.mark.parametrize("sf", ["0.001", "0.01"])
def test_api_items_match_json(spark, sf):
    import pandas as pd

    folder = sf_dir(sf)
    exp = []
    for r in _payload_rows(spark, folder, "newsapi"):
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(doc, dict) or doc.get("status") != "ok":
            continue
        for pos, a in enumerate(doc.get("articles") or []):
            src = a.get("source")
            name = src.get("name") if isinstance(src, dict) else None
            exp.append((r["payload_id"], pos, name if name is not None else "Unknown", r["params"].get("country"),
                        r["params"].get("category"), a.get("title"), a.get("description"), a.get("url"),
                        a.get("publishedAt"), a.get("content"), a.get("urlToImage")))
    got = payload_views.api_items(spark, folder)
    assert rows(got.toPandas()) == rows(pd.DataFrame(exp, columns=got.columns))


@pytest.mark.parametrize("sf", ["0.001", "0.01"])
def test_forum_posts_match_json(spark, sf):
    import datetime as dt
    import pandas as pd

    folder = sf_dir(sf)
    exp = []
    for r in _payload_rows(spark, folder, "reddit"):
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        for pos, c in enumerate(((doc.get("data") or {}).get("children")) or []):
            d = c.get("data") or {}
            ts = d.get("created_utc")
            created = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ts) if ts is not None else None
            exp.append((r["payload_id"], pos, r["params"].get("subreddit"), r["params"].get("listing"), d.get("title"),
                        d.get("selftext"), d.get("url"), d.get("score"), d.get("num_comments"), d.get("author"),
                        created))
    got = payload_views.forum_posts(spark, folder)
    assert rows(got.toPandas()) == rows(pd.DataFrame(exp, columns=got.columns))


@pytest.mark.parametrize("sf", ["0.001", "0.01"])
def test_social_posts_match_json(spark, sf):
    import pandas as pd

    folder = sf_dir(sf)
    exp = []
    for r in _payload_rows(spark, folder, "twitter"):
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        for pos, t in enumerate(doc.get("data") or []):
            m = t.get("public_metrics") or {}
            refs = t.get("referenced_tweets") or []
            original = not any(x.get("type") in ("retweeted", "quoted", "replied_to") for x in refs)
            created = pd.Timestamp(t["created_at"]).tz_convert("UTC").tz_localize(None) if t.get("created_at") else None
            exp.append((r["payload_id"], pos, r["params"].get("query"), t.get("text"), created, t.get("author_id"),
                        t.get("lang"), m.get("retweet_count", 0) or 0, m.get("like_count", 0) or 0, original))
    got = payload_views.social_posts(spark, folder)
    assert rows(got.toPandas()) == rows(pd.DataFrame(exp, columns=got.columns))


def test_single_scan_items_equal_per_kind_parsers(spark):
    from pyspark.sql import functions as F

    from newsloom.functions.timestamps import parse_timestamp
    from newsloom.operators.articles import payload_articles
    from newsloom.sources import payloads as P

    for sf in ["0.01", "odd"]:
        p = tables.payloads(spark, sf_dir(sf))
        none = F.lit(None).cast("string")
        cols = ["payload_id", "run_id", "source_type", "source", "fetched_at", "item_pos", "title", "url",
                "summary", "category", "country", "published_at"]
        feeds = P.feed_items(p, dedup=False).select(
            *cols[:6], "title", F.col("link").alias("url"), "summary", none.alias("category"),
            none.alias("country"), parse_timestamp("published").alias("published_at"))
        api = P.api_items(p, dedup=False).select(
            *cols[:3], F.col("outlet").alias("source"), "fetched_at", "item_pos", "title",
            F.col("article_url").alias("url"), F.col("description").alias("summary"), "category", "country",
            parse_timestamp("publishedAt").alias("published_at"))
        forum = P.forum_posts(p, dedup=False).select(
            *cols[:3], F.col("subreddit").alias("source"), "fetched_at", "item_pos", "title",
            F.col("post_url").alias("url"), F.col("selftext").alias("summary"), none.alias("category"),
            none.alias("country"), F.col("created_at").alias("published_at"))
        social = P.social_posts(p, dedup=False).select(
            *cols[:6], none.alias("title"), none.alias("url"), F.col("text").alias("summary"),
            none.alias("category"), none.alias("country"), F.col("created_at").alias("published_at"))
        per_kind = feeds.unionByName(api).unionByName(forum).unionByName(social)
        single = payload_articles(p).where(F.col("source_type") != "scraping").select(*cols)
        assert per_kind.exceptAll(single).count() == 0
        assert single.exceptAll(per_kind).count() == 0
