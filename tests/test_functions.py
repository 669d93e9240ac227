"""Hand-derived cases for fingerprints, dates, keyword labels, text and markup."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from newsloom.functions import text as TX
from newsloom.functions.fingerprint import content_hash, title_link_hash
from newsloom.functions.keywords import with_news_type
from newsloom.functions.markup import extract_headings, resolve_href, resolve_href_from_root, strip_markup_text
from newsloom.functions.timestamps import parse_timestamp


def test_fingerprint_has_no_separator(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("abc", None), (None, None)], "title string, url string")
    got = [r[0] for r in df.select(title_link_hash("title", "url")).collect()]
    assert got[:3] == ["900150983cd24fb0d6963f7d28e17f72"] * 3
    assert got[3] == "d41d8cd98f00b204e9800998ecf8427e"


def test_tweets_hash_their_text(spark):
    df = spark.createDataFrame([("twitter", None, None, "abc"), ("rss", "abc", None, "zzz")],
                               "source_type string, title string, url string, summary string")
    got = [r[0] for r in df.select(content_hash()).collect()]
    assert got == ["900150983cd24fb0d6963f7d28e17f72"] * 2


@pytest.mark.parametrize("raw,expected", [
    ("Tue, 21 Oct 2025 10:00:00 +0200", dt.datetime(2025, 10, 21, 8, 0)),
    ("2025-10-21T08:00:00Z", dt.datetime(2025, 10, 21, 8, 0)),
    ("1761033600", dt.datetime(2025, 10, 21, 8, 0)),
    ("Tue, 21 Oct 2025 10:00:00 EST", dt.datetime(2025, 10, 21, 15, 0)),
    ("21 Oct 2025 10:00:00 PDT", dt.datetime(2025, 10, 21, 17, 0)),
    ("1 Oct 2025 10:00:00 GMT", dt.datetime(2025, 10, 1, 10, 0)),
    ("Wed, 01 Oct 2025 10:00:00 UT", dt.datetime(2025, 10, 1, 10, 0)),
    ("2025-10-21T10:00:00+02:00", dt.datetime(2025, 10, 21, 8, 0)),
    ("2025-10-21T08:00:00", dt.datetime(2025, 10, 21, 8, 0)),
    ("2025-10-21 08:00:00", dt.datetime(2025, 10, 21, 8, 0)),
    ("2025-10-21T08:00:00.123Z", dt.datetime(2025, 10, 21, 8, 0, 0, 123000)),
    ("2025-02-30T08:00:00Z", None),
    ("31 Feb 2025 10:00:00 +0000", None),
    ("yesterday", None),
    ("", None),
    (None, None),
])
def test_parse_timestamp(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "s string")
    got = df.select(F.date_format(parse_timestamp("s"), "yyyy-MM-dd HH:mm:ss.SSS").alias("t")).first()["t"]
    want = expected.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3] if expected else None
    assert got == want


LABEL_CASES = [
    ("Senate vote on new law", None, None, "politics"),
    ("Football league final", None, None, "sports"),
    ("Netflix movie", None, None, "entertainment"),
    ("Quiet morning", None, None, "general"),
    ("Minister said no", None, None, "technology"),
    ("Stock game", None, None, "business"),
    ("Climate bank", None, None, "science"),
    ("vote vote vote bank", None, None, "business"),
    ("ÉCONOMIE en hausse", None, None, "business"),
    ("World", "cup", None, "sports"),
    ("Netflix movie", None, "health", "health"),
    ("Netflix movie", None, "", "entertainment"),
]


def test_keyword_labels(spark):
    df = spark.createDataFrame([("newsapi", t, s, c) for t, s, c, _ in LABEL_CASES],
                               "source_type string, title string, summary string, category string")
    got = [r["news_type"] for r in with_news_type(df).collect()]
    assert got == [e for *_, e in LABEL_CASES]


def test_feed_summary_scored_on_first_200_chars(spark):
    df = spark.createDataFrame([("rss", "Quiet", "x" * 200 + " football", None),
                                ("newsapi", "Quiet", "x" * 200 + " football", None)],
                               "source_type string, title string, summary string, category string")
    assert [r["news_type"] for r in with_news_type(df).collect()] == ["general", "sports"]


def test_compose_and_clean_text(spark):
    df = spark.createDataFrame([("T", None), (None, None), ("Héllo, World! 2025", "see https://x.example/a?b=1 www.y.z ok")],
                               "title string, summary string")
    out = df.select(TX.compose_text().alias("t")).withColumn("c", TX.clean_text("t")) \
            .withColumn("k", TX.tokens("c")).collect()
    assert [r["t"] for r in out] == ["T ", " ", "Héllo, World! 2025 see https://x.example/a?b=1 www.y.z ok"]
    assert out[2]["c"] == "héllo world see ok"
    assert out[2]["k"] == ["héllo", "world", "see", "ok"]
    assert out[1]["c"] == "" and out[1]["k"] == []


def test_decomposed_accents_kept_as_letters(spark):
    df = spark.createDataFrame([("Café ok",)], "t string")
    assert df.select(TX.clean_text("t")).first()[0] == "café ok"


def test_strip_markup():
    assert strip_markup_text("<p>A &amp; B</p><p>C</p>") == "A & BC"
    assert strip_markup_text(None) is None
    assert strip_markup_text("plain  text ") == "plain  text "


PAGE = "https://site.example/news/world/"


def test_heading_text_and_links():
    html = ('<h2>Markets <b>rally</b> again today</h2>'
            '<a href="/x"><h3>A long enough headline</h3></a>'
            '<h1><a name="n">No href inside at all</a></h1>'
            '<h4>Not a level we read here</h4>'
            '<h3>Tom &amp; Jerry &lt;3 cheese</h3>')
    got = extract_headings(html)
    assert got[0] == (0, "Marketsrallyagain today", None)
    assert got[1] == (1, "A long enough headline", "/x")
    assert got[2] == (2, "No href inside at all", None)
    assert got[3] == (3, "Tom & Jerry <3 cheese", None)
    assert len(got) == 4


def test_heading_cap_counts_before_length():
    html = "".join("<h2>short</h2>" for _ in range(100)) + "<h2>A valid headline after the cap</h2>"
    assert len(extract_headings(html)) == 100


def test_unclosed_anchor_encloses_heading():
    html = "<div><a href='/story'><h2>Enclosed by an open anchor</h2></div><h2>Outside any anchor now</h2>"
    got = extract_headings(html)
    assert got[0][2] == "/story" and got[1][2] is None


@pytest.mark.parametrize("href,current,legacy", [
    ("a/b", "https://site.example/news/world/a/b", "https://site.example/a/b"),
    ("/x", "https://site.example/x", "https://site.example/x"),
    ("http-guide.html", "http-guide.html", "http-guide.html"),
    ("https://other.example/p", "https://other.example/p", "https://other.example/p"),
    (None, None, None),
])
def test_resolve_links(href, current, legacy):
    assert resolve_href(PAGE, href) == current
    assert resolve_href_from_root(PAGE, href) == legacy
