"""Operators on small hand-built frames: filters, dedup, cleaning, run log."""

import datetime as dt

from pyspark.sql import functions as F

from newsloom.operators import cleaning, runs
from newsloom.operators.dedup import LEGACY_SOURCE_PRIORITY, first_wins, priority_rank, unseen
from newsloom.operators.filters import headline_length_filter, link_blocklist_filter, query_term_filter, \
    recency_filter
from newsloom.operators.reports import freshness_profile
from newsloom.sources import payloads as P

AS_OF = dt.datetime(2025, 1, 2, 12, 0, 0)


def test_recency_filter_keeps_cutoff_null_and_future(spark):
    cutoff = AS_OF - dt.timedelta(hours=24)
    df = spark.createDataFrame([
        ("rss", dt.datetime(2025, 1, 1, 12, 0, 0)), ("rss", None), ("rss", dt.datetime(2025, 1, 3)),
        ("rss", dt.datetime(2025, 1, 1, 11, 59, 59)), ("scraping", dt.datetime(2020, 1, 1))],
        "source_type string, published_at timestamp").withColumn("cutoff", F.lit(cutoff))
    kept = [r["published_at"] for r in recency_filter(df).collect()]
    assert dt.datetime(2025, 1, 1, 11, 59, 59) not in kept and len(kept) == 4


def test_freshness_boundary(spark):
    df = spark.createDataFrame([("2025-01-01 12:00:00",), ("2025-01-02 11:00:00",), ("2025-01-03 00:00:00",),
                                ("junk",)], "published_raw string")
    r = freshness_profile(df, as_of=AS_OF).first()
    assert r["parsed"] == 3 and r["fresh"] == 1
    assert abs(r["oldest_age_h"] - 24.0) < 1e-9 and abs(r["newest_age_h"] + 12.0) < 1e-9


def test_headline_length_bounds(spark):
    df = spark.createDataFrame([("x" * n,) for n in (14, 15, 300, 301)] + [(None,)], "title string")
    assert sorted(len(r["title"]) for r in headline_length_filter(df).collect()) == [15, 300]


def test_link_blocklist(spark):
    df = spark.createDataFrame([("https://site.example/a#top",), (None,), ("javascript:void(0)",),
                                ("mailto:x@example.org",), ("https://site.example/ok",)], "link string")
    assert [r["link"] for r in link_blocklist_filter(df).collect()] == [None, "https://site.example/ok"]


def test_first_wins_by_priority(spark):
    df = spark.createDataFrame([("h", 1, "reddit", 1, 0), ("h", 1, "newsapi", 2, 0), ("g", 2, "scraping", 3, 0)],
                               "content_hash string, run_id long, source_type string, payload_id long, item_pos int")
    cur = first_wins(df, ["content_hash"], ["run_id", priority_rank(), "payload_id", "item_pos"], ["source_type"])
    assert dict((r[0], r[1]) for r in cur.collect()) == {"h": "newsapi", "g": "scraping"}
    legacy = first_wins(df, ["content_hash"], ["run_id", priority_rank("source_type", LEGACY_SOURCE_PRIORITY),
                                                "payload_id", "item_pos"], ["source_type"])
    assert dict((r[0], r[1]) for r in legacy.collect())["h"] == "reddit"


def test_ledger_then_dedup(spark):
    batch = spark.createDataFrame([("a", 0), ("b", 1), ("b", 2)], "content_hash string, pos int")
    ledger = spark.createDataFrame([("a",)], "content_hash string")
    out = first_wins(unseen(batch, ledger), ["content_hash"], ["pos"], ["pos"]).collect()
    assert [(r[0], r[1]) for r in out] == [("b", 1)]


def test_sparse_columns_threshold(spark):
    rows = [(i, None if i < 7 else "x", None if i < 8 else "y") for i in range(10)]
    df = spark.createDataFrame(rows, "id int, seven string, eight string")
    narrowed, report = cleaning.drop_sparse_columns(df, ["seven", "eight"])
    assert narrowed.columns == ["id", "seven"]
    assert {r["column"]: r["dropped"] for r in report.collect()} == {"seven": False, "eight": True}


def test_fill_defaults_only_existing_columns(spark):
    df = spark.createDataFrame([("T", None)], "title string, summary string")
    from newsloom.functions.text import compose_text

    composed = df.withColumn("text", compose_text()).transform(cleaning.fill_defaults)
    r = composed.first()
    assert r["text"] == "T " and r["summary"] == "No Summary"


def test_run_log_windows(spark):
    df = spark.createDataFrame([(i, float(i), i, 24) for i in range(1, 13)],
                               "run_id long, duration_seconds double, new_items long, hours_back int")
    last = runs.recent_run_averages(df).orderBy("run_id").collect()[-1]
    assert last["avg_new"] == 7.5
    many = spark.createDataFrame([(i, None if i % 5 == 0 else i) for i in range(1, 106)], "run_id long, new_items long")
    listed = [r["run_id"] for r in runs.last_n_runs(many, 100).collect()]
    assert listed == list(range(6, 106))
    assert runs.session_totals(many.withColumn("run_at", F.current_timestamp())).first()["runs"] == 105


def _payload(spark, rows):
    return spark.createDataFrame(rows, "payload_id long, run_id long, source_type string, source string, url string, "
                                       "params map<string,string>, http_status int, fetched_at timestamp, body string")


def test_quarantine_reasons(spark):
    # Made-up response bodies for the test.
    t = dt.datetime(2025, 1, 1)
    p = _payload(spark, [
        (1, 1, "rss", "f", "u1", {}, 404, t, None),
        (2, 1, "rss", "f", "u2", {}, 200, t, ""),
        (3, 1, "newsapi", "a", "u3", {}, 200, t, '{"status": "error", "message": "quota"}'),
        (4, 1, "rss", "f", "u4", {}, 200, t, "<rss><channel><item><title>A & B</title></item></channel></rss>"),
        (5, 1, "reddit", "r", "u5", {}, 200, t, '{"data": {"children": ['),
        (6, 1, "scraping", "s", "u6", {}, 200, t, "<html><h1>unclosed"),
        (7, 1, "rss", "f", "u7", {}, 200, t, "<rss><channel></channel></rss>"),
        (7, 1, "rss", "f", "u7", {}, 200, t, "<rss><channel></channel></rss>"),
    ])
    got = {r["payload_id"]: r["reason"] for r in P.quarantine_payloads(p).collect()}
    assert got == {1: "http", 2: "empty", 3: "api_status", 4: "malformed", 5: "malformed"}
    assert P.api_items(p).count() == 0


def test_api_source_fallbacks(spark):
    t = dt.datetime(2025, 1, 1)
    body = ('{"status": "ok", "articles": [{"title": "a"}, {"title": "b", "source": null},'
            ' {"title": "c", "source": {"name": null}}, {"title": "d", "source": {"name": "Wire"}}]}')
    p = _payload(spark, [(1, 1, "newsapi", "api", "u", {"country": "fr", "category": "health"}, 200, t, body)])
    got = [(r["title"], r["outlet"], r["category"]) for r in P.api_items(p).orderBy("item_pos").collect()]
    assert got == [("a", "Unknown", "health"), ("b", "Unknown", "health"), ("c", "Unknown", "health"),
                   ("d", "Wire", "health")]


def test_query_terms_whole_words(spark):
    # Made-up posts for the test.
    posts = spark.createDataFrame([
        (1, 0, "Vote on the Election today", "en", True),
        (1, 1, "Des élections sans election", "fr", True),
        (1, 2, "reelection talk", "en", True),
        (1, 3, "election again", "en", False),
        (1, 4, "election en español", "es", True),
        (1, 5, "Bank of Lorven results", "en", True),
    ], "payload_id long, item_pos int, text string, lang string, is_original boolean")
    terms = spark.createDataFrame([(1, "election", "en"), (9, "Bank of Lorven", "en")],
                                  "term_id long, term string, lang string")
    got = sorted((r["term_id"], r["item_pos"]) for r in query_term_filter(posts, terms).collect())
    assert got == [(1, 0), (1, 1), (9, 5)]


def test_thousands_of_terms_match_as_written(spark):
    # Made-up posts and terms; some hold regular-expression marks.
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}" for i in range(2_500)]
    terms = [(i, w) for i, w in enumerate(words)] + [(9_000, r"c\E d"), (9_001, "50%"), (9_002, "a.b")]
    posts = [(1, i, f"Say {words[i].upper()}, then {words[i + 1]}x.", "en", True) for i in range(0, 2_400, 7)]
    posts += [(2, 0, r"is c\E d fine", "en", True), (2, 1, "up 50%!", "fr", True), (2, 2, "a.b acb", "en", True)]
    got = query_term_filter(spark.createDataFrame(posts, "payload_id long, item_pos int, text string, lang string, is_original boolean"),
                            spark.createDataFrame(terms, "term_id long, term string"))
    assert sorted((r.payload_id, r.item_pos, r.term_id) for r in got.collect()) == sorted(
        [(1, i, i) for i in range(0, 2_400, 7)] + [(2, 0, 9_000), (2, 1, 9_001), (2, 2, 9_002)])


def test_letterless_and_multiword_terms(spark):
    # Made-up posts and terms for the test.
    posts = spark.createDataFrame([
        (1, 0, "New York votes in 2025, NEW-YORK too", True, "en"),
        (1, 1, "newyork is one word", True, "en"),
        (2, 0, "Élection présidentielle: résultats 2025", True, "fr"),
        (2, 1, "retweet of new york", False, "en"),
        (3, 0, None, True, "en"),
    ], "payload_id long, item_pos int, text string, is_original boolean, lang string")
    terms = spark.createDataFrame([(1, "new york"), (2, "2025"), (3, "ÉLECTION"), (4, "york votes in")],
                                  "term_id long, term string")
    cols = ["term_id", "payload_id", "item_pos"]
    assert sorted(tuple(r) for r in query_term_filter(posts, terms).select(*cols).collect()) == [(1, 1, 0), (2, 1, 0), (2, 2, 0), (3, 2, 0), (4, 1, 0)]
