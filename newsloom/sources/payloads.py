"""Parse landed payload bodies into item rows.

A payload row is one fetched response: feed XML (RSS 2.0, RDF or Atom),
headline-API JSON, forum listing JSON, social search JSON or an HTML page.
Each parser keeps ``http_status = 200`` rows with a body, parses the body
with an explicit schema (``from_xml`` / ``from_json``, JVM-side), and
explodes the entries with their 0-based position.  Nothing here shuffles the
bodies: exact re-deliveries of a payload are collapsed afterwards on the
small item rows, keyed by ``(payload_id, item_pos)``.

Malformed bodies are never parsed into items; :func:`quarantine_payloads`
reports them with a reason, so a run goes on without them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsloom.functions.markup import extract_headings, resolve_href, resolve_href_from_root
from newsloom.functions.timestamps import epoch_seconds_to_timestamp, parse_timestamp

CORRUPT = "_corrupt_record"

# Wire formats, limited to the fields the jobs read. JSON fields are read as
# text whatever their type, and converted one by one: a value of an unexpected
# type costs that value, where a typed schema would reject the whole response.
_RSS_ITEM = ("struct<title: string, link: string, description: string, summary: string, "
             "`content:encoded`: string, content: string, pubDate: string, published: string, "
             "updated: string, `dc:date`: string>")
_ATOM_ENTRY = ("struct<title: string, link: array<struct<_rel: string, _href: string>>, "
               "summary: string, content: string, published: string, updated: string, "
               "pubDate: string, `dc:date`: string>")
FEED_SCHEMA = (f"channel struct<item: array<{_RSS_ITEM}>>, item array<{_RSS_ITEM}>, "
               f"entry array<{_ATOM_ENTRY}>, {CORRUPT} string")
API_SCHEMA = ("status string, message string, articles array<struct<source: string, "
              "author: string, title: string, description: string, url: string, urlToImage: string, "
              f"publishedAt: string, content: string>>, {CORRUPT} string")
LISTING_SCHEMA = ("data struct<children: array<struct<kind: string, data: struct<title: string, "
                  "selftext: string, url: string, score: string, num_comments: string, created_utc: string, "
                  f"author: string, subreddit: string>>>>, {CORRUPT} string")
TWEETS_SCHEMA = ("data array<struct<id: string, text: string, created_at: string, author_id: string, "
                 "lang: string, public_metrics: string, referenced_tweets: string>>, "
                 f"{CORRUPT} string")

XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "ignoreSurroundingSpaces": "false"}
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}

# Repost kinds: a post referencing another one this way is not original.
NON_ORIGINAL_REFERENCES = ["retweeted", "quoted", "replied_to"]

PAYLOAD_CONTEXT = ["payload_id", "run_id", "source_type", "source", "url", "params", "fetched_at"]


def fetched_ok(payloads: DataFrame, source_type: str | None = None) -> DataFrame:
    """Rows fetched with HTTP 200 and a body, optionally of one source type."""
    ok = (F.col("http_status") == 200) & F.col("body").isNotNull()
    if source_type is not None:
        ok = ok & (F.col("source_type") == source_type)
    return payloads.where(ok)


def _once(items: DataFrame, key=("payload_id", "item_pos")) -> DataFrame:
    """Collapse exact re-deliveries of a payload on its item key."""
    return items.dropDuplicates(list(key))


def _count(value: Column) -> Column:
    """A count as written in JSON; null when it is no number."""
    return F.coalesce(value.try_cast("long"), value.try_cast("double").try_cast("long"))


def _outlet(source: Column) -> Column:
    """``source.name`` of an API article, ``Unknown`` when there is none."""
    return F.coalesce(F.get_json_object(source, "$.name"), F.lit("Unknown"))


def feed_entries(payloads: DataFrame, dedup: bool = True) -> DataFrame:
    """Entries of RSS, RDF and Atom bodies with each element's raw text.

    Element text has entities decoded and CDATA unwrapped; an empty element
    gives ``""`` and a missing one null, so presence can be tested.  An Atom
    link is the href of the first link with rel ``alternate`` or no rel.
    """
    feeds = fetched_ok(payloads, "rss").select(
        *PAYLOAD_CONTEXT, F.from_xml("body", FEED_SCHEMA, XML_OPTIONS).alias("x"))
    feeds = feeds.where(F.col(f"x.{CORRUPT}").isNull())
    atom = F.transform(F.col("x.entry"), lambda e: F.struct(
        e["title"].alias("title"),
        F.filter(e["link"], lambda l: l["_rel"].isNull() | (l["_rel"] == "alternate"))[0]["_href"].alias("link"),
        F.lit(None).cast("string").alias("description"),
        e["summary"].alias("summary"),
        F.lit(None).cast("string").alias("content:encoded"),
        e["content"].alias("content"),
        e["pubDate"].alias("pubDate"),
        e["published"].alias("published"),
        e["updated"].alias("updated"),
        e["dc:date"].alias("dc:date"),
    ))
    entries = F.coalesce(F.col("x.channel.item"), F.col("x.item"), atom)
    out = feeds.select(*PAYLOAD_CONTEXT, F.posexplode(entries).alias("item_pos", "e"))
    out = out.select(*PAYLOAD_CONTEXT, F.col("item_pos").cast("int").alias("item_pos"),
                     *[F.col("e")[f].alias(f) for f in
                       ["title", "link", "description", "summary", "content:encoded", "content",
                        "pubDate", "published", "updated", "dc:date"]])
    return _once(out) if dedup else out


def feed_items(payloads: DataFrame, dedup: bool = True) -> DataFrame:
    """One row per feed entry: title, link, summary and published date as raw text.

    ``summary`` is the first present of description, summary,
    content:encoded and content; ``published`` the first present of pubDate,
    published, updated and dc:date.  Present means the element exists, even
    empty, and empty strings stay empty.
    """
    e = feed_entries(payloads, dedup)
    return e.select(
        *PAYLOAD_CONTEXT, "item_pos", "title", "link",
        F.coalesce("description", "summary", F.col("`content:encoded`"), "content").alias("summary"),
        F.coalesce("pubDate", "published", "updated", F.col("`dc:date`")).alias("published"),
    )


def field_fallback(payloads: DataFrame, dedup: bool = True) -> DataFrame:
    """Summary and date of each feed entry by presence, then empty made null.

    Summary: first present of description, summary, content (content:encoded
    or Atom content).  Date: first present of published, updated, pubDate,
    dc:date.
    """
    e = feed_entries(payloads, dedup)
    summary = F.coalesce("description", "summary", F.col("`content:encoded`"), "content")
    date_raw = F.coalesce("published", "updated", "pubDate", F.col("`dc:date`"))
    return e.select(
        "payload_id", "item_pos",
        F.when(summary != "", summary).alias("summary"),
        F.when(date_raw != "", date_raw).alias("date_raw"),
    )


def api_items(payloads: DataFrame, dedup: bool = True) -> DataFrame:
    """One row per article of headline-API responses whose status is ``ok``.

    The outlet is ``source.name``; an absent or null source, or a null name,
    gives ``Unknown``.  Country and category come from the request.
    """
    api = fetched_ok(payloads, "newsapi").select(
        *PAYLOAD_CONTEXT, F.from_json("body", API_SCHEMA, JSON_OPTIONS).alias("x"))
    api = api.where(F.col(f"x.{CORRUPT}").isNull() & (F.col("x.status") == "ok"))
    out = api.select(*PAYLOAD_CONTEXT, F.posexplode("x.articles").alias("item_pos", "a"))
    out = out.select(
        *PAYLOAD_CONTEXT,
        F.col("item_pos").cast("int").alias("item_pos"),
        _outlet(F.col("a.source")).alias("outlet"),
        F.col("params")["country"].alias("country"),
        F.col("params")["category"].alias("category"),
        F.col("a.title").alias("title"),
        F.col("a.description").alias("description"),
        F.col("a.url").alias("article_url"),
        F.col("a.publishedAt").alias("publishedAt"),
        F.col("a.content").alias("content"),
        F.col("a.urlToImage").alias("urlToImage"),
        F.col("a.author").alias("author"),
    )
    return _once(out) if dedup else out


def forum_posts(payloads: DataFrame, dedup: bool = True) -> DataFrame:
    """One row per post of subreddit listings, with the listing kind as post type.

    A post found in two listings (hot and new) appears once per listing.
    """
    lst = fetched_ok(payloads, "reddit").select(
        *PAYLOAD_CONTEXT, F.from_json("body", LISTING_SCHEMA, JSON_OPTIONS).alias("x"))
    lst = lst.where(F.col(f"x.{CORRUPT}").isNull())
    out = lst.select(*PAYLOAD_CONTEXT, F.posexplode("x.data.children").alias("item_pos", "c"))
    out = out.select(
        *PAYLOAD_CONTEXT,
        F.col("item_pos").cast("int").alias("item_pos"),
        F.col("params")["subreddit"].alias("subreddit"),
        F.col("params")["listing"].alias("post_type"),
        F.col("c.data.title").alias("title"),
        F.col("c.data.selftext").alias("selftext"),
        F.col("c.data.url").alias("post_url"),
        _count(F.col("c.data.score")).alias("score"),
        _count(F.col("c.data.num_comments")).alias("num_comments"),
        F.col("c.data.author").alias("author"),
        epoch_seconds_to_timestamp(F.col("c.data.created_utc").try_cast("double")).alias("created_at"),
    )
    return _once(out) if dedup else out


def social_posts(payloads: DataFrame, dedup: bool = True) -> DataFrame:
    """One row per post of social search responses; absent metrics are 0.

    ``is_original`` is false for reposts, quotes and replies.
    """
    tw = fetched_ok(payloads, "twitter").select(
        *PAYLOAD_CONTEXT, F.from_json("body", TWEETS_SCHEMA, JSON_OPTIONS).alias("x"))
    tw = tw.where(F.col(f"x.{CORRUPT}").isNull())
    out = tw.select(*PAYLOAD_CONTEXT, F.posexplode("x.data").alias("item_pos", "t"))
    refs = F.coalesce(F.from_json("t.referenced_tweets", "array<struct<type: string>>"), F.array())
    out = out.select(
        *PAYLOAD_CONTEXT,
        F.col("item_pos").cast("int").alias("item_pos"),
        F.col("params")["query"].alias("query"),
        F.col("t.text").alias("text"),
        parse_timestamp(F.col("t.created_at")).alias("created_at"),
        F.col("t.author_id").alias("author_id"),
        F.col("t.lang").alias("lang"),
        F.coalesce(_count(F.get_json_object("t.public_metrics", "$.retweet_count")), F.lit(0)).cast("long").alias("retweet_count"),
        F.coalesce(_count(F.get_json_object("t.public_metrics", "$.like_count")), F.lit(0)).cast("long").alias("like_count"),
        (~F.exists(refs, lambda r: F.coalesce(r["type"].isin(*NON_ORIGINAL_REFERENCES), F.lit(False)))).alias("is_original"),
    )
    return _once(out) if dedup else out


# Common shape of an item of any structured body, before its date is parsed.
_ITEM_FIELDS = ["source", "title", "url", "summary", "category", "country", "published_raw", "epoch"]


def _item(source=None, title=None, url=None, summary=None, category=None, country=None,
          published_raw=None, epoch=None) -> Column:
    vals = dict(source=source, title=title, url=url, summary=summary, category=category, country=country,
                published_raw=published_raw)
    fields = [(v if v is not None else F.lit(None).cast("string")).alias(k) for k, v in vals.items()]
    fields.append((epoch if epoch is not None else F.lit(None).cast("double")).alias("epoch"))
    return F.struct(*fields)


def structured_items(payloads: DataFrame) -> DataFrame:
    """Items of feed, API, forum and social bodies from a single scan of the payloads.

    Each row parses its body with its own type's schema (only the matching
    ``CASE`` branch runs), maps its entries to one common item shape and is
    exploded once, so the body column is read once however many body kinds
    there are.  Columns: the payload context, ``item_pos`` and the item
    fields ``source`` (the outlet of an API article, the subreddit of a
    listing, else null), ``title``, ``item_url``, ``summary``, ``category``,
    ``country``, ``published_raw`` and ``epoch`` (forum posts).  The
    per-kind parsers above give the same items with each kind's own fields.
    """
    st = F.col("source_type")
    parsed = fetched_ok(payloads).where(st.isin("rss", "newsapi", "reddit", "twitter")).select(
        *PAYLOAD_CONTEXT,
        F.when(st == "rss", F.from_xml("body", FEED_SCHEMA, XML_OPTIONS)).alias("xf"),
        F.when(st == "newsapi", F.from_json("body", API_SCHEMA, JSON_OPTIONS)).alias("xa"),
        F.when(st == "reddit", F.from_json("body", LISTING_SCHEMA, JSON_OPTIONS)).alias("xr"),
        F.when(st == "twitter", F.from_json("body", TWEETS_SCHEMA, JSON_OPTIONS)).alias("xt"))
    atom = F.transform(F.col("xf.entry"), lambda e: F.struct(
        e["title"].alias("title"),
        F.filter(e["link"], lambda l: l["_rel"].isNull() | (l["_rel"] == "alternate"))[0]["_href"].alias("link"),
        F.lit(None).cast("string").alias("description"), e["summary"].alias("summary"),
        F.lit(None).cast("string").alias("content:encoded"), e["content"].alias("content"),
        e["pubDate"].alias("pubDate"), e["published"].alias("published"), e["updated"].alias("updated"),
        e["dc:date"].alias("dc:date")))
    feed = F.transform(F.coalesce(F.col("xf.channel.item"), F.col("xf.item"), atom), lambda e: _item(
        title=e["title"], url=e["link"],
        summary=F.coalesce(e["description"], e["summary"], e["content:encoded"], e["content"]),
        published_raw=F.coalesce(e["pubDate"], e["published"], e["updated"], e["dc:date"])))
    api = F.transform(F.col("xa.articles"), lambda a: _item(
        source=_outlet(a["source"]), title=a["title"], url=a["url"],
        summary=a["description"], category=F.col("params")["category"], country=F.col("params")["country"],
        published_raw=a["publishedAt"]))
    forum = F.transform(F.col("xr.data.children"), lambda c: _item(
        source=F.col("params")["subreddit"], title=c["data"]["title"], url=c["data"]["url"],
        summary=c["data"]["selftext"], epoch=c["data"]["created_utc"].try_cast("double")))
    social = F.transform(F.col("xt.data"), lambda t: _item(summary=t["text"], published_raw=t["created_at"]))
    items = (F.when((st == "rss") & F.col(f"xf.{CORRUPT}").isNull(), feed)
             .when((st == "newsapi") & F.col(f"xa.{CORRUPT}").isNull() & (F.col("xa.status") == "ok"), api)
             .when((st == "reddit") & F.col(f"xr.{CORRUPT}").isNull(), forum)
             .when((st == "twitter") & F.col(f"xt.{CORRUPT}").isNull(), social))
    out = parsed.select(*PAYLOAD_CONTEXT, F.posexplode(items).alias("item_pos", "i"))
    return out.select(*PAYLOAD_CONTEXT, F.col("item_pos").cast("int").alias("item_pos"),
                      *[F.col("i")[f].alias(f"item_{f}" if f in ("source", "url") else f) for f in _ITEM_FIELDS])


HEADING_CONTEXT = ["payload_id", "run_id", "source_type", "source", "url", "fetched_at"]
HEADING_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("source_type", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("href", T.StringType()),
    T.StructField("link", T.StringType()),
])


def raw_headings(payloads: DataFrame, levels=("h1", "h2", "h3"), limit: int = 100,
                 root_relative: bool = False, dedup: bool = True) -> DataFrame:
    """The first ``limit`` headings of every scraped page, before any length test.

    Parsing runs once per page in an Arrow-batched Python pass (there is no
    HTML tree builder in Spark); the pass also resolves each href against the
    page URL.  ``pos`` is the heading's 0-based position on the page.
    """
    levels = tuple(levels)
    resolve = resolve_href_from_root if root_relative else resolve_href
    pages = fetched_ok(payloads, "scraping").select(*HEADING_CONTEXT, "body")
    names = [f.name for f in HEADING_SCHEMA.fields]

    def parse(batches):
        import pandas as pd

        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                for pos, text, href in extract_headings(rec.body, levels, limit):
                    rows.append((rec.payload_id, rec.run_id, rec.source_type, rec.source, rec.url,
                                 rec.fetched_at, pos, text, href, resolve(rec.url, href)))
            yield pd.DataFrame(rows, columns=names)

    heads = pages.mapInPandas(parse, HEADING_SCHEMA)
    if dedup:
        heads = heads.dropDuplicates(["payload_id", "pos"])
    return heads


def page_headlines(payloads: DataFrame, levels=("h1", "h2", "h3"), limit: int = 100,
                   min_len: int = 15, max_len: int = 300, root_relative: bool = False) -> DataFrame:
    """Headings of scraped pages, first ``limit`` per page, 15 to 300 characters long."""
    heads = raw_headings(payloads, levels, limit, root_relative)
    return heads.where(F.char_length("title").between(min_len, max_len))


def reject_reason() -> Column:
    """Why a payload is rejected, null when it is not; see :func:`quarantine_payloads`."""
    st = F.col("source_type")
    body = F.col("body")
    xml_bad = F.from_xml(body, f"x string, {CORRUPT} string", XML_OPTIONS)[CORRUPT].isNotNull()
    api = F.from_json(body, f"status string, {CORRUPT} string", JSON_OPTIONS)
    json_bad = F.from_json(body, f"x string, {CORRUPT} string", JSON_OPTIONS)[CORRUPT].isNotNull()
    return (
        F.when(F.col("http_status") != 200, F.lit("http"))
        .when(body.isNull() | (body == ""), F.lit("empty"))
        .when((st == "newsapi") & api[CORRUPT].isNull() & (F.coalesce(api["status"], F.lit("")) != "ok"),
              F.lit("api_status"))
        .when((st == "rss") & xml_bad, F.lit("malformed"))
        .when(st.isin("newsapi", "reddit", "twitter") & json_bad, F.lit("malformed"))
    )


def quarantine_payloads(payloads: DataFrame) -> DataFrame:
    """One row per rejected payload with the first reason that applies.

    Reasons in order: ``http`` (status not 200), ``empty`` (null or empty
    body), ``api_status`` (an API body whose status is not ``ok``) and
    ``malformed`` (a body that does not parse as its source type's format).
    HTML pages are never malformed.
    """
    rejects = payloads.select("payload_id", "run_id", "source_type", "source", reject_reason().alias("reason"))
    return rejects.where(F.col("reason").isNotNull()).dropDuplicates(["payload_id"])


def source_catalog(payloads: DataFrame, feed_sources: DataFrame) -> DataFrame:
    """Each distinct payload with the catalog name whose URL equals its URL.

    When two catalog names share a URL the smallest name is taken, so the
    join never multiplies payloads.  The catalog is reduced to one row per
    URL before the join.
    """
    cat = (feed_sources.groupBy("url")
           .agg(F.min(F.struct("source", "source_type")).alias("c"))
           .select("url", F.col("c.source").alias("catalog_source"),
                   F.col("c.source_type").alias("catalog_source_type")))
    p = payloads.select("payload_id", "url").dropDuplicates(["payload_id"])
    return p.join(cat, "url", "left").select(
        "payload_id", "url", "catalog_source", "catalog_source_type")


def page_headlines_undeduped(payloads: DataFrame, levels=("h1", "h2", "h3"), limit: int = 100,
                             min_len: int = 15, max_len: int = 300) -> DataFrame:
    """:func:`page_headlines` without collapsing re-delivered pages."""
    heads = raw_headings(payloads, levels, limit, dedup=False)
    return heads.where(F.char_length("title").between(min_len, max_len))


def union_sources(payloads: DataFrame) -> DataFrame:
    """UNION ALL of the five parsed sources by column name; absent columns are null.

    Only item-level columns are kept (``url`` is the item's own URL, not the
    fetched one), plus ``source_type``.
    """
    feeds = feed_items(payloads).select("source_type", "payload_id", "item_pos", "source", "title",
                                        "link", "summary", "published")
    api = api_items(payloads).select("source_type", "payload_id", "item_pos", F.col("outlet").alias("source"),
                                     "country", "category", "title", "description",
                                     F.col("article_url").alias("url"), "publishedAt", "content", "urlToImage")
    forum = forum_posts(payloads).select("source_type", "payload_id", "item_pos", "subreddit", "post_type",
                                         "title", "selftext", F.col("post_url").alias("url"), "score",
                                         "num_comments", "author", "created_at")
    social = social_posts(payloads).select("source_type", "payload_id", "item_pos", "query", "text",
                                           "created_at", "author_id", "lang", "retweet_count", "like_count",
                                           "is_original")
    pages = page_headlines(payloads).select("source_type", "payload_id", F.col("pos").alias("item_pos"),
                                            "source", "title", "link")
    out = feeds
    for p in [api, forum, social, pages]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
