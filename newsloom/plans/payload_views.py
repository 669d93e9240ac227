"""Jobs that expose the parsed payload sources and their filters.

Each takes ``(spark, tables_dir)``, parses the ``payloads`` table and returns
item rows keyed by ``(payload_id, item_pos)`` (``pos`` for page headings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators.layout import columns_first
from newsloom.functions.markup import strip_markup
from newsloom.operators.articles import payload_articles
from newsloom.operators.filters import link_blocklist_filter as drop_blocked_links, query_term_filter as match_terms, \
    recency_filter as drop_stale, with_cutoff
from newsloom.operators.windows import first_n
from newsloom.sources import payloads as P
from newsloom.sources import tables


def _payloads(spark, tables_dir):
    return tables.payloads(spark, tables_dir)


def feed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per RSS, RDF or Atom entry with its raw fields."""
    return P.feed_items(_payloads(spark, tables_dir)).select(
        "payload_id", "item_pos", "source", "title", "link", "summary", "published")


def field_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary and date of each feed entry by presence order, empties as null."""
    return P.field_fallback(_payloads(spark, tables_dir))


def api_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per article of successful headline-API responses."""
    return P.api_items(_payloads(spark, tables_dir)).select(
        "payload_id", "item_pos", F.col("outlet").alias("source"), "country", "category", "title",
        "description", F.col("article_url").alias("url"), "publishedAt", "content", "urlToImage")


def forum_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post of subreddit listings."""
    return P.forum_posts(_payloads(spark, tables_dir)).select(
        "payload_id", "item_pos", "subreddit", "post_type", "title", "selftext", F.col("post_url").alias("url"),
        "score", "num_comments", "author", "created_at")


def social_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post of social search responses."""
    return P.social_posts(_payloads(spark, tables_dir)).select(
        "payload_id", "item_pos", "query", "text", "created_at", "author_id", "lang", "retweet_count",
        "like_count", "is_original")


def page_headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headings and links of scraped pages, first 100 per page, 15 to 300 characters."""
    return P.page_headlines(_payloads(spark, tables_dir)).select("payload_id", "pos", "source", "title", "link")


def resolve_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each heading's raw href and its absolute link."""
    return P.page_headlines(_payloads(spark, tables_dir)).select("payload_id", "pos", "href", "link")


def link_blocklist_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headings whose link is not navigation (``#``, ``javascript:``, ``mailto:``)."""
    heads = P.page_headlines(_payloads(spark, tables_dir))
    return drop_blocked_links(heads, "link").select("payload_id", "pos", "link")


def strip_summary_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed summaries with tags removed and entities decoded."""
    return P.feed_items(_payloads(spark, tables_dir)).select(
        "payload_id", "item_pos", strip_markup("summary").alias("text"))


def quarantine_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected payloads with the reason."""
    return P.quarantine_payloads(_payloads(spark, tables_dir)).select("payload_id", "run_id", "source", "reason")


def reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined payloads per source type and reason."""
    rej = P.quarantine_payloads(_payloads(spark, tables_dir))
    return rej.groupBy("source_type", "reason").agg(F.count_distinct("payload_id").alias("n"))


def source_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payload with the catalog name of its URL."""
    return P.source_catalog(_payloads(spark, tables_dir), tables.feed_sources(spark, tables_dir)) \
        .select("payload_id", "url", "catalog_source")


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five parsed sources unioned by column name."""
    return columns_first(P.union_sources(_payloads(spark, tables_dir)),
                         ["source_type", "payload_id", "item_pos", "title", "link", "url"])


def recency_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed items that are not stale for their run's look-back."""
    p = _payloads(spark, tables_dir)
    items = with_cutoff(payload_articles(p), tables.collection_runs(spark, tables_dir))
    items = items.dropDuplicates(["source_type", "payload_id", "item_pos"])
    return drop_stale(items).select("payload_id", "item_pos", "source_type", "published_at")


def first_n_per_group(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """First ``n`` items per page, listing (newest first) and API request."""
    p = _payloads(spark, tables_dir)
    pages = first_n(P.page_headlines(p).select("payload_id", F.col("pos").alias("item_pos")),
                    ["payload_id"], ["item_pos"], n).withColumn("kind", F.lit("page"))
    posts = first_n(P.forum_posts(p).select("payload_id", "item_pos", "created_at"),
                    ["payload_id"], [F.desc_nulls_last("created_at"), "item_pos"], n) \
        .drop("created_at").withColumn("kind", F.lit("listing"))
    reqs = first_n(P.api_items(p).select("payload_id", "item_pos"), ["payload_id"], ["item_pos"], n) \
        .withColumn("kind", F.lit("request"))
    return pages.unionByName(posts).unionByName(reqs).select("kind", "payload_id", "item_pos")


def query_term_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term, post) pairs where an original English or French post holds the term."""
    posts = P.social_posts(_payloads(spark, tables_dir))
    return match_terms(posts, tables.search_terms(spark, tables_dir)).select("term_id", "payload_id", "item_pos")


def link_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stories split over several fingerprints by link variants.

    Items of every payload, fingerprinted as collection does, grouped by
    canonical link (no tracking parameters, fragment or trailing slash).
    """
    from newsloom.functions.fingerprint import content_hash
    from newsloom.operators.reports import link_variant_groups

    items = payload_articles(_payloads(spark, tables_dir)) \
        .withColumn("content_hash", content_hash("source_type", "title", "url", "summary"))
    return link_variant_groups(items)


def outlet_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication-to-retrieval lag per outlet over every parsed item.

    Items of re-delivered payloads are counted once.
    """
    from newsloom.operators.reports import outlet_freshness as lag_report

    items = payload_articles(_payloads(spark, tables_dir)).dropDuplicates(["payload_id", "item_pos", "source_type"])
    return lag_report(items)
