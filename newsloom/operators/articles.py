"""Article records: one fixed set of columns for every source.

Merged batch rows keep each source's own columns (``link`` or ``url``,
``summary`` or ``description`` or ``selftext`` or ``text`` ...).
:func:`project_articles` folds these synonyms into one record;
:func:`payload_articles` does the same for items parsed from payload bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.fingerprint import content_hash
from newsloom.functions.timestamps import epoch_seconds_to_timestamp, parse_timestamp
from newsloom.sources import payloads as P
from newsloom.sources.tables import LANDED_DATA_COLUMNS

# Spellings that CSV readers commonly take for a missing value.
NULL_TOKENS = ["", "NA", "N/A", "None", "null", "nan"]

ARTICLE_COLUMNS = [
    "file_name", "row_in_file", "source_type", "source", "title", "url", "summary",
    "published_raw", "author", "lang", "image_url", "retrieved_at",
    "country", "category", "subreddit", "post_type", "query",
    "score", "num_comments", "retweet_count", "like_count",
]


def null_tokens_to_null(df: DataFrame, tokens=NULL_TOKENS, columns: list[str] | None = None) -> DataFrame:
    """Replace exact missing-value spellings by null in string columns."""
    cols = columns or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.select(*[F.when(F.col(c).isin(*tokens), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
                       if c in cols else F.col(c) for c in df.columns])


def project_articles(landed: DataFrame, extra=()) -> DataFrame:
    """Fold merged batch rows into article records (repeats kept, nothing trimmed).

    ``extra`` columns of the input are passed through unchanged.
    """
    return landed.select(*extra,
        "file_name", "row_in_file", "source_type", "source", "title",
        F.coalesce("link", "url").alias("url"),
        F.coalesce("summary", "description", "selftext", "text").alias("summary"),
        F.coalesce("published", "publishedAt", "created_utc", "created_at").alias("published_raw"),
        F.coalesce("author", "author_id").alias("author"),
        F.col("language").alias("lang"),
        F.col("urlToImage").alias("image_url"),
        parse_timestamp("retrieved_date").alias("retrieved_at"),
        "country", "category", "subreddit", "post_type", "query",
        "score", "num_comments", "retweet_count", "like_count",
    )


def with_fingerprint(articles: DataFrame) -> DataFrame:
    """Add ``content_hash`` (title then url; text for tweets)."""
    return articles.withColumn("content_hash", content_hash("source_type", "title", "url", "summary"))


def with_published_at(articles: DataFrame) -> DataFrame:
    """Add ``published_at`` parsed from ``published_raw``."""
    return articles.withColumn("published_at", parse_timestamp("published_raw"))


def landed_data_key(landed_cols=LANDED_DATA_COLUMNS):
    """A key made of every data column of a merged batch row."""
    return F.md5(F.to_json(F.struct(*[F.col(c) for c in landed_cols])))


PAYLOAD_ARTICLE_COLUMNS = [
    "payload_id", "run_id", "source_type", "source", "fetched_at", "item_pos",
    "title", "url", "summary", "category", "country", "published_at",
]


def payload_articles(payloads: DataFrame) -> DataFrame:
    """Items of all five body kinds as article rows with their payload context.

    Feed, API, forum and social bodies come from one scan of the payloads;
    scraped pages from a second one limited to pages, whose HTML is parsed in
    Python.  Re-delivered payloads are not collapsed here: their items are
    exact copies that tie under any first-wins order, so dedup keeps one.
    """
    none = F.lit(None).cast("string")
    items = P.structured_items(payloads)
    structured = items.select(
        "payload_id", "run_id", "source_type",
        F.when(F.col("source_type").isin("newsapi", "reddit"), F.col("item_source")).otherwise(F.col("source"))
         .alias("source"), "fetched_at",
        "item_pos", "title", F.col("item_url").alias("url"), "summary", "category", "country",
        F.when(F.col("source_type") == "reddit", epoch_seconds_to_timestamp("epoch"))
         .otherwise(parse_timestamp("published_raw")).alias("published_at"))
    pages = P.page_headlines_undeduped(payloads).select(
        "payload_id", "run_id", "source_type", "source", "fetched_at", F.col("pos").alias("item_pos"),
        "title", F.col("link").alias("url"), none.alias("summary"),
        none.alias("category"), none.alias("country"), F.lit(None).cast("timestamp").alias("published_at"))
    return structured.unionByName(pages)
