"""Jobs over merged batch rows (``landed_items``).

Merged batch files keep each source's own columns.  These jobs fold them
into article records, fingerprint and deduplicate them, profile and clean
the corpus the way the project's notebook does, and prepare article text.
Each job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions import text as TX
from newsloom.functions.fingerprint import content_hash, title_link_hash
from newsloom.functions.keywords import with_news_type
from newsloom.functions.timestamps import parse_timestamp
from newsloom.operators import cleaning, reports, windows
from newsloom.operators.layout import columns_first
from newsloom.operators.articles import (NULL_TOKENS, landed_data_key, null_tokens_to_null,
                                         project_articles as fold_articles, with_fingerprint)
from newsloom.operators.dedup import distinct_rows as distinct, first_wins, mark_seen, priority_rank, unseen
from newsloom.operators.filters import headline_length_filter as length_filter
from newsloom.operators.language import detect_language as guess_language, lemmatize as lemmas_of, \
    remove_stopwords as drop_stopwords
from newsloom.session import cut_lineage, work_dir
from newsloom.sources import tables
from newsloom.sources.tables import LANDED_DATA_COLUMNS

ROW_ID = ["file_name", "row_in_file"]


def articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged batch rows folded into article records."""
    return fold_articles(tables.landed_items(spark, tables_dir))


def fingerprinted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_fingerprint(articles(spark, tables_dir))


def first_arrivals(arts: DataFrame) -> DataFrame:
    """One article per fingerprint, earliest by (file, source priority, row).

    Rows with neither title nor link are keyed by all their data columns.
    """
    key = F.when(F.col("title").isNull() & F.col("url").isNull(), F.concat(F.lit("row:"), F.col("_row_key"))) \
           .otherwise(F.col("content_hash"))
    keyed = arts.withColumn("_key", key)
    keep = [c for c in keyed.columns if c not in ("_key", "_row_key")]
    return first_wins(keyed, ["_key"], ["file_name", priority_rank("source_type"), "row_in_file"], keep)


def dedup_first_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per fingerprint: the earliest arrival."""
    landed = tables.landed_items(spark, tables_dir).withColumn("_row_key", landed_data_key())
    arts = with_fingerprint(fold_articles(landed, extra=["_row_key"]))
    return first_arrivals(arts).select("content_hash", "file_name", "row_in_file", "source_type")


def fingerprint_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MD5 fingerprint of every article row."""
    return fingerprinted(spark, tables_dir).select(*ROW_ID, "content_hash")


def unseen_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article rows whose fingerprint is not in the ledger (repeats kept)."""
    return unseen(fingerprinted(spark, tables_dir), tables.seen_hashes(spark, tables_dir)) \
        .select(*ROW_ID, "content_hash")


def dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in, unique fingerprints, duplicates, and how many the ledger knew."""
    return reports.dedup_report(fingerprinted(spark, tables_dir), tables.seen_hashes(spark, tables_dir))


def project_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article records with fixed columns and a UTC retrieval time."""
    return articles(spark, tables_dir).select(
        *ROW_ID, "source_type", "source", "title", "url", "summary", "published_raw", "author", "lang",
        "image_url", "retrieved_at")


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication time of every article row as a UTC timestamp."""
    return articles(spark, tables_dir).select(*ROW_ID, parse_timestamp("published_raw").alias("published_at"))


def classify_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword label of every article row."""
    return with_news_type(articles(spark, tables_dir)).select(*ROW_ID, "news_type")


def compose_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, one space, summary for every article row."""
    return articles(spark, tables_dir).select(*ROW_ID, TX.compose_text().alias("text"))


def truncate_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary capped at 500 and 200 characters, title preview at 60."""
    return articles(spark, tables_dir).select(
        *ROW_ID, TX.truncate("summary", 500).alias("summary_500"), TX.truncate("summary", 200).alias("classify_200"),
        TX.truncate("title", 60).alias("preview_60"))


def headline_length_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article rows whose title is 15 to 300 characters long."""
    return length_filter(articles(spark, tables_dir)).select(*ROW_ID, "title")


def cleaned_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return articles(spark, tables_dir).select(*ROW_ID, TX.clean_text(TX.compose_text()).alias("clean"))


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized article text: lower-case letters and single spaces."""
    return cleaned_text(spark, tables_dir)


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered letter runs of the cleaned article text."""
    return cleaned_text(spark, tables_dir).select(*ROW_ID, TX.tokens("clean").alias("tokens"))


def _tokens_with_lang(spark, tables_dir):
    return guess_language(tokenize(spark, tables_dir))


def detect_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guessed language of every article row from stop-word hits."""
    return _tokens_with_lang(spark, tables_dir).select(*ROW_ID, "lang")


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens without the row's English or French stop words."""
    return drop_stopwords(_tokens_with_lang(spark, tables_dir)).select(*ROW_ID, "tokens")


def lemmatize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lemmas of every article row's tokens."""
    toks = drop_stopwords(_tokens_with_lang(spark, tables_dir))
    # Row identity may repeat in merged files; number rows so each is one key.
    toks = toks.withColumn("_rid", F.monotonically_increasing_id())
    out = lemmas_of(toks, ["_rid"], "tokens", "lang", tables.lemma_lexicon(spark, tables_dir), carry=ROW_ID)
    return out.select(*ROW_ID, "lemmas")


# ------------------------------------------------------------ notebook cleaning


def drop_empty_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged batch rows with at least one non-null data column."""
    return cleaning.drop_empty_rows(tables.landed_items(spark, tables_dir), LANDED_DATA_COLUMNS)


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged batch rows with exact duplicates (all data columns) removed."""
    return columns_first(distinct(tables.landed_items(spark, tables_dir), LANDED_DATA_COLUMNS),
                         ["source_type", "title", "link", "url", "retrieved_date"])


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null fraction of every column of the merged batch rows."""
    landed = tables.landed_items(spark, tables_dir)
    return cleaning.null_profile(landed, landed.columns)


def drop_sparse_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per data column: null fraction and whether it is dropped as sparse."""
    return cleaning.sparse_column_report(tables.landed_items(spark, tables_dir), LANDED_DATA_COLUMNS)


def fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged batch rows with missing source, country, title and summary filled."""
    landed = tables.landed_items(spark, tables_dir)
    return cleaning.fill_defaults(landed).select(*ROW_ID, "source", "country", "title", "summary")


def clean_corpus(landed: DataFrame, data_cols=LANDED_DATA_COLUMNS, protected=("title", "summary"),
                 tokens=NULL_TOKENS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The notebook's cleaning chain.

    Missing-value tokens become null, then: drop all-null rows, drop exact
    duplicates, drop sparse data columns (never ``protected`` ones), compose
    ``text`` (before defaults, so defaults do not leak into it), fill
    defaults.  Returns (corpus, profile before dropping, sparse report).
    """
    raw = landed.select(*data_cols)
    string_cols = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    missing = [(F.col(c).isNull() | F.col(c).isin(*tokens)) if c in string_cols else F.col(c).isNull()
               for c in data_cols]
    all_missing = missing[0]
    for m in missing[1:]:
        all_missing = all_missing & m
    profile = cleaning.null_profile(null_tokens_to_null(raw, tokens), data_cols)
    data = null_tokens_to_null(raw.where(~all_missing), tokens)
    kept = cut_lineage(distinct(data, data_cols))
    narrowed, report = cleaning.drop_sparse_columns(kept, data_cols, protected=protected)
    composed = narrowed.withColumn("text", TX.compose_text("title", "summary"))
    return cleaning.fill_defaults(composed), profile, report


def prepare_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned corpus, written as a table; sparse columns are absent."""
    corpus, profile, report = clean_corpus(tables.landed_items(spark, tables_dir))
    out = work_dir(spark, "corpus")
    profile.write.mode("overwrite").parquet(out + "/null_profile")
    corpus.write.mode("overwrite").parquet(out + "/corpus")
    return columns_first(spark.read.parquet(out + "/corpus"), ["source_type", "title", "summary", "text"])


def source_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and percentage of merged batch rows per source type."""
    return reports.source_share(tables.landed_items(spark, tables_dir))


def keyword_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every keyword behind the category labels matches in the articles, each article once."""
    first = first_wins(fingerprinted(spark, tables_dir), ["content_hash"], ROW_ID, ["source_type", "title", "summary", "category"])
    return reports.keyword_audit(first)


def freshness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Oldest and newest publication dates and how many are under 24 h old."""
    return reports.freshness_profile(articles(spark, tables_dir))


def head_tail(spark: SparkSession, tables_dir: str, side: str = "head", n: int = 5) -> DataFrame:
    """First (or last) rows of the merged batch rows in arrival order."""
    return windows.head_tail(tables.landed_items(spark, tables_dir).select(*ROW_ID, "title"), side, n)


def latest_batch_per_source(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """For each source type, every row of the day's latest batch holding that type.

    Without ``day``, the day of the latest batch stamp in the data is used.
    """
    landed = tables.landed_items(spark, tables_dir)
    day = day or windows.latest_batch_day(landed)
    return columns_first(windows.latest_batch_per_source(landed, day),
                         ["file_name", "row_in_file", "source_type", "title"])


def article_table(landed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Clean, folded and labelled articles: one per fingerprint, with ``seen``."""
    arts = with_fingerprint(null_tokens_to_null(fold_articles(landed)))
    first = arts.groupBy("content_hash").agg(F.min(F.struct(
        "file_name", priority_rank("source_type").alias("_p"), "row_in_file", "source_type", "title", "url",
        "published_raw", "summary", "category")).alias("w")).select("content_hash", "w.*")
    labelled = with_news_type(first.withColumn("published_at", parse_timestamp("published_raw")))
    return mark_seen(labelled, ledger).select("content_hash", "source_type", "title", "url", "published_at",
                                              "news_type", "seen")


def article_table_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the article table from all merged batch rows."""
    out = work_dir(spark, "articles")
    article_table(tables.landed_items(spark, tables_dir), tables.seen_hashes(spark, tables_dir)) \
        .write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
