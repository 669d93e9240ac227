"""Row filters: recency, headline length, link blocklist, search terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Link fragments that mark navigation rather than a story.
LINK_BLOCKLIST = ["#", "javascript:", "mailto:"]


def with_cutoff(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach each item's look-back cutoff: its fetch time minus the run's ``hours_back``."""
    r = runs.select("run_id", "hours_back")
    out = items.join(r, "run_id", "left")
    return out.withColumn("cutoff", F.col("fetched_at") - F.make_dt_interval(hours=F.col("hours_back")))


def recency_filter(items: DataFrame, ts: str = "published_at", cutoff: str = "cutoff",
                   never_stale=("scraping",)) -> DataFrame:
    """Drop items dated strictly before their cutoff.

    Undated and unparseable items stay, as do items at the cutoff, items
    dated in the future and scraped headings.
    """
    stale = F.col(ts).isNotNull() & F.col(cutoff).isNotNull() & (F.col(ts) < F.col(cutoff))
    if never_stale:
        stale = stale & ~F.col("source_type").isin(*never_stale)
    return items.where(~stale)


def is_stale(ts: str = "published_at", cutoff: str = "cutoff", never_stale=("scraping",)):
    """Boolean column: the item would be dropped by :func:`recency_filter`."""
    stale = F.col(ts).isNotNull() & F.col(cutoff).isNotNull() & (F.col(ts) < F.col(cutoff))
    if never_stale:
        stale = stale & ~F.col("source_type").isin(*never_stale)
    return F.coalesce(stale, F.lit(False))


def headline_length_filter(df: DataFrame, col: str = "title", lo: int = 15, hi: int = 300) -> DataFrame:
    """Keep rows whose text has ``lo`` to ``hi`` code points (both included); null dropped."""
    return df.where(F.char_length(col).between(lo, hi))


def link_blocklist_filter(df: DataFrame, col: str = "link", blocklist=LINK_BLOCKLIST) -> DataFrame:
    """Drop rows whose link contains a blocked fragment; rows without a link stay."""
    bad = None
    for frag in blocklist:
        hit = F.instr(F.col(col), frag) > 0
        bad = hit if bad is None else (bad | hit)
    return df.where(F.col(col).isNull() | ~bad)


LETTER_RUN = r"[\p{L}\p{M}]+"


def _grams(parts, size: Column, joined) -> Column:
    """Every run of ``size`` consecutive parts; ``joined(i)`` is the run that starts at the 1-based part ``i``."""
    return F.when(parts >= size, F.transform(F.sequence(F.lit(1), parts - size + 1), joined)) \
            .otherwise(F.array().cast("array<string>"))


def query_term_filter(posts: DataFrame, terms: DataFrame, langs=("en", "fr")) -> DataFrame:
    """One row per (term, original post in ``langs``) whose text holds the term as whole words.

    Matching is case-insensitive and bounded by non-letters or the ends of
    the text.  A whole-word match lines the words of a term up with
    consecutive words of the text, so posts and terms meet in an equi-join on
    those words, and each meeting is checked exactly.  A term without any
    letter meets the stretches of text of its own length.
    """
    p = posts.where(F.col("is_original") & F.col("lang").isin(*langs)) \
             .withColumn("_text", F.lower(F.coalesce(F.col("text"), F.lit(""))))
    t = terms.select("term_id", F.lower("term").alias("_term"), F.regexp_extract_all(F.lower("term"), F.lit(LETTER_RUN),
                                                                                     F.lit(0)).alias("_words"))
    keyed = t.select("term_id", "_term", F.size("_words").alias("_n"),
                     F.when(F.size("_words") > 0, F.array_join("_words", " ")).otherwise(F.col("_term")).alias("_gram"))
    # Only run lengths that some term has are looked for: one small row, whatever the number of terms.
    sizes = keyed.agg(F.collect_set(F.when(F.col("_n") > 0, F.col("_n"))),
                      F.collect_set(F.when(F.col("_n") == 0, F.char_length("_term")))).first()
    offered = p.withColumn("_pw", F.regexp_extract_all("_text", F.lit(LETTER_RUN), F.lit(0)))
    runs = [_grams(F.size("_pw"), F.lit(n), lambda i: F.array_join(F.slice("_pw", i, F.lit(n)), " ")) for n in sizes[0]]
    runs += [_grams(F.char_length("_text"), F.lit(n), lambda i: F.substring("_text", i, F.lit(n))) for n in sizes[1]]
    grams = F.array_distinct(F.concat(F.array().cast("array<string>"), *runs))
    quoted = F.concat(F.lit(r"\Q"), F.replace("_term", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{M}])"), quoted, F.lit(r"(?![\p{L}\p{M}])"))
    return offered.withColumn("_gram", F.explode(grams)).join(keyed, "_gram").where(F.regexp("_text", pattern)) \
                  .select(*posts.columns, "term_id")
