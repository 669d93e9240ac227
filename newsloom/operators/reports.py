"""Reports over article rows and merged batch rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.keywords import KEYWORD_LEXICON, classification_text, keyword_scores
from newsloom.functions.timestamps import parse_timestamp

KNOWN_SOURCE_TYPES = ["rss", "newsapi", "reddit", "scraping", "twitter"]


def source_share(df: DataFrame, types=KNOWN_SOURCE_TYPES) -> DataFrame:
    """Count and percentage per source type, largest first, ties by name.

    A null type is ``unknown``; known types without rows show 0; an empty
    input gives 0 percent.
    """
    spark = df.sparkSession
    counts = df.groupBy(F.coalesce("source_type", F.lit("unknown")).alias("source_type")) \
               .agg(F.count(F.lit(1)).alias("n"))
    known = spark.createDataFrame([(t,) for t in types], "source_type string")
    grid = known.join(counts, "source_type", "full_outer").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    total = grid.agg(F.sum("n").alias("total")).scalar()
    out = grid.select("source_type", "n",
                      F.coalesce(F.try_divide(F.col("n") * 100.0, total), F.lit(0.0)).alias("pct"))
    return out.orderBy(F.desc("n"), "source_type")


def dedup_report(articles: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows in, unique fingerprints, duplicates, fingerprints the ledger knew, new ones.

    Rows are first counted per fingerprint (merged map-side), then joined to
    the distinct ledger keys, so a hot fingerprint never moves whole.
    """
    per_hash = articles.groupBy("content_hash").agg(F.count(F.lit(1)).alias("rows"))
    known = ledger.select("content_hash").distinct().withColumn("seen", F.lit(True))
    joined = per_hash.join(known, "content_hash", "left")
    agg = joined.agg(F.sum("rows").alias("rows_in"), F.count(F.lit(1)).alias("unique"),
                     F.count_if(F.col("seen").isNotNull()).alias("seen"))
    return agg.select(
        F.coalesce("rows_in", F.lit(0)).cast("long").alias("rows_in"),
        F.col("unique").cast("long").alias("unique"),
        (F.coalesce("rows_in", F.lit(0)) - F.col("unique")).cast("long").alias("duplicates"),
        F.col("seen").cast("long").alias("seen"),
        (F.col("unique") - F.col("seen")).cast("long").alias("new"))


DEFAULT_AS_OF = dt.datetime(2025, 12, 1, 0, 0, 0)


def freshness_profile(df: DataFrame, raw_col: str = "published_raw", as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Oldest and newest parseable date, their ages in hours and the count under 24 h.

    Ages are ``as_of`` minus the date, in fractional hours; a date counts as
    fresh when its age is strictly under 24 h and it is not after ``as_of``.
    """
    ts = parse_timestamp(raw_col)
    asof = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    dated = df.select(ts.alias("ts")).where(F.col("ts").isNotNull())
    agg = dated.agg(
        F.count(F.lit(1)).alias("parsed"), F.min("ts").alias("oldest"), F.max("ts").alias("newest"),
        F.count_if((F.col("ts") > asof - F.expr("INTERVAL 24 HOURS")) & (F.col("ts") <= asof)).alias("fresh"))

    def hours(c):
        return (F.unix_micros(asof) - F.unix_micros(F.col(c))) / F.lit(3_600_000_000.0)

    return agg.select("parsed", "oldest", "newest", hours("oldest").alias("oldest_age_h"),
                      hours("newest").alias("newest_age_h"), "fresh")


def link_variant_groups(items: DataFrame, link: str = "url") -> DataFrame:
    """Canonical links that stand for more than one fingerprint.

    ``items`` carry ``content_hash`` and a link.  Per canonical link: how
    many distinct links, fingerprints and item rows it covers, for canonical
    links reached by two or more links that split a story over two or more
    fingerprints.  Distinct
    (canonical, link, fingerprint) triples are formed first, so a link that
    recurs in every run is reduced before the final grouping.
    """
    from newsloom.functions.links import canonical_link

    triples = items.where(F.col(link).isNotNull()) \
                   .groupBy(canonical_link(link).alias("canonical_url"), F.col(link).alias("link"), "content_hash") \
                   .agg(F.count(F.lit(1)).alias("_rows"))
    groups = triples.groupBy("canonical_url").agg(
        F.count_distinct("link").alias("links"), F.count_distinct("content_hash").alias("fingerprints"),
        F.sum("_rows").alias("items"))
    return groups.where((F.col("links") > 1) & (F.col("fingerprints") > 1)).select(
        "canonical_url", "links", "fingerprints", F.col("items").cast("long").alias("items"))


# Rank accuracy of the lag quantiles: the relative rank error is 1 / accuracy.
LAG_QUANTILE_ACCURACY = 10_000


def outlet_freshness(items: DataFrame, accuracy: int = LAG_QUANTILE_ACCURACY) -> DataFrame:
    """Per outlet and source type: how late items arrive after publication.

    ``items`` carry ``source`` (the outlet), ``source_type``,
    ``published_at`` and ``fetched_at``.  For items with a publication time:
    their count, the median and 95th percentile of hours from publication to
    retrieval, and the share dated after their retrieval.  Quantiles come
    from mergeable sketches (``percentile_approx``), so an outlet holding a
    large share of all items is summarized map-side like any other.
    """
    dated = items.where(F.col("published_at").isNotNull() & F.col("fetched_at").isNotNull())
    lag = (F.unix_micros("fetched_at") - F.unix_micros("published_at")) / F.lit(3_600_000_000.0)
    dated = dated.withColumn("_lag", lag)
    q = F.percentile_approx("_lag", [0.5, 0.95], accuracy)
    return dated.groupBy("source", "source_type").agg(
        F.count(F.lit(1)).alias("dated_items"), q.alias("_q"),
        F.avg((F.col("_lag") < 0).cast("double")).alias("future_share"),
    ).select("source", "source_type", "dated_items", F.col("_q")[0].alias("median_lag_hours"),
             F.col("_q")[1].alias("p95_lag_hours"), "future_share")


def ledger_growth(items: DataFrame, ledger: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: its distinct fingerprints, how many the ledger held from earlier runs, and the
    ledger size before the run.

    ``items`` carry ``run_id`` and ``content_hash``; ``ledger`` rows carry the
    ``run_id`` that added them.  Fingerprints are made distinct per run
    first, joined to each hash's earliest ledger run, and counted per run.
    The running ledger size is a sum over per-run ledger counts, one row per
    run, so no window ever spans ledger rows.
    """
    per_run = items.select("run_id", "content_hash").where(F.col("content_hash").isNotNull()).distinct()
    first_added = ledger.groupBy("content_hash").agg(F.min("run_id").alias("_added"))
    marked = per_run.join(first_added, "content_hash", "left")
    counts = marked.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("fingerprints"),
        F.count_if(F.col("_added") < F.col("run_id")).alias("already_known"))
    added = first_added.groupBy(F.col("_added").alias("run_id")).agg(F.count(F.lit(1)).alias("_new"))
    # One row per run: the running sum of hashes first added by earlier runs.
    before = F.coalesce(F.sum("_new").over(Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    sizes = runs.select("run_id").join(added, "run_id", "full_outer") \
                .withColumn("_new", F.coalesce("_new", F.lit(0))).withColumn("ledger_before", before)
    out = runs.select("run_id", "run_at").join(counts, "run_id", "left").join(
        sizes.select("run_id", "ledger_before"), "run_id", "left")
    return out.select(
        "run_id", "run_at",
        F.coalesce("fingerprints", F.lit(0)).cast("long").alias("fingerprints"),
        F.coalesce("already_known", F.lit(0)).cast("long").alias("already_known"),
        F.coalesce(F.try_divide(F.col("already_known").cast("double"), F.col("fingerprints")), F.lit(0.0))
        .alias("known_share"),
        F.col("ledger_before").cast("long").alias("ledger_before"))


def keyword_audit(articles: DataFrame, lexicon=KEYWORD_LEXICON) -> DataFrame:
    """What each keyword of the category labels matches, one row per keyword.

    ``articles(source_type, title, summary, category)`` holds one row each.
    ``inside`` counts articles that have the keyword only within longer words,
    ``decisive`` those whose label would change without it, ``rated`` those
    with a given category and ``agreeing`` those where it is the keyword's own.
    """
    words = [F.struct(F.lit(label).alias("category"), F.lit(word).alias("keyword"))
             for label, listed in lexicon for word in dict.fromkeys(listed)]
    scored = articles.select(F.col("category").alias("given"), classification_text().alias("text"))
    ranked = F.sort_array(F.array(*[
        F.struct(score.alias("score"), F.lit(-i).alias("place"), F.lit(label).alias("label"))
        for i, ((label, _), score) in enumerate(zip(lexicon, keyword_scores(F.col("text"), lexicon)))]), asc=False)
    scored = scored.withColumn("best", ranked[0]).withColumn("second", ranked[1])
    # One keyword less, and the label goes: to the next category, or to none.
    one_less = F.struct((F.col("best.score") - 1).alias("score"), F.col("best.place").alias("place"), F.col("best.label").alias("label"))
    scored = scored.withColumn("narrow", (F.col("best.score") == 1) | (F.col("second") > one_less))
    found = scored.withColumn("word", F.explode(F.filter(F.array(*words), lambda w: F.contains(F.col("text"), w["keyword"]))))
    alone = F.regexp_like("text", F.concat(F.lit(r"(?<![\p{L}\p{M}])\Q"), F.col("word.keyword"), F.lit(r"\E(?![\p{L}\p{M}])")))
    rated = F.coalesce(F.col("given") != "", F.lit(False))
    counts = found.groupBy("word").agg(
        F.count(F.lit(1)).alias("articles"), F.count_if(~alone).alias("inside"),
        F.count_if(F.col("narrow") & (F.col("best.label") == F.col("word.category"))).alias("decisive"),
        F.count_if(rated).alias("rated"), F.count_if(rated & (F.col("given") == F.col("word.category"))).alias("agreeing"))
    every = articles.sparkSession.range(1).select(F.explode(F.array(*words)).alias("word"))
    return every.join(counts, "word", "left").fillna(0).select("word.*", "articles", "inside", "decisive", "rated", "agreeing")
