"""Topics learned from article text and followed through time.

A topic model (latent Dirichlet allocation) is fitted on the distinct texts of
all articles, so a story that every outlet carries shapes the topics once.
Each text goes to its strongest topic, and articles with the same text share
it.  Texts without a known word have none to go by and form a topic of their
own.  Counting the articles of each topic by day shows which topics emerge and
which decline.
"""

from __future__ import annotations

import os

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions import text as TX
from newsloom.functions.timestamps import parse_timestamp
from newsloom.operators.articles import project_articles, with_fingerprint
from newsloom.operators.language import detect_language, lemmatize, remove_stopwords
from newsloom.plans.topics import class_tfidf_terms
from newsloom.plans.trends import series_from_counts, with_direction
from newsloom.session import cut_lineage, work_dir
from newsloom.sources import tables

#: The topic of texts without a word that the model knows.
NO_TOPIC = -1
#: Words the model learns from: the most frequent ones in at least two texts and at most this share of them.
VOCABULARY, COMMON = 20_000, 0.5
#: Texts that one step of the fit looks at, and how often the fit goes over all texts, within limits on its steps.
STEP_TEXTS, PASSES, LEAST_STEPS, MOST_STEPS = 8_192, 10, 20, 200


def text_topics(texts: DataFrame, topics: int = 8, seed: int = 7) -> DataFrame:
    """``texts(text_key, lemmas)``, one row per text -> ``(text_key, topic)`` by a topic model learned from them."""
    count = texts.count()
    used_in = texts.select(F.explode(F.array_distinct("lemmas")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    frequent = used_in.where((F.col("n") >= 2) & (F.col("n") <= COMMON * count)).orderBy(F.desc("n"), "word")
    words = [r.word for r in frequent.limit(VOCABULARY).collect()]
    if not words:
        return texts.select("text_key", F.lit(NO_TOPIC).alias("topic"))
    counted = CountVectorizerModel.from_vocabulary(words, inputCol="lemmas", outputCol="counts").transform(texts)
    used = F.exists(vector_to_array("counts"), lambda n: n > 0)
    counted = cut_lineage(counted.select("text_key", "counts", used.alias("used")))
    share = min(1.0, STEP_TEXTS / count)
    steps = int(min(MOST_STEPS, max(LEAST_STEPS, PASSES / share)))
    model = LDA(k=topics, seed=seed, maxIter=steps, optimizer="online", subsamplingRate=share, learningOffset=16.0,
                featuresCol="counts", topicDistributionCol="shares").fit(counted.where("used"))
    shares = vector_to_array("shares")
    strongest = (F.array_position(shares, F.array_max(shares)) - 1).cast("int")
    return model.transform(counted).select("text_key", F.when(F.col("used"), strongest).otherwise(NO_TOPIC).alias("topic"))


def dated_articles(landed: DataFrame) -> DataFrame:
    """``(content_hash, day, text)``: each article with the earliest UTC date over its rows.

    Where rows of one article differ in their summary, the first text in
    alphabetical order counts, whatever the order of the rows.
    """
    when = F.coalesce(parse_timestamp("published_raw"), F.col("retrieved_at"))
    return with_fingerprint(project_articles(landed)).groupBy("content_hash").agg(
        F.to_date(F.min(when)).alias("day"), F.min(TX.compose_text("title", "summary")).alias("text"))


def article_topics(articles: DataFrame, lexicon: DataFrame, topics: int = 8, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """``(content_hash, topic, day)`` for every article, and ``(topic, terms)`` with its most typical words."""
    keyed = articles.withColumn("text_key", F.md5("text"))
    words = keyed.groupBy("text_key").agg(F.first("text").alias("text")) \
                 .select("text_key", TX.tokens(TX.clean_text("text")).alias("tokens"))
    words = remove_stopwords(detect_language(words))
    texts = cut_lineage(lemmatize(words, ["text_key"], "tokens", "lang", lexicon))
    found = cut_lineage(text_topics(texts, topics, seed))
    terms = class_tfidf_terms(texts.join(found, "text_key"), k=10).groupBy("topic") \
        .agg(F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("ranked")) \
        .select("topic", F.col("ranked.term").alias("terms"))
    return keyed.join(found, "text_key").select("content_hash", "topic", "day"), terms


def topic_days(articles: DataFrame, terms: DataFrame) -> DataFrame:
    """Articles of each topic on each day from the first to the last, with growth and direction."""
    counts = cut_lineage(articles.where("day is not null").groupBy("topic", "day").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("day").agg(F.sum("n").alias("day_total"))
    series = with_direction(series_from_counts(counts, topics=(), observed=True))
    return series.join(totals, "day", "left").join(terms, "topic", "left").select(
        F.col("topic").cast("int").alias("topic"), "day", F.coalesce("terms", F.array().cast("array<string>")).alias("terms"),
        "n", F.coalesce("day_total", F.lit(0)).cast("long").alias("day_total"), "growth", "direction")


def topic_evolution(spark: SparkSession, tables_dir: str, topics: int = 8, seed: int = 7) -> DataFrame:
    """Popularity of each learned topic by day; the topic of every article is written as a table."""
    out = os.path.join(work_dir(spark, "topic-evolution"), "articles")
    articles, terms = article_topics(cut_lineage(dated_articles(tables.landed_items(spark, tables_dir))),
                                     tables.lemma_lexicon(spark, tables_dir), topics, seed)
    articles.write.mode("overwrite").parquet(out)
    return topic_days(spark.read.parquet(out), terms)
