"""From raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that go
on, with the columns of the ``documents`` table; the last returns token ids.
:func:`run` writes each stage as Parquet in the session's shared folder and
reads it again, so that a lost executor costs no more than the stage it was in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm import byte_bpe, decontamination, jobs, language_id, line_dedup, simhash
from newsloom.session import work_dir


def keep_identified_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language: null texts and texts without a letter.

    The language found replaces ``lang``; it is learned from the labelled
    documents that are not held out.
    """
    samples = language_id.language_samples(docs.where(~jobs.is_held_out()))
    named = docs.withColumn("lang", language_id.predict_language(docs, samples).getField("lang_pred"))
    return named.where(F.col("lang") != language_id.UNDETERMINED).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep each line that several documents share in the first of them only.

    A document that loses all its text goes; one that was empty before stays.
    """
    shorter = line_dedup.dedup_lines(docs)
    emptied = (F.col("n_dropped") > 0) & F.trim("text").eqNullSafe("")
    return shorter.where(~emptied).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near-duplicate documents, and every document without an id."""
    groups = simhash.simhash_groups(docs, shingle_words=3, max_bits=3)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct().withColumn("_kept", F.lit(True))
    return docs.join(kept, "doc_id", "left").where(F.col("_kept") | F.col("doc_id").isNull()).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    leaks = decontamination.benchmark_leaks(F.col("text"), jobs.table(spark, tables_dir, "benchmark"))
    return docs.where(F.size(leaks) == 0)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``(doc_id, lang, source, n_tokens, ids)`` of every remaining document."""
    ids = byte_bpe.TokenizerColumns(spark).encode(F.col("text"))
    encoded = docs.select("doc_id", "lang", "source", ids.alias("ids"))
    return encoded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", keep_identified_languages),
    ("line deduplication", drop_shared_lines),
    ("near-duplicate documents", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenization", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the token ids of what is left."""
    docs, folder = jobs.table(spark, tables_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
