"""Corpus jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm import byte_bpe, chat_format, decontamination, embedding_dedup
from newsloom.llm import language_id as language
from newsloom.llm import line_dedup as line_dedup_operator
from newsloom.llm import merkle_manifest, nearest_neighbours, pseudonyms
from newsloom.llm import repeated_text as repeated_text_operator
from newsloom.llm import simhash, toxicity


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, fingerprints within 3 bits."""
    return simhash.simhash_groups(table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines before dropping, lines dropped and a digest of the rest, per document."""
    kept = line_dedup_operator.dedup_lines(table(spark, tables_dir, "documents"), min_chars=10, min_docs=2)
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def is_held_out(id_col: str = "doc_id"):
    """One document in five, chosen by a checksum of its id, is never learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = table(spark, tables_dir, "documents")
    samples = language.language_samples(docs.where(~is_held_out()))
    return docs.select("doc_id", is_held_out().alias("held_out"),
                       language.predict_language(docs, samples).alias("p")) \
               .select("doc_id", "held_out", "p.lang_pred", "p.score")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the bytes decoded from them, per document."""
    columns = byte_bpe.TokenizerColumns(spark, ranks_path)
    docs = table(spark, tables_dir, "documents")
    return docs.select("doc_id", columns.round_trip(F.col("text")).alias("r")).select("doc_id", "r.*")


def chat_training_report(turns: DataFrame) -> DataFrame:
    """Format all conversations and report, per conversation, what reads back from the formatted text."""
    formatted = chat_format.format_conversations(turns)
    return formatted.select("conv_id", chat_format.read_back(F.col("formatted"), F.col("loss_spans")).alias("r")) \
                    .select("conv_id", "r.*")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document and benchmark item that occurs in it, up to one edit in twenty characters."""
    docs, benchmark = table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    leaks = decontamination.benchmark_leaks(F.col("text"), benchmark)
    return docs.select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.*")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents that are not held out."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    examples = toxicity.labelled_examples(docs, labels.where(~is_held_out()))
    scored = docs.select("doc_id", is_held_out().alias("held_out"),
                         toxicity.toxicity(F.col("text"), examples, docs).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of all embeddings linked by a cosine of 0.9 or more, whatever their labels."""
    return embedding_dedup.embedding_groups(table(spark, tables_dir, "embeddings"), threshold=0.9)


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that repeat 50-byte strings of earlier ones, and a digest of the rest."""
    kept = repeated_text_operator.without_repeats(table(spark, tables_dir, "documents"), min_bytes=50)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str, key: bytes = b"replace this key") -> DataFrame:
    """Every document with personal data replaced by pseudonyms under ``key``, and how many there are."""
    docs = table(spark, tables_dir, "documents")
    return docs.select("doc_id", pseudonyms.pseudonymised(spark, F.col("text"), key).alias("p")) \
               .select("doc_id", "p.text", F.size("p.kinds").cast("long").alias("n_replaced"), "p.kinds")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every embedding whose id is divisible by 20."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest_neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=20)


def verified_manifest(docs: DataFrame) -> DataFrame:
    """Manifest of all documents, and whether the text found later (``found_text``) still leads to its root."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    found = merkle_manifest.leaf_digest(*fields[:-1], "found_text")
    proofs = merkle_manifest.manifest(docs.withColumn("found_leaf", found), fields, keep=["found_leaf"])
    return proofs.select("doc_id", "leaf", "subroot", "root", merkle_manifest.siblings_digest().alias("proof_sha256"),
                         merkle_manifest.folded_root("found_leaf").alias("folded_root")) \
                 .withColumn("verified", F.col("folded_root") == F.col("root"))
