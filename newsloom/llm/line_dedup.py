"""Lines that several documents share are kept in one document only.

Every line gets a key: white space at both ends removed, A-Z lower-cased.
Keys long enough to mean something are hashed to 128 bits, the distinct
documents behind each hash are counted, and a line over the threshold stays
only in the document with the smallest id.  What is left is put together again
in the order of the lines.

Between machines travel hashes and line numbers; the text itself moves once,
to meet the numbers of the lines it loses.  The shared keys are stored before
lines look them up, so that adaptive execution can split the lines of a very
common key.
"""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from newsloom.session import cut_lineage, ship_package


def line_keys(text: str | None, min_chars: int) -> list[tuple[int, bytes]]:
    """``(line number, key hash)`` of each line whose key has at least ``min_chars`` characters."""
    found = []
    for number, line in enumerate((text or "").encode("utf-8", "surrogatepass").split(b"\n")):
        # For bytes, strip() and lower() know ASCII white space and letters only.
        key = line.strip().lower()
        # Bytes of the form 10xxxxxx continue a character.
        if len(key) >= min_chars and (key.isascii() or len(key.decode("utf-8", "surrogatepass")) >= min_chars):
            found.append((number, xxhash.xxh3_128_digest(key)))
    return found


def without_lines(text: str, numbers) -> str:
    gone = set(numbers)
    return "\n".join(line for n, line in enumerate(text.split("\n")) if n not in gone)


@pandas_udf(StringType())
def _without_lines(texts: pd.Series, numbers: pd.Series) -> pd.Series:
    return pd.Series([None if n is None or t is None else without_lines(t, n) for t, n in zip(texts, numbers)],
                     dtype=object)


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10,
                min_docs: int = 2) -> DataFrame:
    """``docs`` with shared lines removed from ``text_col``, plus ``n_lines`` and ``n_dropped``.

    A key of at least ``min_chars`` characters found in at least ``min_docs``
    documents loses all its lines except those in the document with the
    smallest id.  ``n_lines`` counts the lines before dropping; a null or empty
    text is one empty line and stays as it is.  Rows with equal ids are one
    document, and each loses its own lines if their texts differ; a row without an id is kept whole and not counted.  Input columns
    named ``n_lines`` or ``n_dropped`` are replaced; all others pass through.
    """
    ship_package(docs.sparkSession)

    @pandas_udf("array<struct<line int, key binary>>")
    def keys_of(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"line": n, "key": k} for n, k in line_keys(t, min_chars)] for t in texts], dtype=object)

    lines = cut_lineage(docs.where(F.col(id_col).isNotNull())
                        .select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"),
                                F.explode(keys_of(text_col)).alias("k"))
                        .select("id", "version", "k.line", "k.key"))
    shared = cut_lineage(lines.groupBy("key").agg(F.min("id").alias("first"), F.count_distinct("id").alias("docs"))
                         .where(F.col("docs") >= min_docs).select("key", "first"))
    dropped = lines.join(shared, "key").where(F.col("id") > F.col("first")) \
                   .groupBy("id", "version").agg(F.collect_set("line").alias("gone"))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.struct("*").alias("row")) \
               .join(dropped, ["id", "version"], "left")
    text = F.col("row").getField(text_col)
    shorter = _without_lines(F.when(F.col("gone").isNotNull(), text), "gone")
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    full = F.coalesce(text, F.lit(""))
    return rows.select(
        *[(F.when(F.col("gone").isNull(), text).otherwise(shorter) if c == text_col else F.col("row").getField(c)).alias(c)
          for c in kept],
        (F.char_length(full) - F.char_length(F.replace(full, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"))
