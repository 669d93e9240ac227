"""Duplicate removal.

First-wins dedup is an aggregation, not a window: each key keeps the
minimum of ``struct(order columns..., payload)``.  The aggregation is merged
map-side before the shuffle, so a key that holds a large share of all rows
(one story syndicated everywhere) is reduced in every task first and never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Arrival priority of source types within one batch: earlier wins.
SOURCE_PRIORITY = ["rss", "newsapi", "twitter", "reddit", "scraping"]
LEGACY_SOURCE_PRIORITY = ["rss", "twitter", "reddit", "scraping", "newsapi"]


def priority_rank(col="source_type", priority=SOURCE_PRIORITY):
    """0-based rank of a source type in ``priority``; unknown and null last."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.lit(len(priority))
    for i, name in reversed(list(enumerate(priority))):
        expr = F.when(c == F.lit(name), F.lit(i)).otherwise(expr)
    return expr


def first_wins(df: DataFrame, key: list[str], order: list, keep: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row that is smallest by ``order``.

    ``order`` holds column names or expressions; ``keep`` the columns to
    return besides the key (default: all others that are orderable).  Exact
    copies tie on every field and are interchangeable.
    """
    if keep is None:
        keep = [f.name for f in df.schema.fields
                if f.name not in key and not isinstance(f.dataType, T.MapType)]
    order_exprs = [(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*order_exprs, *[F.col(c) for c in keep]).alias("_w")
    return df.groupBy(*key).agg(F.min(packed).alias("_w")).select(*key, *[F.col("_w")[c].alias(c) for c in keep])


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows equal in every listed column (nulls equal) collapsed to one."""
    cols = columns or df.columns
    return df.select(*cols).dropDuplicates(cols)


def unseen(items: DataFrame, ledger: DataFrame, key: str = "content_hash") -> DataFrame:
    """Items whose ``key`` is absent from the ledger (left anti join).

    Both sides enter the join as they are, repeated ledger keys included, so
    that adaptive execution can split the items of a very common key.
    """
    return items.join(ledger.select(key), key, "left_anti")


def mark_seen(items: DataFrame, ledger: DataFrame, key: str = "content_hash") -> DataFrame:
    """Items with a boolean ``seen``: whether ``key`` is in the ledger."""
    known = ledger.select(key).dropDuplicates([key]).withColumn("seen", F.lit(True))
    return items.join(known, key, "left").withColumn("seen", F.coalesce(F.col("seen"), F.lit(False)))

