"""Corpus cleaning: empty rows, exact duplicates, sparse columns, defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Defaults for missing values in a cleaned corpus.
FILL_DEFAULTS = {"source": "Unknown", "country": "Unknown", "title": "No Title", "summary": "No Summary"}
SPARSE_THRESHOLD = 0.70


def drop_empty_rows(df: DataFrame, data_cols: list[str]) -> DataFrame:
    """Drop rows that are null in every data column (empty strings are not null)."""
    return df.na.drop(how="all", subset=data_cols)


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null fraction of each column, one row per column, from a single aggregation."""
    cols = columns or df.columns
    agg = df.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(f"c{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', c{i}" for i, c in enumerate(cols))
    return agg.selectExpr(f"stack({len(cols)}, {pairs}) as (column, null_fraction)") \
              .withColumn("null_fraction", F.coalesce("null_fraction", F.lit(0.0)))


def sparse_column_report(df: DataFrame, data_cols: list[str], threshold: float = SPARSE_THRESHOLD) -> DataFrame:
    """Null fraction of each data column and whether it is above ``threshold``."""
    return null_profile(df, data_cols).withColumn("dropped", F.col("null_fraction") > F.lit(threshold))


def drop_sparse_columns(df: DataFrame, data_cols: list[str], threshold: float = SPARSE_THRESHOLD,
                        protected=()) -> tuple[DataFrame, DataFrame]:
    """Remove data columns more than ``threshold`` null (exactly at it stays).

    Returns the narrowed frame and the per-column report.  The output schema
    depends on the data, so this takes one action: the profile is a single
    aggregate row of one number per column.
    """
    report = sparse_column_report(df, data_cols, threshold)
    dropped = [r["column"] for r in report.where("dropped").select("column").collect()
               if r["column"] not in protected]
    return df.drop(*dropped), report


def fill_defaults(df: DataFrame, defaults=FILL_DEFAULTS) -> DataFrame:
    """Fill nulls with the defaults, only for columns the frame has."""
    present = {k: v for k, v in defaults.items() if k in df.columns}
    return df.na.fill(present) if present else df
