"""Jobs over the run log (``collection_runs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators import runs as R
from newsloom.operators.layout import columns_first
from newsloom.sources import tables


def session_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime run count, item count and start of collection."""
    return R.session_totals(tables.collection_runs(spark, tables_dir))


def recent_run_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean new items and duration over each run and the nine before it."""
    return R.recent_run_averages(tables.collection_runs(spark, tables_dir))


def last_n_runs(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The last ``n`` runs, oldest first."""
    return columns_first(R.last_n_runs(tables.collection_runs(spark, tables_dir), n),
                         ["run_id", "run_at", "new_items", "status"])
