"""Reports over the run log.

The run log holds one row per collection run (a few per day), so windows
over it are ordered over a small table, never over article rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def session_totals(runs: DataFrame) -> DataFrame:
    """Lifetime run count, item count (a run without a count adds 0) and start time."""
    return runs.agg(F.count(F.lit(1)).alias("runs"),
                    F.coalesce(F.sum(F.coalesce("new_items", F.lit(0))), F.lit(0)).cast("long").alias("items"),
                    F.min("run_at").alias("started_at"))


def recent_run_averages(runs: DataFrame, window: int = 10) -> DataFrame:
    """Per run: mean new items (null as 0) and mean duration over it and up to ``window - 1`` runs before."""
    w = Window.orderBy("run_id").rowsBetween(-(window - 1), 0)
    return runs.select("run_id",
                       F.avg(F.coalesce("new_items", F.lit(0)).cast("double")).over(w).alias("avg_new"),
                       F.avg("duration_seconds").over(w).alias("avg_duration"))


def last_n_runs(runs: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` runs with the highest run_id, oldest first."""
    return runs.orderBy(F.desc("run_id")).limit(n).orderBy("run_id")
