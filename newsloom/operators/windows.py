"""Per-group caps, the daily latest-batch merge, and head/tail of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BATCH_FILE_PATTERN = r"^all_sources_(\d{4}-\d{2}-\d{2})(?:_(\d{2})(\d{2}))?\.(?:csv|json)$"


def first_n(df: DataFrame, group: list[str], order: list, n: int) -> DataFrame:
    """The first ``n`` rows of each group in ``order``.

    ``row_number() <= n`` is planned as a window group limit, which also cuts
    each group to ``n`` rows before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def batch_stamp(file_col: str = "file_name"):
    """Timestamp encoded in a merged batch file name (a stamp without time is 00:00)."""
    day = F.regexp_extract(F.col(file_col), BATCH_FILE_PATTERN, 1)
    hh = F.regexp_extract(F.col(file_col), BATCH_FILE_PATTERN, 2)
    mm = F.regexp_extract(F.col(file_col), BATCH_FILE_PATTERN, 3)
    text = F.concat(day, F.lit(" "), F.when(hh == "", "00").otherwise(hh), F.lit(":"),
                    F.when(mm == "", "00").otherwise(mm), F.lit(":00"))
    return F.when(day != "", F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def latest_batch_per_source(landed: DataFrame, day) -> DataFrame:
    """All rows of the day's latest batch that holds each source type, without dedup.

    Batches are found from distinct (type, file) pairs, which are few; the
    winners are semi-joined back, so rows never group by source.
    """
    stamped = landed.where(F.col("source_type").isNotNull()) \
                    .withColumn("_stamp", batch_stamp()) \
                    .where(F.to_date("_stamp") == F.lit(day).cast("date"))
    batches = stamped.groupBy("source_type", "file_name").agg(F.max("_stamp").alias("_stamp"))
    latest = batches.groupBy("source_type").agg(F.max(F.struct("_stamp", "file_name")).alias("w")) \
                    .select("source_type", F.col("w.file_name").alias("file_name"))
    return stamped.drop("_stamp").join(latest, ["source_type", "file_name"], "left_semi") \
                  .select(*landed.columns)


def latest_batch_day(landed: DataFrame):
    """Date of the latest batch stamp in the data."""
    return landed.select(F.max(F.to_date(batch_stamp())).alias("d")).first()["d"]


def head_tail(df: DataFrame, side: str = "head", n: int = 5, order=("file_name", "row_in_file")) -> DataFrame:
    """First or last ``n`` rows in arrival order, returned in arrival order."""
    if side == "head":
        return df.orderBy(*order).limit(n)
    return df.orderBy(*[F.desc(c) for c in order]).limit(n).orderBy(*order)
