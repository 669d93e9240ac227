"""Import of batch files written on local time."""

import datetime as dt

from pyspark.sql import functions as F

from newsloom.functions.timestamps import parse_timestamp
from newsloom.plans import imports
from newsloom.sources import tables
from tests.compare import spark_rows
from tests.conftest import sf_dir


def at(*parts):
    return dt.datetime(*parts)


def test_local_times_at_clock_changes(spark):
    # Paris clocks went forward on 30 March 2025 at 2:00 and back on 26 October 2025 at 3:00.
    cases = {"2025-03-30 01:59:00": at(2025, 3, 30, 0, 59), "2025-03-30T02:30:00": at(2025, 3, 30, 1, 30),
             "2025-03-30 03:00:00": at(2025, 3, 30, 1, 0), "2025-10-26T01:30:00": at(2025, 10, 25, 23, 30),
             "2025-10-26 02:30:00": at(2025, 10, 26, 0, 30), "2025-10-26 03:00:00": at(2025, 10, 26, 2, 0),
             "2025-10-26T02:30:00+01:00": at(2025, 10, 26, 1, 30), "2025-10-26T02:30:00Z": at(2025, 10, 26, 2, 30),
             "1761445800": at(2025, 10, 26, 2, 30), "nonsense": None}
    rows = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = {r.raw: r.t for r in rows.select("raw", F.date_format(parse_timestamp("raw", "Europe/Paris"),
                                                                "yyyy-MM-dd HH:mm").alias("t")).collect()}
    assert got == {k: v and v.strftime("%Y-%m-%d %H:%M") for k, v in cases.items()}


def landed(spark, rows):
    """Invented batch rows: the given columns, all others null."""
    schema = tables.landed_items(spark, sf_dir("0.001")).schema
    return spark.createDataFrame([[row.get(f.name) for f in schema] for row in rows], schema)


def test_whole_table_has_one_row_per_story(spark):
    got = imports.import_old_batches(spark, sf_dir("0.01"))
    assert got.count() == got.select("content_hash").distinct().count() > 0
    assert got.where("in_ledger").count() == got.join(tables.seen_hashes(spark, sf_dir("0.01")), "content_hash",
                                                      "left_semi").count() > 0
    repeated = tables.landed_items(spark, sf_dir("0.01"))
    want = imports.dated_stories(repeated, "Europe/Paris")
    assert spark_rows(imports.dated_stories(repeated.union(repeated).repartition(7), "Europe/Paris")) == spark_rows(want)
