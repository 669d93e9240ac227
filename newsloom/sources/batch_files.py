"""Merged batch files: JSON-array and CSV readers, CSV and JSON writers.

Batch files are named ``all_sources_YYYY-MM-DD[_HHMM].csv|json``.  JSON
batches hold one JSON array per file, under one folder per source type; CSV
batches carry a header naming only the columns that file has, in any order.
"""

from __future__ import annotations

import csv
import io
import itertools
from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsloom.operators.articles import NULL_TOKENS, null_tokens_to_null
from newsloom.session import cut_lineage, ship_package
from newsloom.sources.tables import LANDED_DATA_COLUMNS, LANDED_LONG_COLUMNS

CORRUPT = "_corrupt_record"


def wide_schema() -> T.StructType:
    """Schema of a merged batch row: strings, with four long counts."""
    return T.StructType([T.StructField(c, T.LongType() if c in LANDED_LONG_COLUMNS else T.StringType())
                         for c in LANDED_DATA_COLUMNS])


def read_json_batches(spark: SparkSession, root: str, day: str, report: str) -> DataFrame:
    """Rows of one day's JSON-array batch files from every source folder under ``root``.

    Rows carry ``source_file``.  A file that cannot be parsed yields no rows
    and is listed in a Parquet table written to ``report``.  Values are read
    as text and counts converted one by one, so a count of another type is
    null and costs no row.
    """
    text = T.StructType([T.StructField(c, T.StringType()) for c in [*LANDED_DATA_COLUMNS, CORRUPT]])
    read = (spark.read.schema(text)
            .option("multiLine", True).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT)
            .option("recursiveFileLookup", True)
            .option("pathGlobFilter", f"all_sources_{day}*.json")
            .json(root)
            .select("*", F.col("_metadata.file_name").alias("source_file"), F.col("_metadata.file_path").alias("source_path")))
    # The marks of unreadable files can only be asked for once the rows are stored.
    read = cut_lineage(read)
    read.where(F.col(CORRUPT).isNotNull()).select("source_file", "source_path").distinct() \
        .write.mode("errorifexists").parquet(report)
    return read.where(F.col(CORRUPT).isNull()).select(
        "source_file", *[F.col(c).try_cast("long").alias(c) if c in LANDED_LONG_COLUMNS else c for c in LANDED_DATA_COLUMNS])


def aligned_rows(content: bytes, columns: list[str]) -> Iterator[dict]:
    """Rows of one CSV file under ``columns``, whatever the order of its own header; missing cells are null."""
    csv.field_size_limit(2**31 - 1)
    for row in csv.DictReader(io.StringIO(content.decode("utf-8-sig", "replace"), newline="")):
        yield {c: row.get(c) for c in columns}


def read_csv_batches(spark: SparkSession, folder: str, tokens=NULL_TOKENS) -> DataFrame:
    """All CSV batch files of ``folder``, columns aligned by name.

    A folder read maps columns by position, which silently swaps values when
    headers differ.  Each file is therefore read under its own header, on the
    executor that it is sent to, and the plan is the same for any number of
    files and headers.  A file is held in memory by one task; Spark packs small
    ones together.  Quoted newlines stay inside values; missing-value tokens
    become null and count columns are read as longs, null where they are none.
    """
    ship_package(spark)
    columns = ["file_name", *LANDED_DATA_COLUMNS]

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for name, content in zip(files["file_name"].map(unquote), files["content"]):
                rows = aligned_rows(content, LANDED_DATA_COLUMNS)
                while part := list(itertools.islice(rows, 10_000)):
                    yield pd.DataFrame(part, dtype=object).assign(file_name=name)[columns]

    out = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder) \
               .select(F.col("_metadata.file_name").alias("file_name"), "content") \
               .mapInPandas(parsed, ", ".join(f"`{c}` string" for c in columns))
    out = null_tokens_to_null(out, tokens, LANDED_DATA_COLUMNS)
    return out.select("file_name", *[F.col(c).try_cast("long").alias(c) if c in LANDED_LONG_COLUMNS else F.col(c)
                                     for c in LANDED_DATA_COLUMNS])


# Stands for an empty string, which CSV cannot tell from a missing value on reading.
EMPTY = "\u0001empty\u0001"
CSV_WRITE_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
                     "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header, quoting where needed and white space untouched."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a folder written by :func:`write_csv`."""
    rows = (spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"')
            .option("emptyValue", EMPTY)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return rows.select(*[F.when(F.col(f.name) != EMPTY, F.col(f.name)).when(F.col(f.name).isNotNull(), "").alias(f.name)
                         if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields])


def write_json(df: DataFrame, path: str) -> None:
    """JSON Lines with null fields written as null and non-ASCII text kept as is."""
    df.write.mode("overwrite").option("ignoreNullFields", False).option("encoding", "UTF-8").json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
