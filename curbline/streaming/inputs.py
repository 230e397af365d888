"""Streaming sources for Parquet and CSV directories, and for replaying a stored table."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    nullifzero,
    posexplode_outer,
    try_element_at,
)

from curbline.functions import csv_text
from curbline.functions.text import filled_or_null
from curbline.functions.times import to_utc_wall_clock
from curbline.records import DELIVERY_COLUMNS
from curbline.sources import folders
from curbline.sources.layouts import Layout, get_header_name
from curbline.sources.tables import decode_path
from curbline.sources.workspace import scratch_path

REPLAY_BATCHES = 3

_MIN_ROWS_PER_TASK = 25_000
# By default Spark ignores files over a week older than the newest one, which can skip copied files.
_UNLIMITED_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def read_csv_stream(
    spark: SparkSession,
    path: str,
    layout: Layout,
    files_per_batch: int,
    escaped_names: bool = False,
) -> DataFrame:
    """Stream a feed's raw rows from existing and newly arriving CSV files under a directory.

    Fields are read as strings and mapped to columns using each file's normalized header, so each
    file is loaded into memory in full. Files must appear atomically, e.g. via a rename. Empty
    fields and missing columns are null. If ``escaped_names`` is set, file names are percent-decoded.
    """
    files_df = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=_UNLIMITED_FILE_AGE,
        )
        .load(path)
    )
    file_name = decode_path("_metadata.file_name")
    if escaped_names:
        file_name = coalesce(decode_path(file_name), lit(""))

    def get_header_position(field: str) -> Column:
        return nullifzero(array_position("header", get_header_name(field)).cast("int"))

    fields = layout.fields
    value_cols = [
        filled_or_null(try_element_at("values", field)).alias(field) for field in fields
    ]
    return (
        files_df.select(
            file_name.alias("file_name"),
            to_utc_wall_clock("modificationTime").alias("received_at"),
            csv_text.records(col("content").cast("string")).alias("records"),
        )
        .withColumn("header", csv_text.header_names(get("records", 0)))
        .withColumns({field: get_header_position(field) for field in fields})
        .select(
            *DELIVERY_COLUMNS,
            *fields,
            posexplode_outer("records").alias("no", "record"),
        )
        .where(col("no") > 0)
        .withColumn("values", csv_text.fields(col("record")))
        .select(*DELIVERY_COLUMNS, *value_cols)
    )


def replay_table(
    spark: SparkSession, path: str, schema: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table in roughly ``num_batches`` micro-batches to backfill a new job.

    A table with enough files is streamed in place. Otherwise its rows are first copied unchanged
    into smaller files, because a micro-batch always contains at least one whole file.
    """
    num_files = folders.count_glob_matches(spark, f"{path}/*.parquet")
    if num_files < num_batches:
        df = spark.read.schema(schema).parquet(path)
        rows_per_batch = df.count() / num_batches
        num_tasks = min(
            spark.sparkContext.defaultParallelism,
            1 + rows_per_batch // _MIN_ROWS_PER_TASK,
        )
        path = scratch_path(spark, "replay")
        df.write.option("maxRecordsPerFile", ceil(rows_per_batch / num_tasks)).parquet(
            path
        )
        num_files = folders.count_glob_matches(spark, f"{path}/*.parquet")
    return read_parquet_stream(
        spark, path, schema, max(round(num_files / num_batches), 1)
    )
