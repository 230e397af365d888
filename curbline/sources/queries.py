"""Queries that run the readers and writers on a data folder, writing files to scratch storage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from curbline.operators.columns import tag_source
from curbline.sources import csv_files, landing
from curbline.sources.layouts import ALL_FIELDS
from curbline.sources.tables import read_table
from curbline.sources.workspace import scratch_path


def _archive_round_trip(
    spark: SparkSession, data_dir: str, write_fn: Callable[[DataFrame, str], None]
) -> DataFrame:
    path = scratch_path(spark, "csv")
    write_fn(read_table(spark, data_dir, "pickup_archive"), path)
    return csv_files.read_records_csv(spark, path)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive in parallel as CSV files with headers, and read it back."""
    return _archive_round_trip(spark, data_dir, csv_files.write_records_csv)


def export_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive as one CSV file per company, and read the files back."""
    return _archive_round_trip(spark, data_dir, csv_files.export_by_source)


def validate_landing_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each delivered file's layout from its header and report its validation status."""
    return landing.build_header_report(
        landing.classify_deliveries(read_table(spark, data_dir, "landing_files"))
    )


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid delivered files into normalized string columns, regardless of column order."""
    classified_df = landing.classify_deliveries(
        tag_source(read_table(spark, data_dir, "landing_files"))
    )
    lines_df = landing.read_lines(classified_df, keep=["delivery_id", "source"]).where(
        "line_no > 0"
    )
    return lines_df.select("delivery_id", "line_no", "layout", "source", *ALL_FIELDS)
