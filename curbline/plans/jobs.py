"""End-to-end jobs that read from an input path and write to an output path."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from curbline.operators.columns import require_columns
from curbline.plans.feeds import FEEDS, Feed, repartition_feeds, standardize_feeds
from curbline.plans.user_rules import UserRules
from curbline.sources import folders, landing
from curbline.sources.csv_files import read_feed_csv, write_records_csv
from curbline.sources.tables import repartition_if_small, write_table
from curbline.sources.workspace import materialize


class OutputPathError(ValueError):
    """Raised when overwriting a job's output would delete another path that the job needs."""


def require_outside_output(
    spark: SparkSession, output_path: str, *protected_paths: str
) -> None:
    """Raise :class:`OutputPathError` if any path equals or is inside the output folder."""
    for path in protected_paths:
        if folders.is_within(spark, path, output_path):
            raise OutputPathError(f"replacing {output_path} would delete {path}")


def _is_parquet(spark: SparkSession, path: str) -> bool:
    patterns = (
        f"{path}/*.parquet",
        f"{path}/*=*/*.parquet",
        f"{path}/*=*/*=*/*.parquet",
    )
    match_counts = (folders.count_glob_matches(spark, pattern) for pattern in patterns)
    return path.rstrip("/").endswith(".parquet") or any(match_counts)


def read_feed(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Read a raw feed from Parquet or CSV files with headers, validating required columns."""
    if not _is_parquet(spark, path):
        return read_feed_csv(spark, path, feed.layout)
    raw_df = spark.read.parquet(path)
    require_columns(raw_df.columns, ["file_name", *feed.layout.fields], path)
    return raw_df


def run_feed_job(
    spark: SparkSession,
    feed: Feed,
    input_path: str,
    output_path: str,
    single_file: bool = False,
) -> DataFrame:
    """Standardize one feed and write it as a CSV folder, overwriting existing output.

    Returns the standardized records without the trimming applied on write.
    """
    require_outside_output(spark, output_path, input_path)
    records = feed.standardize(repartition_if_small(read_feed(spark, feed, input_path)))
    write_records_csv(records, output_path, single_file)
    return records


def publish_feeds(
    spark: SparkSession,
    inputs: Mapping[Feed, str],
    table_path: str,
    user_rules: UserRules | None = None,
) -> DataFrame:
    """Standardize the given feeds, overwrite a Parquet table with the result, and read it back.

    All inputs are validated first, so a feed with a missing column leaves the table intact.
    If given, ``user_rules`` replace the built-in street and airport rules.
    """
    require_outside_output(spark, table_path, *inputs.values())
    raw_feeds = {feed: read_feed(spark, feed, path) for feed, path in inputs.items()}
    standardize = user_rules.standardize if user_rules else standardize_feeds
    return write_table(
        standardize(repartition_feeds(raw_feeds)), table_path, replace=True
    )


def standardize_deliveries(
    parsed: landing.ParsedDeliveries, keep: Sequence[str]
) -> DataFrame:
    """Standardize the lines of parsed deliveries using the rules for each line's layout.

    The output starts with the delivery columns listed in ``keep``, followed by ``line_no``.
    """
    raw_feeds = {
        FEEDS[layout.name]: lines_df for layout, lines_df in parsed.lines.items()
    }
    return standardize_feeds(raw_feeds, [*keep, "line_no"])


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read deliveries from a Parquet table or a folder of CSV files."""
    if not _is_parquet(spark, path):
        return landing.read_landing_folder(spark, path)
    deliveries = spark.read.parquet(path)
    require_columns(deliveries.columns, landing.DELIVERIES_COLUMNS, path)
    return deliveries


def run_landing_job(
    spark: SparkSession, input_path: str, output_path: str, rejects_path: str
) -> DataFrame:
    """Standardize landing files of mixed layouts into one CSV folder, overwriting existing output.

    Files that cannot be loaded are quarantined in full, with their status, in a Parquet table at
    ``rejects_path``. Returns the records with their delivery ID and line number.
    """
    require_outside_output(spark, output_path, input_path, rejects_path)
    require_outside_output(spark, rejects_path, input_path, output_path)
    parsed = landing.ParsedDeliveries.of(read_deliveries(spark, input_path))
    records = materialize(standardize_deliveries(parsed, ["delivery_id"]))
    parsed.rejects().write.mode("overwrite").parquet(rejects_path)
    write_records_csv(records, output_path)
    return records
