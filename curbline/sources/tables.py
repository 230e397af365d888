"""Parquet table helpers. A *data folder* stores each input table as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, try_url_decode


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(
    rows: DataFrame, path: str, replace: bool = False, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back. Overwrite an existing table only if ``replace``."""
    writer = rows.write.mode("overwrite" if replace else "errorifexists")
    writer.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def has_few_splits(df: DataFrame) -> bool:
    """Return whether a scan has so few partitions that at least half of the cores would be idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.rdd.getNumPartitions() * 2 <= num_cores


def repartition_if_small(
    rows: DataFrame, read_from: DataFrame | None = None
) -> DataFrame:
    """Repartition across all cores if the source scan (``read_from``, else ``rows``) is small.

    Useful before text parsing rules, which cost far more per row than a shuffle. Larger tables
    already have enough input splits and are returned unchanged.
    """
    if has_few_splits(rows if read_from is None else read_from):
        return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    return rows


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by the keys into exactly ``spark.sql.shuffle.partitions`` partitions.

    Without an explicit count, AQE coalesces partitions by size in bytes, which leaves cores idle
    when the data is small but expensive to process.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def row_position() -> Column:
    """Return a row's physical position in a file scan, which distinguishes duplicate rows.

    Unlike a generated ID, it does not depend on how the files are split across tasks.
    """
    return struct("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")


def decode_path(path: Column | str) -> Column:
    """Decode a percent-encoded path or file name from ``_metadata``; return null if malformed."""
    return try_url_decode(F.replace(path, lit("+"), lit("%2B")))
