"""Deduplication of pickups that were reported more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from curbline.records import DELIVERY_COLUMNS, STANDARD_COLUMNS


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Return one row per distinct record, with its ``copies`` count and earliest delivery.

    Records with a null datetime cannot be identified as duplicates, so all of them are kept. To
    avoid a second scan, they are counted in the same aggregation, per delivery and input
    partition, and then exploded back into individual rows.
    """
    is_undated = isnull("datetime")
    undated_key = when(
        is_undated, struct(*DELIVERY_COLUMNS, spark_partition_id().alias("partition"))
    )
    output_row_count = when(is_undated, col("copies")).otherwise(1).cast("int")
    return (
        records.withColumn("apart", undated_key)
        .groupBy(*STANDARD_COLUMNS, "apart")
        .agg(
            F.min(struct("received_at", "file_name")).alias("first"),
            count("*").alias("copies"),
        )
        .withColumn("copy", explode(array_repeat(lit(True), output_row_count)))
        .select(
            *STANDARD_COLUMNS,
            "first.file_name",
            "first.received_at",
            when(is_undated, 1).otherwise(col("copies")).alias("copies"),
        )
    )
