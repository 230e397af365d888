"""The table of standard records, appended to with each delivery and compacted by month."""

from __future__ import annotations

from pyspark.sql import SparkSession

from curbline.records import DELIVERY_SCHEMA, STANDARD_SCHEMA
from curbline.sources.compaction import CompactingTable, month_partition


def standard_table(spark: SparkSession, path: str) -> CompactingTable:
    """Open the table of records and delivery columns. Null datetimes get their own partition."""
    schema = f"{DELIVERY_SCHEMA}, {STANDARD_SCHEMA}"
    return CompactingTable(spark, path, schema, month_partition("datetime"))
