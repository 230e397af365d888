"""One row per pickup address, with its first use, last use and number of pickups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from curbline.functions.groups import hash_bucket
from curbline.functions.text import is_non_empty
from curbline.operators.columns import compute_once
from curbline.records import ADDRESS_COLUMNS
from curbline.sources.compaction import CompactingTable

_SCHEMA = (
    "street_address string, city string, state string, pickups long, first_seen timestamp_ntz, "
    "last_seen timestamp_ntz, first_batch long, last_batch long"
)


class AddressBook:
    """A merge-on-read address table. Each upsert writes only the addresses in its own batch.

    Compaction persists the merged rows, hash-partitioned by address into ``buckets`` buckets.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16) -> None:
        self._table = CompactingTable(
            spark, path, _SCHEMA, hash_bucket(buckets, *ADDRESS_COLUMNS)
        )

    def read(self) -> DataFrame:
        """Return one row per address, including the first and last batch it appeared in."""
        return _merge_address_entries(self._table.read())

    def outcomes(self, batch_no: int) -> DataFrame:
        """Return each address, marked ``kept``, ``updated`` or ``inserted`` by the latest batch."""
        outcome = (
            when(col("last_batch") != batch_no, "kept")
            .when(col("first_batch") == batch_no, "inserted")
            .otherwise("updated")
        )
        return (
            self.read().withColumn("outcome", outcome).drop("first_batch", "last_batch")
        )

    def upsert(self, batch_no: int, records: DataFrame) -> None:
        """Aggregate a batch of records into the table. Each batch number is applied only once."""
        batch = lit(batch_no).cast("long")
        pickup_time = col("datetime")
        pickups = compute_once(records, "street_address").where(
            is_non_empty("street_address")
        )
        pickups = pickups.withColumns(
            {"pickups": lit(1), "first_seen": pickup_time, "last_seen": pickup_time}
        )
        entries = _merge_address_entries(
            pickups.withColumns({"first_batch": batch, "last_batch": batch})
        )
        self._table.append(batch_no, entries)

    def compact(self) -> None:
        """Compact to one row per address, making reads cheaper without changing their results."""
        self._table.compact(combine=_merge_address_entries)

    def superseded(self) -> list[str]:
        """List directories from earlier applications that compaction has made safe to delete."""
        return self._table.superseded()


def _merge_address_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*ADDRESS_COLUMNS).agg(
        F.sum("pickups").alias("pickups"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
    )
