"""The archive table of standard records, partitioned by pickup month."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    nullif,
)

from curbline.functions.groups import is_in_values
from curbline.functions.text import clean
from curbline.functions.times import truncate_to_month
from curbline.operators.columns import union_all
from curbline.operators.rulebook import Rulebook
from curbline.operators.times import filter_valid_datetimes
from curbline.records import STANDARD_COLUMNS, STANDARD_SCHEMA
from curbline.sources.stored import PartitionedTable

_SCHEMA = (
    f"{STANDARD_SCHEMA}, inserted boolean, original_street string, pickup_month date"
)


def _to_archive_schema(records: DataFrame, inserted: bool) -> DataFrame:
    return records.select(
        *STANDARD_COLUMNS,
        lit(inserted).alias("inserted"),
        lit(None).cast("string").alias("original_street"),
        truncate_to_month("datetime").alias("pickup_month"),
    )


class Archive:
    """Standard records partitioned by month, so merges and backfills skip unaffected months."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = PartitionedTable(spark, path, _SCHEMA, "pickup_month")

    def create(self, records: DataFrame) -> None:
        """Initialize the archive with a copy of existing records, including duplicates."""
        self._table.create(_to_archive_schema(records, inserted=False))

    def read(self) -> DataFrame:
        """Return all records, flagged if ``inserted`` by a merge or ``changed`` by a backfill."""
        changed = col("original_street").isNotNull().alias("changed")
        return self._table.read().select(*STANDARD_COLUMNS, "inserted", changed)

    def merge(self, records: DataFrame) -> None:
        """Insert the distinct records that have a valid datetime and are not yet in the archive.

        Existing rows are never rewritten. The merge is idempotent, so it can be rerun after an
        interruption.
        """
        incoming = filter_valid_datetimes(records.select(*STANDARD_COLUMNS))
        (months,) = incoming.agg(collect_set(truncate_to_month("datetime"))).first()

        def find_new_records(stored: DataFrame) -> DataFrame:
            # Backfilled records must also match on their original street address.
            street_variants = array(
                "street_address", coalesce("original_street", "street_address")
            )
            existing = (
                stored.where(is_in_values("pickup_month", months))
                .withColumn("street_address", explode(array_distinct(street_variants)))
                .select(*STANDARD_COLUMNS, lit(True).alias("held"))
            )
            # Deduplicate and anti-join in one aggregation, which combines duplicates map-side.
            new_records = (
                union_all([incoming, existing])
                .groupBy(*STANDARD_COLUMNS)
                .agg(count("held").alias("held"))
                .where(col("held") == 0)
            )
            return _to_archive_schema(new_records, inserted=True)

        self._table.append(find_new_records)

    def backfill(self, month: date, rulebook: Rulebook) -> None:
        """Re-clean the street addresses of one month. Other months are neither read nor written.

        Changed rows keep their original street address and later backfills start from it, so
        rules are never applied to their own output.
        """

        def reclean_month(stored: DataFrame) -> DataFrame:
            original = col("original_street")
            return (
                stored.where(col("pickup_month") == month.replace(day=1))
                .withColumn("original_street", coalesce(original, "street_address"))
                .withColumn("street_address", clean(original))
                .transform(rulebook.rewrite, "street_address")
                .withColumn("original_street", nullif(original, col("street_address")))
                .select(*stored.columns)
            )

        self._table.replace_partitions(
            f"backfill-{month:%Y-%m}-{uuid.uuid4().hex}", reclean_month
        )
