"""A table of standard records where a redelivered file replaces earlier files of the same name."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    struct,
)

from curbline.functions.groups import is_in_values
from curbline.functions.times import truncate_to_day
from curbline.operators.columns import union_all
from curbline.operators.joins import lookup_join
from curbline.plans.jobs import standardize_deliveries
from curbline.records import DELIVERY_SCHEMA, STANDARD_COLUMNS, STANDARD_SCHEMA
from curbline.sources.landing import STATUS_OK, ParsedDeliveries
from curbline.sources.stored import PartitionedTable
from curbline.sources.workspace import MaterializedFrame, materialize_with_stats

_SCHEMA = f"{DELIVERY_SCHEMA}, delivery_id long, line_no long, {STANDARD_SCHEMA}, arrival_day date"
_DELIVERY_KEY = ("file_name", "received_at", "delivery_id")
_HEADER_LINE_NO = 0


class LatestDeliveryTable:
    """Stores the records of the latest loadable delivery for each file name.

    Rows are partitioned by arrival day, so a load rewrites only the partitions of its own
    deliveries and those they supersede. Each applied delivery also writes a header marker row.
    These rows identify the current delivery even if it has no records, which makes loads
    idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = PartitionedTable(spark, path, _SCHEMA, "arrival_day")

    def read(self) -> DataFrame:
        """Return the current records, with their file name, line number and delivery id."""
        records = self._table.read().where(col("line_no") > _HEADER_LINE_NO)
        return records.select("file_name", "line_no", "delivery_id", *STANDARD_COLUMNS)

    def apply(self, deliveries: DataFrame) -> None:
        """Apply deliveries, ignoring any that are unloadable or older than the current one."""
        parsed = ParsedDeliveries.of(deliveries)
        self._table.replace_partitions(
            f"load-{uuid.uuid4().hex}",
            lambda stored: _rebuild_changed_partitions(stored, parsed),
        )


def _latest(deliveries: DataFrame, alias: str) -> DataFrame:
    latest_delivery = F.max(struct("received_at", "delivery_id"))
    return deliveries.groupBy("file_name").agg(latest_delivery.alias(alias))


def _find_superseding_deliveries(
    stored: DataFrame, files: DataFrame
) -> MaterializedFrame:
    """Return the deliveries that become current, each with the one it supersedes, if any."""
    loadable = files.where(col("status") == STATUS_OK)
    current = _latest(stored.where(col("line_no") == _HEADER_LINE_NO), "old")
    return materialize_with_stats(
        _latest(loadable, "new")
        .join(current, "file_name", "left")
        .where(isnull("old") | (col("new") > col("old"))),
        days=array_union(
            collect_set(truncate_to_day("new.received_at")),
            collect_set(truncate_to_day("old.received_at")),
        ),
    )


def _rebuild_changed_partitions(
    stored: DataFrame, parsed: ParsedDeliveries
) -> DataFrame | None:
    changes = _find_superseding_deliveries(stored, parsed.files)
    if not changes.count:
        return None
    incoming = parsed.only(changes.select("new.delivery_id"))
    new_rows = union_all(
        [
            changes.rows.select(
                "file_name", "new.*", lit(_HEADER_LINE_NO).alias("line_no")
            ),
            standardize_deliveries(incoming, _DELIVERY_KEY),
        ]
    )
    superseded = changes.where(isnotnull("old")).select(
        "old.delivery_id", lit(True).alias("superseded")
    )
    affected_partitions = stored.where(
        is_in_values("arrival_day", changes.figures["days"])
    )
    retained_rows = lookup_join(affected_partitions, superseded, ["delivery_id"]).where(
        isnull("superseded") | (col("line_no") == _HEADER_LINE_NO)
    )
    return retained_rows.drop("superseded").unionByName(
        new_rows.withColumn("arrival_day", truncate_to_day("received_at"))
    )
