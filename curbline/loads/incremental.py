"""Incremental loading of newly arrived feed files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from curbline.operators.joins import lookup_join
from curbline.records import DELIVERY_COLUMNS, DELIVERY_SCHEMA, STANDARD_SCHEMA
from curbline.sources.stored import BatchTable
from curbline.sources.workspace import materialize_with_stats

DELIVERY_KEY = ("layout", *DELIVERY_COLUMNS)


class IncrementalLoad:
    """A table of standard records and a ledger of the deliveries loaded into it.

    A delivery is the rows of one feed that share a file name and arrival time. Each run writes its
    records as one batch, then commits it by writing ledger entries with the same batch number.
    Only committed batches are read, so output from an interrupted run is never visible and is
    overwritten by the next run.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._records = BatchTable(
            spark, f"{path}/records", f"{DELIVERY_SCHEMA}, {STANDARD_SCHEMA}"
        )
        self._ledger = BatchTable(
            spark, f"{path}/ledger", f"layout string, {DELIVERY_SCHEMA}, row_count long"
        )

    def records(self) -> DataFrame:
        """Return all committed records, with their file name and arrival time."""
        return self._records.read(self._ledger.batch_numbers()).drop("batch_no")

    def ledger(self) -> DataFrame:
        """Return the loaded deliveries, with their row counts and batch numbers."""
        return self._ledger.read()

    def run(
        self, records: DataFrame, audit: Callable[[DataFrame], None] | None = None
    ) -> int:
        """Load the deliveries not yet in the ledger and return the number of rows added.

        ``records`` are lazily standardized feeds that include the ``DELIVERY_KEY`` columns. Only
        those columns are scanned to find new deliveries, and only rows received at or after the
        earliest new delivery are standardized.
        ``audit`` is called on the written records before the commit; raising aborts the run.
        """
        deliveries = records.groupBy(*DELIVERY_KEY).agg(count("*").alias("row_count"))
        pending = materialize_with_stats(
            deliveries.join(self.ledger(), list(DELIVERY_KEY), "left_anti"),
            row_count=F.sum("row_count"),
            earliest=F.min("received_at").cast("string"),
        )
        if not pending.count:
            return 0
        # This filter is redundant with the join, but unlike the join it is pushed down to the scan.
        recent = records.where(col("received_at") >= pending.figures["earliest"])
        new_records = lookup_join(recent, pending, DELIVERY_KEY, "left_semi").drop(
            "layout"
        )
        batch_no = max(self._ledger.batch_numbers(), default=0) + 1
        self._records.write(batch_no, new_records)
        if audit is not None:
            audit(self._records.read([batch_no]))
        self._ledger.write(batch_no, pending.rows)
        return pending.figures["row_count"]
