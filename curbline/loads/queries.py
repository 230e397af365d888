"""Entry points that run each load from a data directory into a fresh target in scratch storage.

Each one also exercises the rerun or restart that its target is designed to tolerate.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    input_file_name,
    isnull,
    lit,
    percentile_approx,
    when,
)

from curbline.functions.times import truncate_to_day, to_wall_clock_seconds
from curbline.loads.address_book import AddressBook
from curbline.loads.archive import Archive
from curbline.loads.incremental import DELIVERY_KEY, IncrementalLoad
from curbline.loads.quarantine import Amendments, ValidatedLoad
from curbline.loads.redeliveries import LatestDeliveryTable
from curbline.loads.repeats import deduplicate_records
from curbline.loads.standard_table import standard_table
from curbline.loads.warehouse import Warehouse
from curbline.operators.columns import union_all
from curbline.operators.rulebook import Rulebook
from curbline.plans.feeds import CITYSTATE, read_feeds, load_standard_records
from curbline.quality.checks import ReconciliationError
from curbline.records import DELIVERY_COLUMNS, STANDARD_COLUMNS
from curbline.sources.compaction import DEFAULT_ROWS_PER_FILE
from curbline.sources.tables import read_table
from curbline.sources.workspace import materialize, scratch_path


class _SimulatedCrashError(Exception):
    """Aborts a run after its records are written but before they are committed to the ledger."""


def _simulate_crash(_records: DataFrame) -> None:
    raise _SimulatedCrashError


def quarantine_bad_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records and return the quarantined ones with their failure reasons."""
    load = ValidatedLoad(spark, scratch_path(spark, "checked"))
    load.load(read_feeds(spark, data_dir))
    raw_columns = ["file_name", "raw.pickup_date", "raw.pickup_time"]
    return load.quarantine().select(
        "layout", *raw_columns, *STANDARD_COLUMNS, "reasons"
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed with format drift, then recover quarantined rows using parsing overrides."""
    load = ValidatedLoad(spark, scratch_path(spark, "checked"))
    load.load({CITYSTATE: read_table(spark, data_dir, "pickups_changing")})
    load.replay(Amendments())
    if rows_released := load.replay(Amendments()):
        raise ReconciliationError(f"a repeated replay moved {rows_released} rows")
    outcome = when(isnull("released"), "held").when(col("released"), "released")
    return union_all([load.accepted(), load.quarantine()]).select(
        "file_name",
        *STANDARD_COLUMNS,
        outcome.otherwise("accepted").alias("outcome"),
        "reasons",
    )


def drop_repeated_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pickups within and across delivered files."""
    return deduplicate_records(
        load_standard_records(spark, data_dir, keep=DELIVERY_COLUMNS)
    )


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, first_run_before: date = date(2024, 3, 1)
) -> DataFrame:
    """Load the early deliveries, simulate a crash while loading the rest, resume, and rerun."""
    records = load_standard_records(spark, data_dir, keep=DELIVERY_KEY)
    load = IncrementalLoad(spark, scratch_path(spark, "incremental"))
    load.run(records.where(truncate_to_day("received_at") < first_run_before))
    with suppress(_SimulatedCrashError):
        load.run(records, audit=_simulate_crash)
    load.run(records)
    if rows_added := load.run(records):
        raise ReconciliationError(
            f"a run without new deliveries added {rows_added} rows"
        )
    return load.records()


def replace_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delivered files in two loads, so that corrected files replace earlier ones."""
    deliveries = read_table(spark, data_dir, "landing_files")
    (median_id,) = deliveries.agg(percentile_approx("delivery_id", 0.5)).first()
    is_earlier = col("delivery_id") <= lit(median_id)
    earlier = deliveries.where(is_earlier)
    later = deliveries.where(~is_earlier)
    table = LatestDeliveryTable(spark, scratch_path(spark, "current-files"))
    for batch in (earlier, later, later):
        table.apply(batch)
    return table.read()


def merge_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the standardized feeds into a copy of the archive; a second merge is a no-op."""
    archive = Archive(spark, scratch_path(spark, "archive"))
    archive.create(read_table(spark, data_dir, "pickup_archive"))
    records = materialize(load_standard_records(spark, data_dir))
    archive.merge(records)
    archive.merge(records)
    return archive.read().drop("changed")


def backfill_archive_month(
    spark: SparkSession, data_dir: str, month: date = date(2024, 1, 1)
) -> DataFrame:
    """Backfill one month in a copy of the archive with user-defined rewrite rules."""
    archive = Archive(spark, scratch_path(spark, "archive"))
    archive.create(read_table(spark, data_dir, "pickup_archive"))
    archive.backfill(month, Rulebook(read_table(spark, data_dir, "rewrite_rules")))
    return archive.read().drop("inserted")


def upsert_address_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the address book from the archive and upsert the feeds; a replay is a no-op."""
    address_book = AddressBook(spark, scratch_path(spark, "address-book"))
    address_book.upsert(0, read_table(spark, data_dir, "pickup_archive"))
    records = load_standard_records(spark, data_dir)
    address_book.upsert(1, records)
    address_book.upsert(1, records)
    return address_book.outcomes(1)


def compact_standard_table(
    spark: SparkSession,
    data_dir: str,
    batches: int = 8,
    file_rows: int = DEFAULT_ROWS_PER_FILE,
) -> DataFrame:
    """Append the feeds in batches, then compact by month, recovering from a simulated crash."""
    records = load_standard_records(spark, data_dir, DELIVERY_COLUMNS)
    arrival = to_wall_clock_seconds("received_at")
    quantiles = [i / batches for i in range(1, batches)]
    (boundaries,) = records.agg(percentile_approx(arrival, quantiles)).first()
    batch = sum(
        ((arrival > boundary).cast("int") for boundary in boundaries or []), lit(0)
    )
    records = materialize(records.withColumn("batch", batch))

    table = standard_table(spark, scratch_path(spark, "standard"))
    batch_dfs = [
        records.where(col("batch") == batch_no).drop("batch")
        for batch_no in range(batches)
    ]
    for batch_no, batch_df in enumerate(batch_dfs):
        table.append(batch_no, batch_df)
    with suppress(_SimulatedCrashError):
        table.compact(file_rows, audit=_simulate_crash)
    table.compact(file_rows)
    if table.append(0, batch_dfs[0]):
        raise ReconciliationError("a batch was added again after it had been compacted")
    return table.read().withColumn("data_file", input_file_name())


def load_pickup_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive and then the feeds into a star schema; a repeated load is a no-op."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    warehouse.load(1, read_table(spark, data_dir, "pickup_archive"))
    records = load_standard_records(spark, data_dir)
    warehouse.load(2, records)
    warehouse.load(2, records)
    return warehouse.read()
