"""Streaming jobs that append pickups to a table exactly once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, floor, lit
from pyspark.sql.streaming import DataStreamWriter

from curbline.functions.text import clean
from curbline.operators.joins import lookup_join
from curbline.operators.times import filter_valid_datetimes
from curbline.plans.feeds import FREETEXT, Feed, RawFeeds, standardize_feeds
from curbline.plans.jobs import standardize_deliveries
from curbline.records import DELIVERY_COLUMNS, STANDARD_SCHEMA
from curbline.sources import landing
from curbline.sources.compaction import CompactingTable, month_partition
from curbline.sources.workspace import materialize_with_stats
from curbline.streaming.inputs import read_csv_stream
from curbline.streaming.job import ROCKSDB_STATE_CONFIG, StreamJob, foreach_batch_writer

COMPACT_EVERY = 256

_FILE_VERSION_KEY = ["file_name", "digest"]


class FeedIngest(StreamJob):
    """Standardizes raw feed streams into one table. The query is stateless and has no shuffle."""

    def __init__(self, raw_feeds: RawFeeds, path: str) -> None:
        super().__init__(standardize_feeds(raw_feeds, keep=DELIVERY_COLUMNS), path)

    def writer(self) -> DataStreamWriter:
        """Return a file sink writer, whose metadata log hides files from uncommitted batches."""
        return self.rows.writeStream.format("parquet").option(
            "path", f"{self.path}/records"
        )

    def read(self) -> DataFrame:
        """Return one standardized record per raw row, with its file name and arrival time."""
        return self.spark.read.schema(self.rows.schema).parquet(f"{self.path}/records")


def build_csv_feed_ingest(
    spark: SparkSession,
    input_folders: Mapping[Feed, str],
    path: str,
    files_per_batch: int = 1000,
    escaped_names: bool = False,
) -> FeedIngest:
    """Build a job that standardizes the CSV files landing in each feed's input folder."""
    raw_feeds = {
        feed: read_csv_stream(
            spark, folder, feed.layout, files_per_batch, escaped_names
        )
        for feed, folder in input_folders.items()
    }
    return FeedIngest(raw_feeds, path)


class LandingIngest(StreamJob):
    """Standardizes a stream of delivered CSV files, skipping duplicate deliveries.

    A file *version* is identified by file name and content digest. Processed versions are tracked
    in a table rather than the state store, so file contents are never shuffled and duplicates are
    detected however late they arrive. All three tables are compacted every ``compact_every``
    batches.
    """

    def __init__(
        self, deliveries: DataFrame, path: str, compact_every: int = COMPACT_EVERY
    ) -> None:
        super().__init__(deliveries, path)

        def build_table(
            name: str, schema: str, partition_key: Column
        ) -> CompactingTable:
            return CompactingTable(
                self.spark, f"{path}/{name}", schema, partition_key, compact_every
            )

        records_schema = f"file_name string, line_no long, {STANDARD_SCHEMA}"
        rejects_schema = f"{landing.DELIVERIES_SCHEMA}, status string"
        versions_schema = (
            "file_name string, digest string, delivery_id long, batch long"
        )
        self._records = build_table(
            "records", records_schema, month_partition("datetime")
        )
        self._rejects = build_table(
            "rejects", rejects_schema, month_partition("received_at")
        )
        self._versions = build_table(
            "versions", versions_schema, floor(col("batch") / compact_every)
        )

    def writer(self) -> DataStreamWriter:
        """Return a writer that keys its output by batch number, so retries are idempotent."""
        return foreach_batch_writer(self.rows, self._load)

    def read(self) -> DataFrame:
        """Return one standardized record per data line of each valid file version."""
        return self._records.read()

    def rejects(self) -> DataFrame:
        """Return the rejected file versions with their full text and status."""
        return self._rejects.read()

    def _load(self, deliveries: DataFrame, batch_no: int) -> None:
        parsed = landing.ParsedDeliveries.of(deliveries)
        incoming_versions = materialize_with_stats(
            parsed.files.groupBy(*_FILE_VERSION_KEY).agg(
                F.min("delivery_id").alias("delivery_id")
            )
        )
        # Semi-join against the small set of incoming versions to avoid shuffling the history.
        history_df = self._versions.read().where(col("batch") < batch_no)
        processed_df = lookup_join(
            history_df, incoming_versions, _FILE_VERSION_KEY, "left_semi"
        )
        new_versions = materialize_with_stats(
            incoming_versions.rows.join(processed_df, _FILE_VERSION_KEY, "left_anti")
        )
        new_deliveries = parsed.only(new_versions.select("delivery_id"))
        self._records.append(
            batch_no, standardize_deliveries(new_deliveries, ["file_name"])
        )
        self._rejects.append(batch_no, new_deliveries.rejects())
        batch_column = lit(batch_no).cast("long")
        self._versions.append(
            batch_no, new_versions.rows.withColumn("batch", batch_column)
        )


class RepeatFilter(StreamJob):
    """Deduplicates a free-text pickup stream, dropping rows without a valid datetime.

    Duplicates can arrive arbitrarily late, so there is no watermark and seen keys are kept in the
    RocksDB state store. The output is compacted every ``compact_every`` batches.
    """

    settings = ROCKSDB_STATE_CONFIG

    def __init__(
        self, raw: DataFrame, path: str, compact_every: int = COMPACT_EVERY
    ) -> None:
        super().__init__(raw, path)
        schema = "source string, datetime timestamp_ntz, address_text string"
        self._pickups = CompactingTable(
            self.spark,
            f"{path}/pickups",
            schema,
            month_partition("datetime"),
            compact_every,
        )

    def writer(self) -> DataStreamWriter:
        """Return a writer that deduplicates with an aggregation to avoid skew.

        ``dropDuplicates`` would send all duplicates of a pickup to one task. ``current_timestamp``
        is fixed per micro-batch, even on retry, so a pickup is new exactly when ``first_seen``
        equals ``last_seen``.
        """
        dedup_keys = ["source", "datetime", "address_text"]
        seen_df = (
            filter_valid_datetimes(FREETEXT.date_rows(self.rows))
            .withColumns(
                {"address_text": clean("pick_up_address"), "seen": current_timestamp()}
            )
            .groupBy(*dedup_keys)
            .agg(F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))
        )
        new_pickups_df = seen_df.where(col("first_seen") == col("last_seen")).select(
            *dedup_keys
        )
        return foreach_batch_writer(new_pickups_df, self._store).outputMode("update")

    def read(self) -> DataFrame:
        """Return one row per distinct company, pickup time and normalized address text."""
        return self._pickups.read()

    def _store(self, pickups: DataFrame, batch_no: int) -> None:
        if not self._pickups.append(batch_no, pickups):
            # A retried batch must still be evaluated so that its state store updates are committed.
            pickups.write.format("noop").mode("append").save()
