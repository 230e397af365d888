"""Entry points that run the streaming jobs by replaying the tables in a data directory.

Each job writes to scratch storage. It is stopped after its first micro-batch and resumed from its
checkpoint, so every result exercises checkpoint recovery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbline.plans.feeds import FEEDS, FIELDED, FREETEXT, Feed, RawFeeds
from curbline.records import STANDARD_SCHEMA
from curbline.sources.landing import DELIVERIES_SCHEMA
from curbline.sources.tables import table_path
from curbline.sources.workspace import scratch_path
from curbline.streaming.bursts import AddressBursts
from curbline.streaming.counts import AirportWindows, HourlyCounts
from curbline.streaming.ingest import FeedIngest, LandingIngest, RepeatFilter
from curbline.streaming.inputs import replay_table
from curbline.streaming.job import StreamJob


def _replay_feeds(spark: SparkSession, data_dir: str, *feeds: Feed) -> RawFeeds:
    return {
        feed: replay_table(
            spark, table_path(data_dir, feed.layout.table), feed.layout.schema
        )
        for feed in feeds
    }


def _result_after_restart(job: StreamJob) -> DataFrame:
    job.stop_after_first_batch()
    job.catch_up()
    return job.read()


def stream_standardize_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the three feeds as their rows arrive and append them to one table."""
    raw_feeds = _replay_feeds(spark, data_dir, *FEEDS.values())
    return _result_after_restart(
        FeedIngest(raw_feeds, scratch_path(spark, "feed-ingest"))
    )


def stream_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV deliveries of any layout as they arrive, skipping unchanged redeliveries."""
    deliveries_df = replay_table(
        spark, table_path(data_dir, "landing_files"), DELIVERIES_SCHEMA
    )
    return _result_after_restart(
        LandingIngest(deliveries_df, scratch_path(spark, "landing-ingest"))
    )


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate free-text pickups, including those a company resends in a later file."""
    raw_df = _replay_feeds(spark, data_dir, FREETEXT)[FREETEXT]
    return _result_after_restart(
        RepeatFilter(raw_df, scratch_path(spark, "repeat-filter"))
    )


def stream_hourly_counts(
    spark: SparkSession, data_dir: str, late_after_hours: int = 168
) -> DataFrame:
    """Maintain running pickup counts per company and hour, counting late records separately."""
    raw_feeds = _replay_feeds(spark, data_dir, *FEEDS.values())
    path = scratch_path(spark, "hourly-counts")
    return _result_after_restart(HourlyCounts(raw_feeds, path, late_after_hours))


def stream_airport_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate airport demand over one-hour windows that slide every 15 minutes."""
    raw_feeds = _replay_feeds(spark, data_dir, FIELDED)
    return _result_after_restart(
        AirportWindows(raw_feeds, scratch_path(spark, "airport-windows"))
    )


def stream_address_bursts(
    spark: SparkSession, data_dir: str, gap_minutes: int = 10
) -> DataFrame:
    """Detect bursts of pickups at the same address in a stream of standardized records."""
    records_df = replay_table(
        spark, table_path(data_dir, "pickup_archive"), STANDARD_SCHEMA
    )
    return _result_after_restart(
        AddressBursts(records_df, scratch_path(spark, "bursts"), gap_minutes)
    )
