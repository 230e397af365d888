"""Demand reports over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbline.analytics import anonymity, competition, demand, sketches
from curbline.plans.feeds import get_dated_pickups, read_feeds, load_standard_records
from curbline.plans.jobs import require_outside_output
from curbline.sources.tables import read_table, table_path, write_table
from curbline.sources.workspace import scratch_path


def hourly_pickups_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per city and hour across all companies, directly from the raw feeds."""
    return demand.aggregate_hourly_by_city(load_standard_records(spark, data_dir))


def airport_pickups_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each company's daily airport pickups, identified by feed-specific codes."""
    return demand.aggregate_daily_by_airport(
        get_dated_pickups(read_feeds(spark, data_dir))
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each company's archived pickups by weekday and hour."""
    return demand.compute_weekly_profile(read_table(spark, data_dir, "pickup_archive"))


def daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's daily volume with its baseline to detect surges and partial days."""
    return demand.compute_volume_trend(read_table(spark, data_dir, "pickup_archive"))


def top_addresses_per_city(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """The busiest pickup addresses of each city."""
    return demand.get_top_addresses(
        read_table(spark, data_dir, "pickup_archive"), count
    )


def source_share_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's monthly share of pickups per city, per state and overall."""
    return demand.compute_monthly_shares(read_table(spark, data_dir, "pickup_archive"))


def source_address_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pickup addresses each two companies have in common."""
    return competition.compute_address_overlap(
        read_table(spark, data_dir, "pickup_archive")
    )


def cross_source_double_bookings(
    spark: SparkSession, data_dir: str, tolerance_minutes: int = 5
) -> DataFrame:
    """Find pickups that another company reported at the same address at nearly the same time."""
    archive = read_table(spark, data_dir, "pickup_archive")
    return competition.find_double_bookings(archive, tolerance_minutes)


def approx_distinct_addresses(
    spark: SparkSession, data_dir: str, summary_path: str | None = None
) -> DataFrame:
    """Estimate distinct addresses per company and month, with rollups from stored sketches."""
    summaries = sketches.address_summaries(
        read_table(spark, data_dir, "pickup_archive")
    )
    stored_df = write_table(
        summaries, summary_path or scratch_path(spark, "address-summaries")
    )
    return sketches.estimate_distinct_addresses(stored_df)


def approx_frequent_addresses(
    spark: SparkSession, data_dir: str, min_share: float = 0.0005
) -> DataFrame:
    """Find raw address strings that are frequent enough to justify a dedicated rule."""
    feed = read_table(spark, data_dir, "pickups_freetext")
    return sketches.find_frequent_texts(feed, "pick_up_address", min_share)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each company's p50, p90 and p99 reporting delay per month."""
    return sketches.estimate_delay_quantiles(
        get_dated_pickups(read_feeds(spark, data_dir))
    )


def publish_anonymous_counts(
    spark: SparkSession,
    data_dir: str,
    min_addresses: int = 5,
    output_path: str | None = None,
) -> DataFrame:
    """Publish anonymized archive counts, each covering a minimum number of addresses."""
    path = output_path or scratch_path(spark, "anonymous-counts")
    require_outside_output(spark, path, table_path(data_dir, "pickup_archive"))
    archive = read_table(spark, data_dir, "pickup_archive")
    return anonymity.publish_counts(archive, min_addresses, path)
