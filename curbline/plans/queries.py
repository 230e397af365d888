"""Run the feed jobs on the tables in a data directory, writing output to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbline.operators.rulebook import Rulebook
from curbline.operators.times import with_utc_time
from curbline.plans import feeds, jobs
from curbline.plans.user_rules import UserRules
from curbline.sources.tables import read_table, table_path
from curbline.sources.workspace import scratch_path


def _run_feed(spark: SparkSession, data_dir: str, feed: feeds.Feed) -> DataFrame:
    input_path = table_path(data_dir, feed.layout.table)
    return jobs.run_feed_job(spark, feed, input_path, scratch_path(spark, feed.name))


def _publish(
    spark: SparkSession, data_dir: str, rules: UserRules | None = None
) -> DataFrame:
    inputs = {
        feed: table_path(data_dir, feed.layout.table) for feed in feeds.FEEDS.values()
    }
    return jobs.publish_feeds(spark, inputs, scratch_path(spark, "records"), rules)


def standardize_fielded_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the feed with four address columns, and write it as CSV."""
    return _run_feed(spark, data_dir, feeds.FIELDED)


def standardize_freetext_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the feed with a single free-text address column, and write it as CSV."""
    return _run_feed(spark, data_dir, feeds.FREETEXT)


def standardize_citystate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the feed that combines city and state in one column, and write it as CSV."""
    return _run_feed(spark, data_dir, feeds.CITYSTATE)


def standardize_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the records of all three feeds as one table, and read it back."""
    return _publish(spark, data_dir)


def standardize_with_user_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three feeds using whole-word matching and custom places and rewrite rules."""
    rulebook = Rulebook(read_table(spark, data_dir, "rewrite_rules"))
    places = read_table(spark, data_dir, "place_codes")
    return _publish(spark, data_dir, UserRules(places, rulebook))


def standardize_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each landing file using its layout's rules, quarantining invalid files."""
    output_dir = scratch_path(spark, "landing")
    return jobs.run_landing_job(
        spark,
        table_path(data_dir, "landing_files"),
        f"{output_dir}/records",
        f"{output_dir}/rejects",
    )


def parse_pickup_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed row's date and time strings into a local timestamp."""
    parsed_df = feeds.parse_feed_datetimes(feeds.read_feeds(spark, data_dir))
    return parsed_df.select("layout", "pickup_date", "pickup_time", "datetime")


def pickup_times_in_utc(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Convert each feed row's pickup time to UTC, for joining with flight or weather data."""
    parsed_df = feeds.parse_feed_datetimes(feeds.read_feeds(spark, data_dir))
    return with_utc_time(parsed_df.select("source", "datetime"), zone)
