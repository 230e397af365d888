"""Data quality reports over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbline.operators.sampling import stratified_sample
from curbline.operators.streets import standardize_words
from curbline.plans.feeds import (
    CITYSTATE,
    get_dated_pickups,
    read_feeds,
    load_standard_records,
)
from curbline.quality import deliveries, profile, records
from curbline.sources.tables import read_table, row_position, repartition_if_small


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls, blanks, padding, lengths and the most frequent value per raw feed column."""
    return profile.profile_feeds(read_feeds(spark, data_dir))


def in_word_rewrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw words that a built-in rule would corrupt through a substring match."""
    return profile.find_substring_collisions(read_feeds(spark, data_dir))


def whole_word_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how whole-word rules would change street addresses in the city-state feed."""
    raw_df = repartition_if_small(read_table(spark, data_dir, CITYSTATE.layout.table))
    non_airport_df = raw_df.where(CITYSTATE.airport().isNull()).withColumn(
        "proposed", col("street_address")
    )
    comparison_df = standardize_words(
        CITYSTATE.standardize(non_airport_df, keep=["proposed"]), "proposed"
    )
    return profile.diff_words(comparison_df, "street_address", "proposed")


def failure_rate_drift(
    spark: SparkSession, data_dir: str, days: int = 28, alarm_deviations: float = 5.0
) -> DataFrame:
    """Compare each company's daily failure rate with its trailing baseline and flag spikes."""
    standardized_df = load_standard_records(spark, data_dir, keep=["received_at"])
    return records.compute_failure_drift(standardized_df, days, alarm_deviations)


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each input file and report row counts, duplicates, time range and failed checks."""
    standardized_df = load_standard_records(spark, data_dir, keep=records.FILE_KEY)
    return records.build_file_report(read_feeds(spark, data_dir), standardized_df)


def unresolved_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city and state pairs in the standardized feeds that are not in the street register."""
    register = read_table(spark, data_dir, "street_segments")
    return records.find_unknown_localities(
        load_standard_records(spark, data_dir), register
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each company's reporting delay in days, to estimate when a day's data is complete."""
    return deliveries.compute_reporting_delays(
        get_dated_pickups(read_feeds(spark, data_dir))
    )


def missing_source_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each company's archived pickups, which may indicate undelivered files."""
    return deliveries.missing_days(read_table(spark, data_dir, "pickup_archive"))


def diff_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each redelivered file with the previous delivery of the same file name."""
    return deliveries.redelivery_changes(read_table(spark, data_dir, "landing_files"))


def stratified_review_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a fixed-size random sample of records per company and city for manual review."""
    archive_df = read_table(spark, data_dir, "pickup_archive")
    return stratified_sample(archive_df, row_position(), ["source", "city"], size, seed)
