"""Data quality reports on standardized records, by input file, locality and day."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    lit,
    sqrt,
    unix_date,
    when,
)

from curbline.functions.text import filled_or_null
from curbline.functions.times import truncate_to_day
from curbline.operators.columns import union_all
from curbline.operators.joins import lookup_join
from curbline.plans.feeds import RawFeeds
from curbline.quality.checks import failure_conditions
from curbline.records import STANDARD_COLUMNS
from curbline.sources.workspace import materialize, materialize_with_stats

FILE_KEY = ("layout", "file_name")

_FAILURE_COUNT_COLUMNS = {
    "bad_datetime": "bad_datetimes",
    "no_street": "no_street",
    "no_city": "no_city",
    "bad_state": "bad_states",
}


def build_file_report(raw_feeds: RawFeeds, records: DataFrame) -> DataFrame:
    """Report row count, distinct records, failed checks and pickup time range per input file.

    ``records`` must be the feeds' standard records with ``layout`` and ``file_name``. Evaluating
    the report fails if a file's record count differs from its raw row count.
    """
    copies = col("copies")
    failure_counts = [
        F.sum(when(failed, copies).otherwise(0)).alias(_FAILURE_COUNT_COLUMNS[check])
        for check, failed in failure_conditions().items()
    ]
    report_df = (
        records.groupBy(*FILE_KEY, *STANDARD_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy(*FILE_KEY)
        .agg(
            F.sum(copies).alias("row_count"),
            count("*").alias("distinct_records"),
            *failure_counts,
            F.min("datetime").alias("first_pickup"),
            F.max("datetime").alias("last_pickup"),
        )
    )
    raw_keys_df = union_all(
        raw_df.select(lit(feed.name).alias("layout"), "file_name")
        for feed, raw_df in raw_feeds.items()
    )
    raw_counts_df = raw_keys_df.groupBy(*FILE_KEY).agg(count("*").alias("raw_count"))
    error_message = format_string(
        "%s has %d raw rows but %d records", "file_name", "raw_count", "row_count"
    )
    # Apply the assertion as a filter so that column pruning cannot remove it from the plan.
    is_reconciled = assert_true(
        col("raw_count") == col("row_count"), error_message
    ).isNull()
    return (
        report_df.join(raw_counts_df, list(FILE_KEY), "full")
        .where(is_reconciled)
        .drop("raw_count")
    )


def find_unknown_localities(records: DataFrame, register: DataFrame) -> DataFrame:
    """Find city and state pairs not in the street register, with their pickup share per company."""
    localities_df = materialize(
        records.groupBy("source", "city", "state").agg(
            count("*").alias("pickups"),
            count_distinct(filled_or_null("street_address")).alias("streets"),
        )
    )
    totals_df = materialize_with_stats(
        localities_df.groupBy("source").agg(F.sum("pickups").alias("total"))
    )
    known_df = register.select("city", "state").distinct()
    unmatched_df = localities_df.join(known_df, ["city", "state"], "left_anti")
    share = (col("pickups") / col("total")).alias("share")
    return lookup_join(unmatched_df, totals_df, ["source"]).select(
        *localities_df.columns, share
    )


def compute_failure_drift(
    records: DataFrame, lookback_days: int, alarm_deviations: float
) -> DataFrame:
    """Compare the failure rate per company and arrival day with a trailing baseline.

    ``deviations`` is the number of binomial standard deviations above the baseline rate, and is
    null when there is no history. A changed date format or dropped column is detected on the first
    day, regardless of the company's normal failure rate.
    """
    any_check_failed = reduce(operator.or_, failure_conditions().values())
    day_window = Window.partitionBy("source").orderBy(unix_date("arrival_day"))
    lookback_window = day_window.rangeBetween(-lookback_days, -1)
    # Laplace smoothing keeps the z-score finite when the history contains no failures.
    baseline_rate = (F.sum("failed").over(lookback_window) + 1) / (
        F.sum("records").over(lookback_window) + 2
    )
    expected_failures = col("records") * col("usual_share")
    z_score = (col("failed") - expected_failures) / sqrt(
        expected_failures * (1 - col("usual_share"))
    )
    return (
        records.groupBy("source", truncate_to_day("received_at").alias("arrival_day"))
        .agg(count("*").alias("records"), count_if(any_check_failed).alias("failed"))
        .withColumn("usual_share", baseline_rate)
        .withColumn("deviations", z_score)
        .withColumn(
            "alarm", coalesce(col("deviations") >= alarm_deviations, lit(False))
        )
    )
