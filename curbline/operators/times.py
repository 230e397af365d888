"""Transformations that parse, filter and convert pickup timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, trim, when

from curbline.functions import times
from curbline.functions.text import clean
from curbline.operators.columns import compute_once


def combine_datetime(
    rows: DataFrame,
    form: times.DateFormat,
    clock: times.TimeFormat,
    date: str = "pickup_date",
    time: str = "pickup_time",
) -> DataFrame:
    """Add a local ``datetime`` parsed from date and time strings; null if either is invalid."""
    datetime = times.combine_date_and_time(
        times.parse_date("_date", form), times.parse_seconds_of_day("_time", clock)
    )
    return (
        rows.withColumns({"_date": trim(date), "_time": clean(time)})
        .withColumn("datetime", datetime)
        .drop("_date", "_time")
    )


def filter_valid_datetimes(rows: DataFrame) -> DataFrame:
    """Keep the rows with a non-null ``datetime``, without evaluating its parsing logic twice."""
    return compute_once(rows, "datetime").where(col("datetime").isNotNull())


def with_utc_time(df: DataFrame, timezone: str) -> DataFrame:
    """Add ``utc_time`` from the local ``datetime``, and flag DST transitions in ``clock_change``.

    A nonexistent local time is flagged ``skipped`` and uses the offset from before the transition.
    An ambiguous local time is flagged ``repeated`` and resolves to its first occurrence.
    """

    def convert_timezone(time: Column, source_tz: str, target_tz: str) -> Column:
        return F.convert_timezone(lit(source_tz), lit(target_tz), time)

    local_time = col("datetime")
    one_day = expr("INTERVAL 24 HOURS")
    utc_by_next_day_offset = (
        convert_timezone(local_time + one_day, timezone, "UTC") - one_day
    )
    clock_change = when(
        convert_timezone(col("utc_time"), "UTC", timezone) != local_time, "skipped"
    ).when(
        (utc_by_next_day_offset != col("utc_time"))
        & (convert_timezone(utc_by_next_day_offset, "UTC", timezone) == local_time),
        "repeated",
    )
    utc_df = df.withColumn("utc_time", convert_timezone(local_time, timezone, "UTC"))
    return utc_df.withColumn("clock_change", clock_change)
