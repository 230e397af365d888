"""Forecast each company's hourly pickups from its base rate and weekly seasonality."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    floor,
    least,
    lit,
    median,
    pmod,
    sequence,
    sqrt,
)

from curbline.functions import times
from curbline.learning.validation import write_report
from curbline.sources.workspace import materialize

# Seasonal corrections to the base rate as (partition keys, prior strength), from coarsest to finest.
# Prior strength is the expected pickup count at which a correction gets half weight, so low-volume
# companies shrink toward the seasonality pooled across all companies.
_CORRECTIONS = (
    (["hour"], 10),
    (["weekday"], 100),
    (["slot"], 30),
    (["source", "hour"], 100),
    (["source", "slot"], 200),
)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    @property
    def days(self) -> int:
        """Number of days in the period."""
        return (self.last - self.first).days + 1

    def holds(self, timestamp_col: str) -> Column:
        """Return whether a wall-clock timestamp falls within the period."""
        start = lit(self.first).cast("timestamp_ntz")
        end = lit(self.last + timedelta(days=1)).cast("timestamp_ntz")
        return (col(timestamp_col) >= start) & (col(timestamp_col) < end)

    def occurrences(self, weekday: Column, start_date: Column) -> Column:
        """Count occurrences of a weekday (Monday = 0) from ``start_date`` through the period's end."""
        num_days = datediff(lit(self.last), start_date) + 1
        return ceil((num_days - pmod(weekday - F.weekday(start_date), lit(7))) / 7)


def fit_weekly_rates(
    hourly_counts: DataFrame, training: Period, surge_ratio: float
) -> DataFrame:
    """Fit the expected ``rate`` and baseline ``mean`` per company and hour of the week (``slot``).

    A company's base rate is averaged over the days since its first pickup, so new companies are not
    underestimated. Outlier days above ``surge_ratio`` times the company's median for that weekday,
    for example from a file loaded repeatedly, are down-weighted to that cap. The median scales with
    volume, and no day is treated as an outlier when its weekday has fewer than three samples.

    Each correction then multiplies the rate by the ratio of observed to expected pickups, shrunk
    toward one as with a gamma prior on a Poisson rate. This step processes 168 rows per company.
    """
    day = times.truncate_to_day("pickup_hour")
    slot = col("slot")
    training_counts = hourly_counts.where(training.holds("pickup_hour")).withColumn(
        "day", day
    )
    weekday_median = median("total").over(
        Window.partitionBy("source", F.weekday("day"))
    )
    daily_weights = (
        training_counts.groupBy("source", "day")
        .agg(F.sum("pickups").alias("total"))
        .withColumn(
            "trust", least(surge_ratio * weekday_median / col("total"), lit(1.0))
        )
    )
    slot_counts = (
        training_counts.join(daily_weights, ["source", "day"])
        .groupBy("source", times.hour_of_week("pickup_hour").alias("slot"))
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sum(col("pickups") * col("trust")).alias("observed"),
            F.min("day").alias("day"),
        )
    )
    active_hours = (datediff(lit(training.last), F.min("day")) + 1) * 24
    rates = (
        slot_counts.groupBy("source")
        .agg(
            (F.sum("pickups") / (training.days * 24)).alias("mean"),
            (F.sum("observed") / active_hours).alias("rate"),
            F.min("day").alias("since"),
        )
        .withColumn("slot", explode(sequence(lit(0), lit(times.HOURS_PER_WEEK - 1))))
        .join(slot_counts, ["source", "slot"], "left")
        .fillna(0, ["observed"])
        .withColumns({"weekday": floor(slot / 24), "hour": slot % 24})
    )
    expected = col("rate") * training.occurrences(col("weekday"), col("since"))
    for partition_keys, prior in _CORRECTIONS:
        window = Window.partitionBy(*partition_keys)
        ratio = (F.sum("observed").over(window) + prior) / (
            F.sum(expected).over(window) + prior
        )
        rates = rates.withColumn("rate", col("rate") * ratio)
    return rates.select("source", "slot", "rate", "mean")


def forecast_hours(
    records: DataFrame,
    training: Period,
    horizon: Period,
    surge_ratio: float,
    output_path: str,
) -> DataFrame:
    """Forecast each company's pickups for every hour of the horizon, using only the training period.

    Returns predicted and actual counts, and writes a report comparing the forecast's RMSE with a
    baseline that always predicts the company's mean.
    """
    hourly_counts = materialize(
        records.where(training.holds("datetime") | horizon.holds("datetime"))
        .groupBy("source", times.truncate_to_hour("datetime").alias("pickup_hour"))
        .agg(count("*").alias("pickups"))
    )
    first_monday = horizon.first - timedelta(horizon.first.weekday())
    mondays = sequence(lit(first_monday), lit(horizon.last), expr("INTERVAL 7 DAY"))
    pickup_hour = times.combine_date_and_time(
        "monday", col("slot") * times.SECONDS_PER_HOUR
    )
    forecast = materialize(
        fit_weekly_rates(hourly_counts, training, surge_ratio)
        .withColumn("monday", explode(mondays))
        .withColumn("pickup_hour", pickup_hour)
        .where(horizon.holds("pickup_hour"))
        .join(hourly_counts, ["source", "pickup_hour"], "left")
        .select(
            "source",
            "pickup_hour",
            coalesce("pickups", lit(0)).alias("actual_pickups"),
            F.round("rate", 9).alias("predicted_pickups"),
            "mean",
        )
    )

    def root_mean_squared_error(prediction_col: str) -> Column:
        return sqrt(avg(F.pow(col(prediction_col) - col("actual_pickups"), 2)))

    metrics = forecast.agg(
        count("*").alias("hours"),
        root_mean_squared_error("predicted_pickups").alias("forecast_rmse"),
        root_mean_squared_error("mean").alias("baseline_rmse"),
    )
    write_report(metrics, output_path)
    return forecast.drop("mean")
