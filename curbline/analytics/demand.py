"""Pickup counts by time and location.

Each report aggregates pickups before applying window functions, so a company's window partition is
bounded by the number of calendar periods rather than by its pickup volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    desc,
    explode,
    floor,
    get,
    grouping,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from curbline.functions.groups import weighted_mode
from curbline.functions.text import filled_or_null, is_non_empty
from curbline.functions.times import (
    HOURS_PER_WEEK,
    truncate_to_day,
    hour_of_week,
    truncate_to_hour,
    truncate_to_month,
)
from curbline.operators.joins import null_safe_join
from curbline.operators.ranking import top_n_per_group
from curbline.operators.times import filter_valid_datetimes


def _pickups() -> Column:
    return F.count("*").alias("pickups")


def _pickup_share_over(*keys: str) -> Column:
    return col("pickups") / F.sum("pickups").over(Window.partitionBy(*keys))


def count_daily_pickups(records: DataFrame) -> DataFrame:
    """Count pickups per company and ``pickup_day``, omitting days with no pickups."""
    dated_df = records.where(isnotnull("datetime"))
    return dated_df.groupBy(
        "source", truncate_to_day("datetime").alias("pickup_day")
    ).agg(_pickups())


def aggregate_hourly_by_city(records: DataFrame) -> DataFrame:
    """Count pickups, companies and distinct street addresses per wall-clock hour, city and state.

    Pre-aggregating by address avoids the row expansion that multiple distinct counts would cause.
    """
    group_keys = ["pickup_hour", "city", "state"]
    return (
        filter_valid_datetimes(records)
        .withColumn("pickup_hour", truncate_to_hour("datetime"))
        .groupBy(
            *group_keys, "source", filled_or_null("street_address").alias("address")
        )
        .agg(_pickups())
        .groupBy(*group_keys)
        .agg(
            F.sum("pickups").alias("pickups"),
            size(collect_set("source")).cast("long").alias("sources"),
            count_distinct("address").alias("addresses"),
        )
    )


def aggregate_daily_by_airport(pickups: DataFrame) -> DataFrame:
    """Count dated pickups per company, day and ``airport``, with their share of its daily total."""
    return (
        pickups.groupBy(
            "source", truncate_to_day("datetime").alias("pickup_day"), "airport"
        )
        .agg(_pickups())
        .withColumn("share", _pickup_share_over("source", "pickup_day"))
        .where(isnotnull("airport"))
    )


def compute_weekly_profile(records: DataFrame) -> DataFrame:
    """Count each company's pickups for all 168 hours of the week and flag the peak hour."""
    slot = col("slot")
    profiles = (
        records.where(isnotnull("datetime"))
        .groupBy("source", hour_of_week("datetime").alias("slot"))
        .agg(_pickups())
        .groupBy("source")
        .agg(
            map_from_entries(collect_list(struct(slot, "pickups"))).alias("by_slot"),
            F.sum("pickups").alias("total"),
            weighted_mode(slot, "pickups").alias("peak"),
        )
    )
    pickups = coalesce(try_element_at("by_slot", slot), lit(0))
    all_slots = explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
    return profiles.withColumn("slot", all_slots).select(
        "source",
        (floor(slot / 24) + 1).cast("int").alias("weekday_no"),
        (slot % 24).alias("hour_no"),
        pickups.alias("pickups"),
        (pickups / col("total")).alias("share"),
        (slot == col("peak")).alias("is_peak"),
    )


def compute_volume_trend(records: DataFrame) -> DataFrame:
    """Return each company's daily pickups with a seven-day moving average and a weekday baseline.

    The baseline is the median for the same weekday over the four preceding weeks. Days without
    pickups count as 0.
    """
    window = Window.partitionBy("source").orderBy(unix_date("pickup_day"))

    def pickups_between(start: int, end: int) -> Column:
        return coalesce(F.sum("pickups").over(window.rangeBetween(start, end)), lit(0))

    lag_counts = sort_array(
        array(*[pickups_between(-days, -days) for days in (7, 14, 21, 28)])
    )
    return (
        count_daily_pickups(records)
        .withColumns({"week_mean": pickups_between(-6, 0) / 7, "earlier": lag_counts})
        .withColumn("usual_pickups", (get("earlier", 1) + get("earlier", 2)) / 2)
        .withColumn("surge_ratio", try_divide("pickups", "usual_pickups"))
        .drop("earlier")
    )


def get_top_addresses(records: DataFrame, count: int) -> DataFrame:
    """Return each city's ``count`` busiest street addresses with their share of its pickups."""
    city_keys = ["city", "state"]
    address_counts = (
        records.where(is_non_empty("street_address") & is_non_empty("city"))
        .groupBy(*city_keys, "street_address")
        .agg(_pickups())
    )
    order_by = [desc("pickups"), "street_address"]
    top_addresses = top_n_per_group(
        address_counts, city_keys, order_by, count, rank="address_rank"
    )
    city_totals = address_counts.groupBy(*city_keys).agg(
        F.sum("pickups").alias("total")
    )
    share = (col("pickups") / col("total")).alias("share")
    return null_safe_join(top_addresses, city_totals, city_keys).select(
        *city_keys, "address_rank", "street_address", "pickups", share
    )


def compute_monthly_shares(records: DataFrame) -> DataFrame:
    """Compute each company's share of monthly pickups per city, per state and overall."""
    base_keys = ["pickup_month", "source"]
    area_level = (
        when(grouping("state") == 1, "all")
        .when(grouping("city") == 1, "state")
        .otherwise("city")
    )
    area_keys = ["area_level", "pickup_month", "state", "city"]
    # Pre-aggregate by city so that the three grouping sets expand the counts, not the raw rows.
    return (
        records.where(isnotnull("datetime"))
        .groupBy(
            truncate_to_month("datetime").alias("pickup_month"),
            "source",
            "state",
            "city",
        )
        .agg(_pickups())
        .groupingSets(
            [[*base_keys, "state", "city"], [*base_keys, "state"], base_keys],
            *base_keys,
            "state",
            "city",
        )
        .agg(area_level.alias("area_level"), F.sum("pickups").alias("pickups"))
        .select(
            *area_keys,
            "source",
            "pickups",
            _pickup_share_over(*area_keys).alias("share"),
        )
    )
