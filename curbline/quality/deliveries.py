"""Reports on late, missing and redelivered data.

The per-company windows run over daily counts, so their size is bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    explode_outer,
    lag,
    least,
    struct,
    when,
)

from curbline.analytics.demand import count_daily_pickups
from curbline.functions import csv_text
from curbline.functions.times import truncate_to_day
from curbline.operators.joins import lookup_join
from curbline.operators.ranking import add_previous_value
from curbline.sources.workspace import materialize_with_stats


def compute_reporting_delays(pickups: DataFrame) -> DataFrame:
    """Count dated pickups by company and reporting delay in days, with their cumulative share."""
    days_late = datediff(
        truncate_to_day("received_at"), truncate_to_day("datetime")
    ).alias("days_late")
    company_window = Window.partitionBy("source")
    running_total = F.sum("pickups").over(company_window.orderBy("days_late"))
    return (
        pickups.groupBy("source", days_late)
        .agg(count("*").alias("pickups"))
        .withColumn(
            "complete_share", running_total / F.sum("pickups").over(company_window)
        )
    )


def missing_days(records: DataFrame) -> DataFrame:
    """Find gaps of one or more days without pickups between each company's active days."""
    day_window = Window.partitionBy("source").orderBy("pickup_day")
    previous_day = lag("pickup_day").over(day_window)
    return (
        count_daily_pickups(records)
        .select(
            "source",
            date_add(previous_day, 1).alias("gap_start"),
            date_sub("pickup_day", 1).alias("gap_end"),
            (datediff("pickup_day", previous_day) - 1).alias("missing_days"),
            lag("pickups").over(day_window).alias("pickups_before"),
            col("pickups").alias("pickups_after"),
        )
        .where(col("missing_days") > 0)
    )


def redelivery_changes(deliveries: DataFrame) -> DataFrame:
    """Count lines kept, added and removed between consecutive deliveries of the same file name.

    Lines are compared as multisets: order is ignored, but duplicates count. Deliveries are paired
    without loading their contents, and only files that belong to a pair are split into lines.
    """
    order_cols = ["received_at", "delivery_id"]
    pairs_df = add_previous_value(
        deliveries.select("file_name", *order_cols),
        ["file_name"],
        order_cols,
        "delivery_id",
        "previous_id",
    ).where(col("previous_id").isNotNull())
    members_df = pairs_df.select(
        struct("delivery_id", "file_name", "previous_id").alias("pair"),
        explode(array("delivery_id", "previous_id")).alias("member_id"),
    )
    contents_df = deliveries.select(col("delivery_id").alias("member_id"), "csv_text")
    lines_df = lookup_join(
        contents_df, materialize_with_stats(members_df), ["member_id"], "inner"
    ).select(
        "pair.*",
        (col("member_id") == col("pair.delivery_id")).alias("is_newer"),
        explode_outer(csv_text.lines("csv_text")).alias("line"),
    )
    pair_keys = ["delivery_id", "file_name", "previous_id"]
    unchanged_count = F.sum(least("newer", "older"))
    return (
        lines_df.groupBy(*pair_keys, "line")
        .agg(
            count(when(col("is_newer"), col("line"))).alias("newer"),
            count(when(~col("is_newer"), col("line"))).alias("older"),
        )
        .groupBy(*pair_keys)
        .agg(
            unchanged_count.alias("lines_kept"),
            (F.sum("newer") - unchanged_count).alias("lines_added"),
            (F.sum("older") - unchanged_count).alias("lines_removed"),
        )
    )
