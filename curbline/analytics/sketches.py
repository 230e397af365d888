"""Approximate aggregations that use fixed-size sketches to avoid shuffling every value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trim,
    when,
    xxhash64,
)

from curbline.functions.groups import is_in_values, row_hash
from curbline.functions.text import clean, is_non_empty
from curbline.functions.times import truncate_to_month, to_wall_clock_seconds
from curbline.records import ADDRESS_COLUMNS

# 2**14 hashes: at most 128 KB per sketch and a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_DELAY_QUANTILES = {"delay_p50": 0.5, "delay_p90": 0.9, "delay_p99": 0.99}


def address_summaries(records: DataFrame) -> DataFrame:
    """Return the pickup count and a mergeable distinct-address ``sketch`` per company and month.

    A theta sketch depends only on the set of addresses, so duplicates, row order and partitioning
    do not affect the estimate. Spark's HyperLogLog sketch does not guarantee this.
    """
    return (
        records.where(isnotnull("datetime") & is_non_empty("street_address"))
        .groupBy("source", truncate_to_month("datetime").alias("pickup_month"))
        .agg(
            count("*").alias("pickups"),
            theta_sketch_agg(row_hash(*ADDRESS_COLUMNS), _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_addresses(summaries: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct addresses per company-month, per company and overall."""
    estimate = theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_BITS))
    return summaries.rollup("source", "pickup_month").agg(
        F.sum("pickups").alias("pickups"), estimate.alias("addresses")
    )


def find_frequent_texts(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Count the cleaned values that make up at least ``min_share`` of the non-blank rows.

    The first pass finds candidates with ``1 / min_share`` counters (Misra-Gries) and has no false
    negatives. The second pass counts only those candidates, so the long tail is never shuffled.
    """
    text = col("address_text")
    texts = df.where(trim(column) != "").select(clean(column).alias("address_text"))
    texts = texts.withColumn("key", xxhash64(text))
    (candidates,) = texts.stat.freqItems(["key"], min_share).first()
    # Group all non-candidates under null to get the total in the same pass.
    counts = texts.groupBy(
        when(is_in_values("key", candidates), text).alias("address_text")
    ).agg(count("*").alias("pickups"))
    # The row count is bounded by the number of counters, so collect_list is safe here.
    return (
        counts.agg(
            collect_list(struct("*")).alias("counts"), F.sum("pickups").alias("total")
        )
        .select(inline("counts"), "total")
        .where(text.isNotNull() & (col("pickups") / col("total") >= min_share))
        .drop("total")
    )


def estimate_delay_quantiles(pickups: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 reporting delay in seconds per company and month received."""
    delay = to_wall_clock_seconds("received_at") - to_wall_clock_seconds("datetime")
    quantiles = percentile_approx(
        delay, list(_DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return pickups.groupBy(
        "source", truncate_to_month("received_at").alias("received_month")
    ).agg(
        count("*").alias("pickups"),
        *[quantiles[index].alias(name) for index, name in enumerate(_DELAY_QUANTILES)],
    )
