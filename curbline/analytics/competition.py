"""Address overlap and double-booking detection across companies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    lag,
    last,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from curbline.functions.text import is_non_empty
from curbline.functions.times import minutes_interval, to_wall_clock_seconds
from curbline.operators.columns import compute_once
from curbline.operators.localities import to_register_city
from curbline.operators.ranking import ranked_in_order
from curbline.sources.tables import repartition_by_keys
from curbline.sources.workspace import materialize

# Time bucket width as a multiple of the tolerance. At this width, about one pickup in five is
# replicated to an adjacent bucket.
_BUCKET_WIDTH_IN_TOLERANCES = 10


def _filter_addressed_records(records: DataFrame) -> DataFrame:
    addressed_df = records.where(is_non_empty("street_address") & is_non_empty("city"))
    return addressed_df.withColumn("city", to_register_city())


def _explode_company_pairs(df: DataFrame, array_col: str) -> DataFrame:
    """Explode a sorted array of companies into one row per pair, in columns ``a`` and ``b``."""
    remaining = F.slice(array_col, col("position") + 2, size(array_col))
    exploded_df = df.select("*", posexplode(array_col).alias("position", "a"))
    return exploded_df.withColumn("b", explode(remaining)).drop(array_col, "position")


def compute_address_overlap(records: DataFrame) -> DataFrame:
    """Return individual and shared address counts and the Jaccard index for each company pair.

    Addresses are first counted by the set of companies that serve them. Only those few sets are
    exploded into pairs, never the addresses or pickups themselves.
    """
    company_sets = (
        _filter_addressed_records(records)
        .groupBy("street_address", "city")
        .agg(sort_array(collect_set("source")).alias("sources"))
        .groupBy("sources")
        .agg(count("*").alias("addresses"))
        .transform(materialize)
    )
    shared_counts = (
        _explode_company_pairs(company_sets, "sources")
        .groupBy(col("a").alias("source_a"), col("b").alias("source_b"))
        .agg(F.sum("addresses").alias("addresses_both"))
    )
    companies = (
        company_sets.select(explode("sources").alias("source"), "addresses")
        .groupBy("source")
        .agg(F.sum("addresses").alias("addresses"))
        .transform(ranked_in_order, ["source"], "rank")
        .select("rank", struct("source", "addresses").alias("b"))
    )
    # Explode each company into all lower ranks so that pair generation is spread across tasks.
    pairs = repartition_by_keys(companies.where(col("rank") > 0), "rank").select(
        "b", explode(sequence(lit(0), col("rank") - 1)).alias("rank")
    )
    overlap = col("addresses_both")
    return (
        pairs.join(companies.withColumnRenamed("b", "a"), "rank")
        .select(
            col("a.source").alias("source_a"),
            col("b.source").alias("source_b"),
            col("a.addresses").alias("addresses_a"),
            col("b.addresses").alias("addresses_b"),
        )
        .join(shared_counts, ["source_a", "source_b"], "left")
        .fillna(0, ["addresses_both"])
        .withColumn(
            "jaccard", overlap / (col("addresses_a") + col("addresses_b") - overlap)
        )
    )


def find_double_bookings(records: DataFrame, tolerance_minutes: int) -> DataFrame:
    """Return pickups that another company reported at the same address within the tolerance.

    Each row includes the competitor pickup closest in time, with ties broken by earlier time and
    then by company name. Matches are found with time-ordered windows instead of a self-join. Each
    address is partitioned into time buckets to limit skew from busy addresses, and pickups near a
    bucket boundary are replicated to the adjacent bucket.
    """
    tolerance_seconds = tolerance_minutes * 60
    bucket_width = max(tolerance_seconds * _BUCKET_WIDTH_IN_TOLERANCES, 1)

    def time_bucket(offset: int) -> Column:
        return floor((to_wall_clock_seconds("datetime") + offset) / bucket_width)

    window = Window.partitionBy("street_address", "city", "slice")
    forward_window = window.orderBy("datetime", desc("source"))
    backward_window = window.orderBy(desc("datetime"), desc("source"))
    pickup = struct("datetime", "source")
    # At equal timestamps, the ordered windows only see competitors with larger names, so look up
    # the smallest name separately.
    simultaneous = F.min(pickup).over(window.orderBy("datetime").rangeBetween(0, 0))

    def match_candidate(candidate: str) -> Column:
        time_diff = F.abs(col(f"{candidate}.datetime") - col("datetime"))
        is_match = (col(f"{candidate}.source") != col("source")) & (
            time_diff <= minutes_interval(tolerance_minutes)
        )
        return when(
            is_match, struct(time_diff.alias("apart"), col(candidate).alias("pickup"))
        )

    pickup_cols = ["source", "datetime", "street_address", "city"]
    return (
        _filter_addressed_records(records)
        .where(isnotnull("datetime"))
        .select(*pickup_cols)
        .distinct()
        .withColumn(
            "slice",
            explode(
                sequence(
                    time_bucket(-tolerance_seconds), time_bucket(tolerance_seconds)
                )
            ),
        )
        .withColumn(
            "contested", F.min("source").over(window) != F.max("source").over(window)
        )
        .where("contested")
        .transform(_add_previous_competitor_pickup, forward_window, "earlier")
        .withColumn("simultaneous", simultaneous)
        .transform(_add_previous_competitor_pickup, backward_window, "later")
        .where(col("slice") == time_bucket(0))
        .withColumn(
            "rival", least(*map(match_candidate, ("simultaneous", "earlier", "later")))
        )
        .transform(compute_once, "rival")
        .where(isnotnull("rival"))
        .select(
            *pickup_cols,
            col("rival.pickup.source").alias("rival_source"),
            col("rival.pickup.datetime").alias("rival_datetime"),
        )
    )


def _add_previous_competitor_pickup(
    pickups: DataFrame, scan: WindowSpec, name: str
) -> DataFrame:
    """Add column ``name`` with the last preceding pickup by another company in ``scan`` order."""
    previous = lag(struct("datetime", "source")).over(scan)
    running_window = scan.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run_starts = pickups.withColumn(
        name, when(previous["source"] != col("source"), previous)
    )
    return run_starts.withColumn(
        name, last(name, ignorenulls=True).over(running_window)
    )
