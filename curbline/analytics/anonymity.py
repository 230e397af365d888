"""Publish anonymized pickup counts that do not reveal individual addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, zeroifnull

from curbline.functions.streets import street_name
from curbline.functions.text import is_non_empty
from curbline.functions.times import truncate_to_day, truncate_to_month
from curbline.operators.columns import union_all
from curbline.operators.joins import lookup_join
from curbline.quality.checks import ReconciliationError
from curbline.sources.tables import write_table
from curbline.sources.workspace import materialize, materialize_with_stats

_GROUP_KEYS = ("period_start", "state", "city", "street")


def publish_counts(
    records: DataFrame, min_addresses: int, output_path: str
) -> DataFrame:
    """Write pickup counts, without house numbers, for groups of at least ``min_addresses``.

    Pickups are aggregated by street and day. Groups with too few distinct addresses are generalized
    to street and month, then to city and month. Overwrites the table at ``output_path`` and returns
    it with an extra row, whose ``detail`` is ``withheld``, counting the pickups that are incomplete
    or still below the threshold. Raises :class:`ReconciliationError` before writing if the
    published and withheld counts do not sum to the input row count.
    """
    is_complete = (
        isnotnull("datetime") & is_non_empty("street_address") & is_non_empty("city")
    )
    total_count, incomplete_count = records.agg(
        count("*"), count_if(~is_complete)
    ).first()
    pending_df = records.where(is_complete).withColumns(
        {"period_start": truncate_to_day("datetime"), "pickups": lit(1)}
    )
    generalizations = {
        "street_day": {"street": street_name("street_address")},
        "street_month": {"period_start": truncate_to_month("period_start")},
        "city_month": {"street": lit(None).cast("string")},
    }
    pickup_sum = zeroifnull(F.sum("pickups")).alias("pickups")
    levels = []
    for detail, key_exprs in generalizations.items():
        by_address = pending_df.withColumns(key_exprs).groupBy(
            *_GROUP_KEYS, "street_address"
        )
        pending_df = materialize(by_address.agg(pickup_sum))
        groups = pending_df.groupBy(*_GROUP_KEYS).agg(
            pickup_sum, count("*").alias("addresses")
        )
        eligible_df = groups.where(col("addresses") >= min_addresses)
        released_df = eligible_df.select(
            lit(detail).alias("detail"), *_GROUP_KEYS, "pickups"
        )
        levels.append(materialize_with_stats(released_df, pickups=pickup_sum))
        pending_df = lookup_join(
            pending_df, levels[-1].select(*_GROUP_KEYS), _GROUP_KEYS, "left_anti"
        )

    withheld = incomplete_count + pending_df.agg(pickup_sum).first().pickups
    if total_count != (
        accounted := withheld + sum(level.figures["pickups"] for level in levels)
    ):
        raise ReconciliationError(
            f"read {total_count} pickups but accounted for {accounted}"
        )
    published_df = write_table(
        union_all(level.rows for level in levels), output_path, replace=True
    )
    withheld_df = records.sparkSession.range(1).select(
        lit("withheld").alias("detail"), lit(withheld).cast("long").alias("pickups")
    )
    return union_all([published_df, withheld_df])
