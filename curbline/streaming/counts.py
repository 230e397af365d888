"""Streaming pickup count aggregations.

Pickups can arrive weeks late and none may be dropped, so these jobs use no watermark. Their state
grows with the time range covered, not with the number of pickups.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, isnotnull, window
from pyspark.sql.streaming import DataStreamWriter

from curbline.functions.groups import is_in_values
from curbline.functions.times import (
    truncate_to_hour,
    minutes_interval,
    truncate_to_month,
)
from curbline.plans.feeds import RawFeeds, get_dated_pickups
from curbline.sources.stored import BatchTable, PartitionedTable, get_latest_versions
from curbline.sources.workspace import materialize_with_stats
from curbline.streaming.job import StreamJob, foreach_batch_writer


class HourlyCounts(StreamJob):
    """Counts on-time and late-arriving pickups per company and hour.

    Each micro-batch's counts are merged into the affected month partitions, once per batch number.
    """

    def __init__(
        self, raw_feeds: RawFeeds, path: str, late_after_hours: int = 168
    ) -> None:
        super().__init__(
            get_dated_pickups(raw_feeds).select("source", "datetime", "received_at"),
            path,
        )
        self._late_after_hours = late_after_hours
        schema = (
            "source string, pickup_hour timestamp_ntz, on_time_pickups long, late_pickups long, "
            "pickup_month date"
        )
        self._counts = PartitionedTable(
            self.spark, f"{path}/counts", schema, "pickup_month"
        )

    def writer(self) -> DataStreamWriter:
        """Return a stateless writer; the running totals are kept in the output table."""
        return foreach_batch_writer(self.rows, self._count)

    def read(self) -> DataFrame:
        """Return one row per company and hour with at least one pickup."""
        return self._counts.read().drop("pickup_month")

    def _count(self, pickups: DataFrame, batch_no: int) -> None:
        self._counts.replace_partitions(
            f"batch-{batch_no}", partial(self._added, pickups=pickups)
        )

    def _added(self, existing_df: DataFrame, pickups: DataFrame) -> DataFrame:
        is_late = col("received_at") - col("datetime") > minutes_interval(
            self._late_after_hours * 60
        )
        batch_counts = materialize_with_stats(
            pickups.groupBy("source", truncate_to_hour("datetime").alias("pickup_hour"))
            .agg(
                count_if(~is_late).alias("on_time_pickups"),
                count_if(is_late).alias("late_pickups"),
            )
            .withColumn("pickup_month", truncate_to_month("pickup_hour")),
            months=collect_set("pickup_month"),
        )
        return (
            existing_df.where(
                is_in_values("pickup_month", batch_counts.figures["months"])
            )
            .unionByName(batch_counts.rows)
            .groupBy("source", "pickup_hour", "pickup_month")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("on_time_pickups", "late_pickups")
                ]
            )
        )


class AirportWindows(StreamJob):
    """Counts each airport's pickups in sliding wall-clock windows."""

    # State is only a few counts per airport and hour. Every state store partition writes files in
    # every micro-batch, so a typical cluster's thousands of partitions would dominate the cost.
    settings: ClassVar[Mapping[str, str]] = {"spark.sql.shuffle.partitions": "8"}

    def __init__(
        self,
        raw_feeds: RawFeeds,
        path: str,
        length: str = "60 minutes",
        slide: str = "15 minutes",
    ) -> None:
        super().__init__(get_dated_pickups(raw_feeds).where(isnotnull("airport")), path)
        self._window = window("datetime", length, slide)
        schema = "airport string, window_start timestamp_ntz, window_end timestamp_ntz, pickups long"
        self._updates = BatchTable(self.spark, f"{path}/updates", schema)

    def writer(self) -> DataStreamWriter:
        """Return an update-mode writer that stores the totals of each batch's changed windows."""
        return (
            self.rows.groupBy("airport", self._window)
            .agg(count("*").alias("pickups"))
            .select(
                "airport",
                col("window.start").alias("window_start"),
                col("window.end").alias("window_end"),
                "pickups",
            )
            .writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_no: self._updates.write(batch_no, batch_df)
            )
        )

    def read(self) -> DataFrame:
        """Return the latest total for each airport and non-empty window."""
        return get_latest_versions(
            self._updates.read(), ["airport", "window_start", "window_end"]
        )
