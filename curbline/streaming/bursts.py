"""Detect bursts of pickups at one address, such as a crowd leaving a venue."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    bool_and,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    floor,
    isnotnull,
    lit,
    posexplode,
    size,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from curbline.functions.text import is_non_empty
from curbline.functions.times import (
    truncate_to_day,
    minutes_interval,
    to_wall_clock_seconds,
)
from curbline.operators.joins import lookup_join
from curbline.sources.stored import BatchTable, get_latest_versions
from curbline.sources.workspace import MaterializedFrame, materialize_with_stats
from curbline.streaming.job import StreamJob, foreach_batch_writer

_ADDRESS_KEY = ("street_address", "city")
_BURST_KEY = (*_ADDRESS_KEY, "burst_start")
_SCHEMA = (
    "street_address string, city string, burst_start timestamp_ntz, burst_end timestamp_ntz, "
    "pickups long, sources array<string>, absorbed boolean"
)
# Maximum number of date ranges in the filter pushed down to the scan of stored runs.
_MAX_DATE_RANGES = 8
_MINUTES_PER_DAY = 24 * 60


class AddressBursts(StreamJob):
    """Sessionizes each address's pickups into runs with gaps of at most ``gap_minutes``.

    A late record can extend a run or merge two runs of any age, which rules out watermarked
    session windows. Instead, each micro-batch merges its pickups with nearby stored runs and
    appends the runs that changed. A run that is merged into an earlier-starting one gets a
    tombstone row with ``absorbed`` set.

    Pickups are pre-aggregated into time slots of ``gap_minutes``, since pickups in the same slot
    always belong to the same run. This limits skew: each address has at most one row per slot.
    """

    def __init__(
        self, records: DataFrame, path: str, gap_minutes: int = 10, min_pickups: int = 3
    ) -> None:
        if gap_minutes < 1:
            raise ValueError("gap_minutes must be at least 1")
        valid_df = records.where(isnotnull("datetime") & is_non_empty("street_address"))
        super().__init__(valid_df.select(*_ADDRESS_KEY, "datetime", "source"), path)
        self._gap_minutes = gap_minutes
        self._min_pickups = min_pickups
        self._runs = BatchTable(self.spark, f"{path}/runs", _SCHEMA)

    def writer(self) -> DataStreamWriter:
        """Return an idempotent writer: each batch reads only earlier ones and overwrites itself."""
        return foreach_batch_writer(self.rows, self._absorb)

    def read(self) -> DataFrame:
        """Return the runs with at least ``min_pickups``, with their distinct company counts."""
        # Runs only grow, so it is safe to filter out short ones before taking the latest version.
        bursts_df = self._runs.read().where(col("pickups") >= self._min_pickups)
        return _current(bursts_df).withColumn("sources", size("sources").cast("long"))

    def _absorb(self, records: DataFrame, batch_no: int) -> None:
        slots = self._slots(records)
        previous_runs_df = self._runs.read_before(batch_no).where(
            self._near(slots.figures["days"])
        )
        addresses = materialize_with_stats(slots.rows.select(*_ADDRESS_KEY).distinct())
        nearby_runs_df = _current(
            lookup_join(previous_runs_df, addresses, _ADDRESS_KEY, "left_semi")
        )
        intervals_df = slots.rows.withColumn("stored", lit(False)).unionByName(
            nearby_runs_df.withColumn("stored", lit(True))
        )
        self._runs.write(batch_no, self._changed_runs(intervals_df))

    def _slots(self, records: DataFrame) -> MaterializedFrame:
        slot = floor(
            to_wall_clock_seconds("datetime") / (self._gap_minutes * 60)
        ).alias("slot")
        slots_df = records.groupBy(*_ADDRESS_KEY, slot).agg(
            F.min("datetime").alias("burst_start"),
            F.max("datetime").alias("burst_end"),
            count("*").alias("pickups"),
            collect_set("source").alias("sources"),
        )
        days = array_union(
            *[
                collect_set(truncate_to_day(bound))
                for bound in ("burst_start", "burst_end")
            ]
        )
        return materialize_with_stats(slots_df.drop("slot"), days=days)

    def _near(self, days: Iterable[date]) -> Column:
        """Build a pushdown-friendly predicate for runs within ``gap_minutes`` of the given days."""

        def offset_from_midnight(day: date, minutes: int) -> Column:
            return lit(day.isoformat()).cast("timestamp_ntz") + minutes_interval(
                minutes
            )

        overlap_conditions = [
            (col("burst_end") >= offset_from_midnight(first_day, -self._gap_minutes))
            & (
                col("burst_start")
                <= offset_from_midnight(last_day, _MINUTES_PER_DAY + self._gap_minutes)
            )
            for first_day, last_day in _covering_date_ranges(days)
        ]
        return reduce(operator.or_, overlap_conditions, lit(False))

    def _changed_runs(self, intervals_df: DataFrame) -> DataFrame:
        """Merge new slots with stored runs; return changed runs and tombstones for absorbed ones."""
        address_window = Window.partitionBy(*_ADDRESS_KEY).orderBy(
            "burst_start", "stored"
        )
        previous_max_end = F.max("burst_end").over(
            address_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_run = col("burst_start") - previous_max_end > minutes_interval(
            self._gap_minutes
        )
        run_start = F.min("burst_start")
        stored_starts = collect_list(when(col("stored"), col("burst_start")))
        return (
            intervals_df.withColumn("opens_run", is_new_run)
            .withColumn("run_no", count_if("opens_run").over(address_window))
            .groupBy(*_ADDRESS_KEY, "run_no")
            .agg(
                array_union(array(run_start), stored_starts).alias("starts"),
                F.max("burst_end").alias("burst_end"),
                F.sum("pickups").alias("pickups"),
                array_distinct(flatten(collect_set("sources"))).alias("sources"),
                bool_and("stored").alias("unchanged"),
            )
            .where(~col("unchanged"))
            .select("*", posexplode("starts").alias("position", "burst_start"))
            .withColumn("absorbed", col("position") > 0)
            .select(*_BURST_KEY, "burst_end", "pickups", "sources", "absorbed")
        )


def _current(versions_df: DataFrame) -> DataFrame:
    return (
        get_latest_versions(versions_df, _BURST_KEY)
        .where(~col("absorbed"))
        .drop("absorbed")
    )


def _covering_date_ranges(days: Iterable[date]) -> list[tuple[date, date]]:
    """Cover the days with up to ``_MAX_DATE_RANGES`` inclusive ranges, split at the widest gaps."""
    sorted_days = sorted(days)
    if not sorted_days:
        return []
    gaps = [
        (before, after)
        for before, after in pairwise(sorted_days)
        if (after - before).days > 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_DATE_RANGES - 1]
    )
    range_starts = [sorted_days[0], *[after for _, after in widest_gaps]]
    range_ends = [*[before for before, _ in widest_gaps], sorted_days[-1]]
    return list(zip(range_starts, range_ends, strict=True))
