"""Load valid records, quarantine invalid ones, and replay the quarantine with parsing overrides."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    regexp_replace,
    struct,
    when,
)

from curbline.functions import times
from curbline.functions.text import clean, filled_or_null
from curbline.operators.columns import add_null_columns, union_all
from curbline.plans.feeds import (
    FEEDS,
    Feed,
    RawFeeds,
    repartition_feeds,
    standardize_feeds,
)
from curbline.quality.checks import ReconciliationError, checksum, failure_reasons
from curbline.records import (
    DELIVERY_COLUMNS,
    DELIVERY_SCHEMA,
    STANDARD_COLUMNS,
    STANDARD_SCHEMA,
)
from curbline.sources.layouts import ALL_FIELDS
from curbline.sources.stored import BatchTable
from curbline.sources.workspace import materialize_with_stats

_RAW_TYPE = f"struct<{', '.join(f'{field}: string' for field in ALL_FIELDS)}>"
_SCHEMA = (
    f"layout string, {DELIVERY_SCHEMA}, raw {_RAW_TYPE}, {STANDARD_SCHEMA}, reasons string, "
    "verdict string"
)
_RAW_ROW_COLUMNS = ("layout", *DELIVERY_COLUMNS, "raw")


@dataclass(frozen=True)
class Amendments:
    """Parsing rules that supplement a layout's own when a company changes its feed format.

    ``locality_ending`` is a regex for a suffix to strip from ``city_state`` before parsing.
    """

    date_forms: tuple[times.DateFormat, ...] = (times.ISO_DATE,)
    clocks: tuple[times.TimeFormat, ...] = (times.SHORT_TIME_12H,)
    locality_ending: str | None = " +[0-9]{5}"

    def standardize(self, feed: Feed, raw: DataFrame) -> DataFrame:
        """Standardize a feed's rows with these overrides. Rows must include the ``raw`` struct."""
        if self.locality_ending and "city_state" in feed.layout.fields:
            stripped = regexp_replace(
                clean("city_state"), rf"(?:{self.locality_ending})\z", ""
            )
            raw = raw.withColumn("city_state", stripped)
        date = clean("raw.pickup_date")
        time = clean("raw.pickup_time")
        dates = [
            times.parse_date(date, fmt) for fmt in (feed.date_form, *self.date_forms)
        ]
        seconds = [
            times.parse_seconds_of_day(time, fmt) for fmt in (feed.clock, *self.clocks)
        ]
        datetime = times.combine_date_and_time(coalesce(*dates), coalesce(*seconds))
        return standardize_feeds({feed: raw}, _RAW_ROW_COLUMNS).withColumn(
            "datetime", datetime
        )


class ValidatedLoad:
    """An accepted table and a quarantine table that together always contain every input row.

    The initial load and each replay write both in one pass, as two partitions of one batch, so
    every row is in exactly one of them. Accepted records are read from all batches, and the
    quarantine from the latest batch only.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = BatchTable(spark, path, _SCHEMA)

    def load(self, raw_feeds: RawFeeds) -> None:
        """Standardize and validate the feeds, creating the accepted and quarantine tables.

        Raises :class:`ReconciliationError` if their combined row count differs from the input's.
        """
        if self._table.batch_numbers():
            raise FileExistsError(f"{self._table.path} has been loaded already")
        with_raw = {
            feed: _add_raw_struct(feed, raw)
            for feed, raw in repartition_feeds(raw_feeds).items()
        }
        rows_read = union_all(raw_feeds.values()).count()
        self._write(
            0,
            _validate_records(standardize_feeds(with_raw, _RAW_ROW_COLUMNS)),
            rows_read,
        )

    def replay(self, overrides: Amendments) -> int:
        """Revalidate quarantined rows with ``overrides`` and return the number released.

        The write is skipped if no rows would change.
        """
        quarantined = self.quarantine()
        layout_counts = quarantined.groupBy("layout").count().collect()
        if not layout_counts:
            return 0
        raw = quarantined.select(*DELIVERY_COLUMNS, "layout", "raw", "raw.*")
        records = union_all(
            overrides.standardize(FEEDS[layout], raw.where(col("layout") == layout))
            for layout, _ in layout_counts
        )
        validated = materialize_with_stats(
            _validate_records(records), released=count_if(isnull("reasons"))
        )
        if checksum(validated.rows.select(*quarantined.columns)) != checksum(
            quarantined
        ):
            self._write(
                self._latest() + 1,
                validated.rows,
                sum(count for _, count in layout_counts),
            )
        return validated.figures["released"]

    def accepted(self) -> DataFrame:
        """Return valid records with their delivery columns, flagged if ``released`` by a replay."""
        rows = self._table.read().where(col("verdict") == "accepted")
        released = (col("batch_no") > 0).alias("released")
        return rows.select(*DELIVERY_COLUMNS, *STANDARD_COLUMNS, released)

    def quarantine(self) -> DataFrame:
        """Return invalid records with ``layout``, delivery columns, ``raw`` and ``reasons``."""
        rows = self._table.read([self._latest()]).where(col("verdict") == "quarantined")
        return rows.select(*_RAW_ROW_COLUMNS, *STANDARD_COLUMNS, "reasons")

    def _latest(self) -> int:
        return max(self._table.batch_numbers(), default=0)

    def _write(self, batch_no: int, validated: DataFrame, rows_read: int) -> None:
        self._table.write(batch_no, validated, partition_by=["verdict"])
        if rows_read != (rows_written := self._table.read([batch_no]).count()):
            raise ReconciliationError(f"read {rows_read} rows but wrote {rows_written}")


def _add_raw_struct(feed: Feed, df: DataFrame) -> DataFrame:
    missing_fields = [field for field in ALL_FIELDS if field not in feed.layout.fields]
    return add_null_columns(df, *missing_fields).withColumn("raw", struct(*ALL_FIELDS))


def _validate_records(records: DataFrame) -> DataFrame:
    is_invalid = isnotnull("reasons")
    return records.withColumn("reasons", filled_or_null(failure_reasons())).withColumns(
        {
            "raw": when(is_invalid, col("raw")),
            "verdict": when(is_invalid, "quarantined").otherwise("accepted"),
        }
    )
