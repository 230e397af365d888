"""A star schema of pickups: a fact table with stable keys to address, source and day dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, day, month, year, zeroifnull

from curbline.functions.times import truncate_to_day
from curbline.operators.joins import lookup_join, null_safe_join
from curbline.operators.ranking import ranked_in_order
from curbline.quality.checks import ReconciliationError
from curbline.records import ADDRESS_COLUMNS, STANDARD_COLUMNS
from curbline.sources.stored import BatchTable
from curbline.sources.workspace import materialize, materialize_with_stats


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one row and surrogate ``key`` per distinct value of ``columns``."""

    name: str
    key: str
    columns: Sequence[str]
    schema: str


DIM_DAY = Dimension("days", "day_key", ["day"], "day_key int, day date")
DIM_ADDRESS = Dimension(
    "addresses",
    "address_key",
    ADDRESS_COLUMNS,
    "address_key long, street_address string, city string, state string",
)
DIM_SOURCE = Dimension(
    "sources", "source_key", ["source"], "source_key long, source string"
)
DIMENSIONS = (DIM_DAY, DIM_ADDRESS, DIM_SOURCE)

_DIMENSION_KEYS = [dimension.key for dimension in DIMENSIONS]
_FACT_SCHEMA = "day_key int, address_key long, source_key long, datetime timestamp_ntz"


class Warehouse:
    """Append-only fact and dimension tables. A load is committed only after it is verified.

    Output from an interrupted load is never visible, and is overwritten when that load is rerun.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._facts = BatchTable(spark, f"{path}/facts", _FACT_SCHEMA)
        self._loads = BatchTable(spark, f"{path}/loads", "facts long")
        self._members = {
            dim.name: BatchTable(spark, f"{path}/{dim.name}", dim.schema)
            for dim in DIMENSIONS
        }

    def facts(self) -> DataFrame:
        """Return the facts of all committed loads: dimension keys, pickup time and ``load_no``."""
        facts = self._facts.read(self._loads.batch_numbers())
        return facts.withColumn("load_no", col("batch_no").cast("int")).drop("batch_no")

    def members(
        self, dimension: Dimension, pending_loads: Sequence[int] = ()
    ) -> DataFrame:
        """Return a dimension's rows from all committed loads and any ``pending_loads``."""
        load_numbers = [*self._loads.batch_numbers(), *pending_loads]
        return self._members[dimension.name].read(load_numbers).drop("batch_no")

    def read(self) -> DataFrame:
        """Return all facts joined to the address and source dimensions."""
        joined = facts = self.facts()
        for dimension in (DIM_ADDRESS, DIM_SOURCE):
            members = materialize_with_stats(self.members(dimension))
            joined = lookup_join(joined, members, [dimension.key], keys_from=facts)
        return joined.select("load_no", *_DIMENSION_KEYS, *STANDARD_COLUMNS)

    def load(self, load_no: int, records: DataFrame) -> None:
        """Append standard records, unless ``load_no`` is already committed.

        Dimension lookups are null-safe. New surrogate keys exceed all existing keys of their
        dimension, except that a day's key is its date as ``yyyymmdd``, or 0 for a null pickup time.
        """
        if self._loads.is_complete(load_no):
            return
        with_day = records.select(
            *STANDARD_COLUMNS, truncate_to_day("datetime").alias("day")
        )
        keyed = records = materialize(with_day)
        for dimension in DIMENSIONS:
            self._members[dimension.name].write(
                load_no, self._newcomers(dimension, records)
            )
            members = materialize_with_stats(self.members(dimension, [load_no]))
            keyed = lookup_join(keyed, members, dimension.columns, keys_from=records)
        self._facts.write(load_no, keyed.select(*_DIMENSION_KEYS, "datetime"))

        facts = self._facts.read([load_no])
        expected_count = records.count()
        for dimension in DIMENSIONS:
            self._verify(
                facts, expected_count, dimension.key, self.members(dimension, [load_no])
            )
        self._loads.write(load_no, facts.agg(count("*").alias("facts")))

    def _newcomers(self, dimension: Dimension, records: DataFrame) -> DataFrame:
        existing = self.members(dimension)
        incoming = records.select(*dimension.columns).distinct()
        new_members = null_safe_join(incoming, existing, dimension.columns, "left_anti")
        if dimension is DIM_DAY:
            date_key = year("day") * 10_000 + month("day") * 100 + day("day")
            return new_members.withColumn(dimension.key, zeroifnull(date_key))
        (max_key,) = existing.agg(zeroifnull(F.max(dimension.key))).first()
        ranked = ranked_in_order(new_members, dimension.columns, dimension.key)
        return ranked.withColumn(dimension.key, col(dimension.key) + max_key + 1)

    @staticmethod
    def _verify(
        facts: DataFrame, expected_count: int, key: str, members: DataFrame
    ) -> None:
        unique_keys = members.groupBy(key).count().where(col("count") == 1)
        matched = facts.groupBy(key).count().join(unique_keys, key, "left_semi")
        if (
            matched_count := matched.agg(zeroifnull(F.sum("count"))).first()[0]
        ) != expected_count:
            raise ReconciliationError(
                f"{matched_count} of {expected_count} facts find one row by their {key}"
            )
