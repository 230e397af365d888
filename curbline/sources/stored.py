"""Two Parquet table types with idempotent writes, so an interrupted job can be safely rerun.

Both assume a single writer.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from curbline.functions.groups import is_in_values
from curbline.sources import folders


def _read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_folders(spark, [path] if folders.exists(spark, path) else [], schema)


def read_folders(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if ``paths`` is empty."""
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    fields = StructType.fromDDL(schema)
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(*null_columns).limit(0)


@dataclass(frozen=True)
class BatchTable:
    """A table of numbered batches, each stored in a ``batch_no=N`` partition.

    A batch is committed once Spark writes its ``_SUCCESS`` marker. Writing the same batch number
    again overwrites that batch, so retries never create duplicates.
    """

    spark: SparkSession
    path: str
    schema: str

    def batch_numbers(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        markers = folders.matching(self.spark, f"{self.path}/batch_no=*/_SUCCESS")
        return sorted(
            int(re.search(r"=(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )

    def folder(self, batch_no: int) -> str:
        """Return the path of a batch's partition."""
        return f"{self.path}/batch_no={batch_no}"

    def is_complete(self, batch_no: int) -> bool:
        """Return whether a batch has been committed."""
        return folders.exists(self.spark, f"{self.folder(batch_no)}/_SUCCESS")

    def write(
        self,
        batch_no: int,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        max_records_per_file: int = 0,
    ) -> None:
        """Write a batch, overwriting any output from an earlier attempt."""
        (
            rows.write.mode("overwrite")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .options(
                partitionOverwriteMode="static", maxRecordsPerFile=max_records_per_file
            )
            .partitionBy(*partition_by)
            .parquet(self.folder(batch_no))
        )

    def read(self, batch_numbers: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed), including the ``batch_no`` column."""
        numbers = self.batch_numbers() if batch_numbers is None else batch_numbers
        numbers = sorted(set(numbers))
        # A long-running stream has many batches, but they are contiguous, so use a range filter.
        if numbers and numbers[-1] - numbers[0] < len(numbers):
            return self._all_folders().where(
                col("batch_no").between(numbers[0], numbers[-1])
            )
        return self._all_folders().where(is_in_values("batch_no", numbers))

    def read_before(self, batch_no: int) -> DataFrame:
        """Read the batches before ``batch_no``, so a retried micro-batch sees the same snapshot."""
        return self._all_folders().where(col("batch_no") < batch_no)

    def _all_folders(self) -> DataFrame:
        return _read_if_exists(self.spark, self.path, f"{self.schema}, batch_no long")


def get_latest_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate :class:`BatchTable` rows by key, keeping the one with the highest ``batch_no``."""
    value_columns = [name for name in df.columns if name not in (*keys, "batch_no")]
    latest_values = [max_by(name, "batch_no").alias(name) for name in value_columns]
    return df.groupBy(*keys).agg(*latest_values)


@dataclass(frozen=True)
class PartitionedTable:
    """A plain partitioned Parquet table in ``<path>/current`` that supports partition overwrites.

    Replacement rows are fully staged before the table is modified, and marker files track each
    change's progress. An interrupted change is recovered from its staged rows, and a published
    change is never applied twice.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_column: str

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return _read_if_exists(self.spark, self._current, self.schema)

    def create(self, rows: DataFrame) -> None:
        """Create the table from its initial rows. The table must not exist yet."""
        rows.write.partitionBy(self.partition_column).parquet(self._current)

    def append(self, build_new_rows: Callable[[DataFrame], DataFrame]) -> None:
        """Append the rows that ``build_new_rows`` derives from the current table."""
        self._finish_staged()
        rows = build_new_rows(self.read())
        rows.write.mode("append").partitionBy(self.partition_column).parquet(
            self._current
        )

    def replace_partitions(
        self, change_id: str, build_replacement: Callable[[DataFrame], DataFrame | None]
    ) -> None:
        """Overwrite the affected partitions, unless ``change_id`` has already been applied.

        ``build_replacement`` takes the current table and returns the full new contents of the
        affected partitions, or ``None`` if nothing changes.
        """
        marker = quote(change_id, safe="")
        self._finish_staged()
        if self._is_published(marker):
            return
        rows = build_replacement(self.read())
        if rows is not None:
            rebalanced_df = rows.hint("rebalance", self.partition_column)
            rebalanced_df.write.mode("overwrite").parquet(self._staged)
            folders.touch(self.spark, f"{self._staged}/_change={marker}")
            self._publish(marker)

    @property
    def _current(self) -> str:
        return f"{self.path}/current"

    @property
    def _staged(self) -> str:
        return f"{self.path}/staged"

    def _is_published(self, marker: str) -> bool:
        return folders.exists(self.spark, f"{self.path}/changes/{marker}.published")

    def _finish_staged(self) -> None:
        """Publish any change that was fully staged but then interrupted."""
        for path in folders.matching(self.spark, f"{self._staged}/_change=*"):
            marker = path.rpartition("=")[2]
            if not self._is_published(marker):
                self._publish(marker)

    def _publish(self, marker: str) -> None:
        (
            self.spark.read.schema(self.schema)
            .parquet(self._staged)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.partition_column)
            .parquet(self._current)
        )
        folders.touch(self.spark, f"{self.path}/changes/{marker}.published")
