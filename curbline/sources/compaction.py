"""An append-only batch table that is periodically compacted into a few large files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from curbline.functions.groups import is_in_values, row_hash
from curbline.functions.times import truncate_to_month
from curbline.operators.columns import union_all
from curbline.operators.joins import lookup_join
from curbline.quality.checks import ReconciliationError, checksum
from curbline.sources import folders
from curbline.sources.stored import BatchTable, read_folders
from curbline.sources.workspace import materialize_with_stats

DEFAULT_ROWS_PER_FILE = 1_000_000

# Each compaction records all batches compacted so far (`absorbed`) and, for each partition (`part`),
# the compaction that wrote its current files (`holder`).
_LEDGER_SCHEMA = "absorbed long, part string, holder long"


def month_partition(timestamp_col: str) -> Column:
    """Return a timestamp's calendar month as a partition value, or ``undated`` if it is null."""
    return coalesce(truncate_to_month(timestamp_col).cast("string"), lit("undated"))


class CompactingTable:
    """A table of numbered batches that compaction merges into partitions, such as months.

    An append writes only the new batch. Compaction rewrites only the affected partitions, alongside
    the old files, and commits by recording them in a ledger. It is therefore safe to interrupt at
    any point, and readers see the same rows throughout. Assumes a single writer.

    ``part`` is the partition expression. It must be non-null, valid in a folder name, and have at
    most a few thousand distinct values. If ``compact_every`` is set, the table compacts
    automatically after that many batches, assuming batch numbers start at 0.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        part: Column,
        compact_every: int | None = None,
    ) -> None:
        self._compact_every = compact_every
        self._spark = spark
        self._schema = schema
        self._part = part.cast("string")
        self._batches = BatchTable(spark, f"{path}/batches", schema)
        self._merged = BatchTable(spark, f"{path}/merged", schema)
        self._ledger = BatchTable(spark, f"{path}/ledger", _LEDGER_SCHEMA)

    def append(self, batch_no: int, df: DataFrame) -> bool:
        """Append a batch idempotently. Return False if this batch number was already appended."""
        if self._batches.is_complete(batch_no) or self._absorbed_among([batch_no]):
            return False
        folders.create_owned_folder(self._spark, self._batches.folder(batch_no))
        self._batches.write(batch_no, df)
        if self._compact_every and (batch_no + 1) % self._compact_every == 0:
            self.compact()
        return True

    def read(self) -> DataFrame:
        """Read all rows from both compacted partitions and pending batches."""
        partition_paths = [
            self._part_folder(part, version)
            for part, version in self._holders().items()
        ]
        pending_paths = map(self._batches.folder, self._loose_batches())
        return read_folders(
            self._spark, [*partition_paths, *pending_paths], self._schema
        )

    def compact(
        self,
        rows_per_file: int = DEFAULT_ROWS_PER_FILE,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Merge pending batches into their partitions. Nothing is written if there are none.

        A partition of ``n`` rows is written to at most ``ceil(2n / rows_per_file)`` files of at
        most ``rows_per_file`` rows each. ``combine`` can aggregate rows by key during the merge.
        Before the commit, the new files are verified by checksum and passed to ``audit``.
        """
        if pending_batches := self._loose_batches():
            self._merge(pending_batches, rows_per_file, combine, audit)
        for folder in self.superseded():
            folders.remove_if_owned(self._spark, folder)

    def superseded(self) -> list[str]:
        """Return the folders that the table no longer references.

        Compaction deletes only those written by the current application. Folders from earlier
        applications are left for their owner to clean up, and are safe to delete.
        """
        batch_paths = map(
            self._batches.folder, self._absorbed_among(self._batches.batch_numbers())
        )
        partition_versions = self._holders()
        latest_version = self._last_compaction()
        partition_paths = [
            self._part_folder(part, version)
            for version in self._merged.batch_numbers()
            for path in folders.matching(self._spark, self._part_folder("*", version))
            if version <= latest_version
            and partition_versions.get(part := path.rpartition("=")[2]) != version
        ]
        return [*batch_paths, *partition_paths]

    def _merge(
        self,
        pending_batches: list[int],
        rows_per_file: int,
        combine: Callable[[DataFrame], DataFrame],
        audit: Callable[[DataFrame], None] | None,
    ) -> None:
        version = self._last_compaction() + 1
        partition_versions = self._holders()
        (affected_parts,) = (
            self._batches.read(pending_batches).agg(collect_set(self._part)).first()
        )
        existing_paths = [
            self._part_folder(part, partition_versions[part])
            for part in affected_parts
            if part in partition_versions
        ]
        df = read_folders(
            self._spark,
            [*existing_paths, *map(self._batches.folder, pending_batches)],
            self._schema,
        )
        df = combine(df).select(*df.columns)

        folders.create_owned_folder(self._spark, self._merged.folder(version))
        self._merged.write(
            version, self._in_slices(df, rows_per_file), ["part"], rows_per_file
        )
        written_df = self._merged.read([version]).select(*df.columns)
        if (before := checksum(df)) != (after := checksum(written_df)):
            raise ReconciliationError(f"compacting turned {before} into {after}")
        if audit is not None:
            audit(written_df)

        single_row_df = self._spark.range(1)
        ledger_entries = [
            self._entries().where(isnull("part") | ~col("part").isin(affected_parts)),
            single_row_df.select(
                explode(lit(pending_batches).cast("array<long>")).alias("absorbed")
            ),
            single_row_df.select(
                explode(lit(affected_parts).cast("array<string>")).alias("part")
            ),
        ]
        self._ledger.write(
            version, union_all(ledger_entries).fillna(version, ["holder"])
        )

    def _in_slices(self, df: DataFrame, rows_per_file: int) -> DataFrame:
        """Salt each partition into one bucket per full file, spreading even duplicates evenly."""
        df = df.withColumn("part", self._part)
        num_buckets = greatest(floor(count("*") / rows_per_file), lit(1))
        bucket_counts = materialize_with_stats(
            df.groupBy("part").agg(num_buckets.alias("_slices"))
        )
        salt = xxhash64(spark_partition_id(), row_hash(*df.columns))
        salted_df = lookup_join(df, bucket_counts, ["part"]).withColumn(
            "_slice", pmod(salt, "_slices")
        )
        return salted_df.repartition("part", "_slice").drop("_slices", "_slice")

    def _part_folder(self, part: str, version: int) -> str:
        return f"{self._merged.folder(version)}/part={part}"

    def _last_compaction(self) -> int:
        return max(self._ledger.batch_numbers(), default=0)

    def _entries(self) -> DataFrame:
        return self._ledger.read([self._last_compaction()]).drop("batch_no")

    def _holders(self) -> dict[str, int]:
        return dict(self._entries().select("part", "holder").dropna().collect())

    def _absorbed_among(self, batch_numbers: list[int]) -> set[int]:
        matching_rows = (
            self._entries().where(is_in_values("absorbed", batch_numbers)).collect()
        )
        return {row.absorbed for row in matching_rows}

    def _loose_batches(self) -> list[int]:
        stored_batches = self._batches.batch_numbers()
        return sorted(set(stored_batches) - self._absorbed_among(stored_batches))
