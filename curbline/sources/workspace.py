"""Scratch storage in the shared folder configured by ``spark.checkpoint.dir``.

Intermediate results that are reused, or that feed the next iteration of a loop, are materialized
there as Parquet. This truncates their lineage, so losing an executor only reruns its active tasks.
"""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from curbline.sources import folders
from curbline.sources.tables import write_table

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Above this on-disk size a table is clearly too large, so skip scanning it for a size estimate.
_LARGE_TABLE_BYTES = 2**30
_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8

_application_folders: dict[tuple[str, str], str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).resolve().as_uri()


def _get_application_folder(spark: SparkSession) -> str:
    scratch_root = _get_scratch_root(spark)
    key = (spark.sparkContext.applicationId, scratch_root)
    if key not in _application_folders:
        _application_folders[key] = folders.create_temp_folder(
            spark, scratch_root, "curbline"
        )
    return _application_folders[key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path, cleaned up with the enclosing scope or on application exit."""
    return f"{_scoped_folder.get() or _get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope scratch storage to the ``with`` block, so long-running jobs do not run out of space."""
    with folders.temporary(spark, _get_application_folder(spark), "block") as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once."""
    return write_table(
        rows, scratch_path(rows.sparkSession, "rows"), partition_by=partition_by
    )


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame with its row count, estimated memory size and extra aggregates."""

    rows: DataFrame
    count: int
    size: float
    figures: Mapping[str, Any]

    def select(self, *columns: Column | str) -> MaterializedFrame:
        """Select or rename columns. The recorded size remains an upper bound."""
        return replace(self, rows=self.rows.select(*columns))

    def where(self, condition: Column) -> MaterializedFrame:
        """Filter rows. The recorded count and size remain upper bounds."""
        return replace(self, rows=self.rows.where(condition))


def materialize_with_stats(rows: DataFrame, **aggregates: Column) -> MaterializedFrame:
    """Materialize a DataFrame and compute its row count, size and any extra aggregates."""
    return _materialize_at(scratch_path(rows.sparkSession, "rows"), rows, aggregates)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame], **aggregates: Column
) -> MaterializedFrame:
    """Materialize the result of ``compute`` with stats, and delete its intermediate files."""
    path = scratch_path(spark, "rows")
    with short_lived_scratch(spark):
        return _materialize_at(path, compute(), aggregates)


def _materialize_at(
    path: str, rows: DataFrame, aggregates: Mapping[str, Column]
) -> MaterializedFrame:
    spark = rows.sparkSession
    materialized_df = write_table(rows, path)
    is_large = folders.size_on_disk(spark, path) > _LARGE_TABLE_BYTES
    size = lit(math.inf) if is_large else F.sum(_estimate_row_bytes(materialized_df))
    # An Observation would avoid this extra scan, but breaks MLlib for the session in Spark 4.1.
    count, size, *values = materialized_df.agg(
        F.count("*"), size, *aggregates.values()
    ).collect()[0]
    return MaterializedFrame(
        materialized_df, count, size or 0, dict(zip(aggregates, values, strict=True))
    )


def _estimate_row_bytes(rows: DataFrame) -> Column:
    size = lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(rows.columns)).cast("long")
    for field in rows.schema:
        if isinstance(
            field.dataType, StringType | BinaryType | ArrayType | MapType | StructType
        ):
            size += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return size
