"""Parse delivered CSV files of any layout, stored one file per row in the ``csv_text`` column.

The layout is detected from the header alone. Each file is parsed in the task that reads it, so
whole files are never shuffled. A malformed file gets an error status instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    greatest,
    lit,
    posexplode_outer,
    regexp_replace,
    sha2,
    size,
    substring_index,
    try_element_at,
    try_validate_utf8,
    when,
    xxhash64,
    zeroifnull,
)

from curbline.functions import csv_text
from curbline.functions.rules import first_match
from curbline.functions.text import clean, filled_or_null
from curbline.functions.times import to_utc_wall_clock
from curbline.operators.columns import compute_once, union_all
from curbline.operators.joins import lookup_join
from curbline.sources import folders
from curbline.sources.layouts import ALL_FIELDS, LAYOUTS, Layout, get_header_name
from curbline.sources.tables import decode_path, repartition_if_small
from curbline.sources.workspace import MaterializedFrame, materialize

DELIVERIES_COLUMNS = ("delivery_id", "file_name", "received_at", "csv_text")
DELIVERIES_SCHEMA = (
    "delivery_id long, file_name string, received_at timestamp_ntz, csv_text string"
)
STATUS_OK = "ok"

_DELIVERY_METADATA_COLUMNS = DELIVERIES_COLUMNS[:-1]
_FILES_PARTITION = "files"


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder's files as deliveries, using the UTC modification time as ``received_at``.

    Each file becomes one row, so use the splittable reader in ``csv_files`` for gigabyte-scale
    files. Zero-byte files are never opened and have a null ``received_at``.
    """

    def normalize_path(encoded_path: str) -> Column:
        return regexp_replace(decode_path(encoded_path), r"^(\w+):///", "$1:/").alias(
            "path"
        )

    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    non_empty_df = files_df.select(
        normalize_path("_metadata.file_path"), "modificationTime", "content"
    )
    empty_df = (
        folders.list_input_files(files_df)
        .select(normalize_path("path"))
        .join(non_empty_df, "path", "left_anti")
    )
    return union_all([non_empty_df, empty_df.withColumn("content", lit(b""))]).select(
        xxhash64("path", "modificationTime").alias("delivery_id"),
        substring_index("path", "/", -1).alias("file_name"),
        to_utc_wall_clock("modificationTime").alias("received_at"),
        try_validate_utf8(col("content").cast("string")).alias("csv_text"),
    )


def classify_deliveries(deliveries: DataFrame) -> DataFrame:
    """Add each delivery's normalized ``header`` names, detected ``layout`` and ``status``.

    The status is ``empty``, ``duplicate_column``, ``unknown_layout`` or ``ok``.
    """
    header = col("header")
    status = (
        when(header.isNull(), "empty")
        .when(size(array_distinct(header)) < size(header), "duplicate_column")
        .when(col("layout").isNull(), "unknown_layout")
        .otherwise(STATUS_OK)
    )
    layout = first_match(
        header, [(_has_columns(layout), layout.name) for layout in LAYOUTS]
    )
    return (
        deliveries.withColumn("header", csv_text.first_line("csv_text"))
        .withColumn("header", csv_text.header_names(header))
        .withColumn("layout", layout)
        .withColumn("status", status)
        .transform(compute_once, "header", "layout", "status")
    )


def _has_columns(layout: Layout) -> Callable[[Column], Column]:
    return lambda header: array_size(array_except(lit(layout.headers), header)) == 0


def build_header_report(classified_df: DataFrame) -> DataFrame:
    """Report each classified delivery's header, layout, status, and data and ragged line counts."""
    column_count = size("header")
    ragged_lines = F.filter(
        "lines", lambda line: size(csv_text.fields(line)) != column_count
    )
    return classified_df.withColumn(
        "lines", csv_text.lines(coalesce("csv_text", lit("")))
    ).select(
        "delivery_id",
        "file_name",
        array_join("header", "|").alias("header_names"),
        "layout",
        "status",
        greatest(size("lines") - 1, lit(0)).cast("long").alias("data_lines"),
        size(ragged_lines).cast("long").alias("ragged_lines"),
    )


def read_lines(classified_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode valid deliveries into one row per data line, plus a line 0 for every delivery.

    Each row has the ``keep`` columns, ``layout``, ``line_no`` and the fields of all layouts,
    trimmed and upper-cased. A field is null if it is empty, missing or not in the line's layout.
    """
    valid_lines = when(col("status") == STATUS_OK, csv_text.lines("csv_text"))
    delivery_columns = [*keep, "layout"]
    # Until the final select, each field column holds its header index, computed once per delivery.
    field_values = [
        clean(filled_or_null(try_element_at("values", field))).alias(field)
        for field in ALL_FIELDS
    ]
    return (
        classified_df.withColumns(
            {field: _position_in_header(field) for field in ALL_FIELDS}
        )
        .select(
            *delivery_columns,
            *ALL_FIELDS,
            posexplode_outer(valid_lines).alias("line_no", "line"),
        )
        .withColumn("values", csv_text.fields(col("line")))
        .select(
            *delivery_columns,
            zeroifnull("line_no").cast("long").alias("line_no"),
            *field_values,
        )
    )


@dataclass(frozen=True)
class ParsedDeliveries:
    """Deliveries parsed in a single pass and materialized, partitioned by layout.

    ``files`` has one row per delivery, with its ``status`` and a ``digest`` of its content.
    ``lines`` maps each layout to its :func:`read_lines` rows, including their delivery metadata.
    """

    files: DataFrame
    lines: Mapping[Layout, DataFrame]

    @classmethod
    def of(cls, deliveries: DataFrame) -> ParsedDeliveries:
        """Classify and parse the deliveries, and materialize the result in scratch storage."""
        derived_columns = {
            "digest": coalesce(sha2("csv_text", 256), lit("unreadable")),
            "rejected_text": when(col("status") != STATUS_OK, col("csv_text")),
        }
        file_columns = [*_DELIVERY_METADATA_COLUMNS, "status", *derived_columns]
        partition_key = when(col("line_no") > 0, col("layout")).otherwise(
            _FILES_PARTITION
        )
        lines_df = read_lines(
            classify_deliveries(deliveries).withColumns(derived_columns), file_columns
        )
        materialized_df = materialize(
            lines_df.withColumn("part", partition_key), partition_by=["part"]
        )

        def read_partition(name: str, *columns: str) -> DataFrame:
            return materialized_df.where(col("part") == name).select(*columns)

        lines = {
            layout: repartition_if_small(
                read_partition(
                    layout.name, *_DELIVERY_METADATA_COLUMNS, "line_no", *layout.fields
                )
            )
            for layout in LAYOUTS
        }
        return cls(read_partition(_FILES_PARTITION, *file_columns), lines)

    def only(self, delivery_ids: MaterializedFrame) -> ParsedDeliveries:
        """Filter to the deliveries whose ``delivery_id`` is in ``delivery_ids``."""

        def filter_by_id(df: DataFrame) -> DataFrame:
            return lookup_join(df, delivery_ids, ["delivery_id"], "left_semi")

        lines = {layout: filter_by_id(df) for layout, df in self.lines.items()}
        return ParsedDeliveries(filter_by_id(self.files), lines)

    def rejects(self) -> DataFrame:
        """Return the rejected deliveries with their full text and status."""
        rejected_df = self.files.where(col("status") != STATUS_OK)
        return rejected_df.select(
            *_DELIVERY_METADATA_COLUMNS,
            col("rejected_text").alias("csv_text"),
            "status",
        )


def _position_in_header(field: str) -> Column:
    is_required = col("layout").isin(
        [layout.name for layout in LAYOUTS if field in layout.fields]
    )
    return when(
        is_required, array_position("header", get_header_name(field)).cast("int")
    )
