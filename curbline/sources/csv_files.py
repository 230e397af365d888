"""Read feeds from, and write standard records to, CSV files with headers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    collect_set,
    concat_ws,
    elt,
    isnotnull,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    row_number,
    size,
    sort_array,
    struct,
    substring,
    trim,
    when,
    xxhash64,
)

from curbline.functions.csv_text import header_names
from curbline.functions.groups import is_in_values
from curbline.functions.text import without
from curbline.functions.times import to_utc_wall_clock
from curbline.operators.columns import ColumnError, require_columns
from curbline.operators.joins import lookup_join
from curbline.records import DELIVERY_COLUMNS, STANDARD_COLUMNS
from curbline.session import session_settings
from curbline.sources.layouts import Layout
from curbline.sources.tables import decode_path
from curbline.sources.workspace import MaterializedFrame, materialize_with_stats

# Quotes are escaped by doubling, per RFC 4180, so a backslash is an ordinary character.
_QUOTE_OPTIONS = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Disable the writer's trimming, which would strip tabs and line breaks as well as spaces.
_WRITE_OPTIONS = {
    **_QUOTE_OPTIONS,
    "header": True,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}
_SINGLE_FILE_OPTIONS = {"maxRecordsPerFile": 0}
# By default Spark sorts a task's rows by partition column before writing. This setting defers the
# sort until a task sees a second partition value, which never happens with one company per task.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


def read_feed_csv(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read a raw feed from a CSV file, folder or glob, using modification time as ``received_at``.

    Fields are read as strings and resolved per file by normalized header name, so files may have
    different column orders and extra columns. Quoted fields may contain line breaks.
    Raises :class:`ColumnError` if a required column is missing or duplicated in any file.
    """
    headers = _read_file_headers(spark, path, layout)
    if not headers.count:
        raise ColumnError(f"{path} holds no CSV file with a header")
    if invalid_file := headers.figures["unfit"]:
        require_columns(invalid_file["names"], layout.headers, invalid_file["path"])

    # Spark would apply the first file's header to every file, so read by position instead.
    positional_cols = [f"_c{position}" for position in range(headers.figures["width"])]
    metadata_cols = [
        col("_metadata.file_path").alias("path"),
        decode_path("_metadata.file_name").alias("file_name"),
        to_utc_wall_clock("_metadata.file_modification_time").alias("received_at"),
    ]
    df = _read_csv(
        spark, path, positional_cols, headers.figures["multi_line"], metadata_cols
    )
    if names := headers.figures["common_names"]:
        fields = [
            col(positional_cols[names.index(header)]) for header in layout.headers
        ]
    else:
        df = lookup_join(df, headers.select("path", "names"), ["path"])
        positions = [
            array_position("names", header).cast("int") for header in layout.headers
        ]
        fields = [elt(position, *positional_cols) for position in positions]
    return df.select(*DELIVERY_COLUMNS, *fields).toDF(*DELIVERY_COLUMNS, *layout.fields)


def _file_id() -> Column:
    return xxhash64("_metadata.file_path")


def _ends_inside_quotes(line_col: str) -> Column:
    """Check whether a line has an odd number of quotes, which indicates a multiline value."""
    quote_count = octet_length(line_col) - octet_length(without(line_col, '"'))
    return quote_count.bitwiseAND(1) == 1


def _read_csv(
    spark: SparkSession,
    path: str,
    names: Sequence[str],
    multi_line_files: Sequence[int],
    extra_cols: Sequence[Column] = (),
    **options: str | bool,
) -> DataFrame:
    """Read CSV files with headers as strings. Only ``multi_line_files`` are read unsplit."""
    schema = ", ".join(f"{name} string" for name in names)

    def scan(multi_line: bool) -> DataFrame:
        reader = spark.read.options(**_QUOTE_OPTIONS, **options)
        df = reader.csv(path, schema, header=True, multiLine=multi_line)
        # Filters on file metadata are pushed down to the file listing, so each file is read once.
        file_filter = is_in_values("_file", multi_line_files) == multi_line
        return (
            df.withColumn("_file", _file_id())
            .where(file_filter)
            .select(*names, *extra_cols)
        )

    return scan(False).unionByName(scan(True)) if multi_line_files else scan(False)


def _read_file_headers(
    spark: SparkSession, path: str, layout: Layout
) -> MaterializedFrame:
    """Read each file's normalized header names and detect multiline values in one text scan."""
    is_header_candidate = (col("_metadata.file_block_start") == 0) & col("value").rlike(
        r"[^\x00- ]"
    )
    first_lines_df = (
        spark.read.text(path)
        .select(
            col("_metadata.file_path").alias("path"),
            "value",
            when(is_header_candidate, monotonically_increasing_id()).alias("position"),
            when(_ends_inside_quotes("value"), _file_id()).alias("multi_line"),
        )
        .where(isnotnull("position") | isnotnull("multi_line"))
        .groupBy("path")
        .agg(
            min_by("value", "position").alias("line"),
            F.max("multi_line").alias("multi_line"),
        )
    )
    matched_headers = F.filter("names", lambda name: name.isin(layout.headers))
    has_invalid_header = sort_array(matched_headers) != lit(sorted(layout.headers))
    return materialize_with_stats(
        first_lines_df.select(
            "path", header_names(col("line")).alias("names"), "multi_line"
        ),
        unfit=F.min(when(has_invalid_header, struct("path", "names"))),
        common_names=when(F.min("names") == F.max("names"), F.min("names")),
        width=F.max(size("names")),
        # Safe to collect: at most one ID per file, while Spark's listing holds a full file status.
        multi_line=collect_list("multi_line"),
    )


def _output_columns() -> list[Column]:
    datetime_col, *string_cols = STANDARD_COLUMNS
    trimmed_cols = [trim(name).alias(name.upper()) for name in string_cols]
    return [col(datetime_col).alias(datetime_col.upper()), *trimmed_cols]


def write_records_csv(records: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the five standard columns to a CSV folder with headers, overwriting existing output.

    Leading and trailing spaces are trimmed. Null is written as an empty field and the empty string
    as ``""``. With ``single_file`` the rows are still cleaned in parallel, but one task writes them
    all, so it is meant for extracts rather than whole tables.
    """
    df = records.select(*_output_columns())
    writer = (
        df.repartition(1).write.options(**_SINGLE_FILE_OPTIONS)
        if single_file
        else df.write
    )
    writer.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def export_by_source(records: DataFrame, path: str, single_files: bool = True) -> None:
    """Write records as CSV partitioned by company, overwriting all existing output.

    With ``single_files`` one task writes each company's file, so the largest company is the
    bottleneck, though its rows are streamed and never held in memory. Without it there is no
    shuffle, and each folder contains up to one part file per task.
    """
    # The hash suffix avoids collisions between names differing only in case or unsafe characters.
    sanitized_name = substring(regexp_replace("source", "[^A-Za-z0-9]", ""), 1, 64)
    partition_value = concat_ws("-", sanitized_name, substring(md5("source"), 1, 16))
    df = records.select(partition_value.alias("company"), *_output_columns())
    writer = (
        _repartition_by_company(df).write.options(**_SINGLE_FILE_OPTIONS)
        if single_files
        else df.write
    )
    with session_settings(
        records.sparkSession, _CONCURRENT_WRITER_CONF if single_files else {}
    ):
        (
            writer.mode("overwrite")
            .options(partitionOverwriteMode="static", **_WRITE_OPTIONS)
            .partitionBy("company")
            .csv(path)
        )


def _repartition_by_company(df: DataFrame) -> DataFrame:
    """Assign each company its own partition, since hashing could put two large ones in one task."""
    partition_id = row_number().over(Window.orderBy("company")) - 1
    partition_ids = materialize_with_stats(
        df.select("company").distinct().withColumn("task", partition_id)
    )
    assigned_df = lookup_join(df, partition_ids, ["company"])
    return assigned_df.repartitionById(max(partition_ids.count, 1), "task").drop("task")


def read_records_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported records as five string columns, distinguishing null from ``""``.

    Files with multiline values are not splittable. A quick parallel scan identifies them, so all
    other files can be split across tasks as usual.
    """
    read_options = {"recursiveFileLookup": True, "lineSep": "\n"}
    unbalanced_lines_df = spark.read.text(path, **read_options).where(
        _ends_inside_quotes("value")
    )
    (multi_line_files,) = unbalanced_lines_df.agg(collect_set(_file_id())).first()
    # Written values are never a single space, so using it as the null marker preserves "".
    return _read_csv(
        spark, path, STANDARD_COLUMNS, multi_line_files, nullValue=" ", **read_options
    )
