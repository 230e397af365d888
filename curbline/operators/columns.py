"""Generic column validation, normalization and projection utilities."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, trim

from curbline.functions.text import ColumnOrName, clean, extract_source
from curbline.records import STANDARD_COLUMNS


class ColumnError(ValueError):
    """Raised when a required input column is missing or duplicated."""


def _quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def require_columns(
    actual: Iterable[str], required: Sequence[str], input_name: str
) -> None:
    """Raise :class:`ColumnError` unless each required name appears exactly once, ignoring case."""
    counts = Counter(name.upper() for name in actual)
    missing = [name for name in required if not counts[name.upper()]]
    if missing:
        raise ColumnError(
            f"{input_name} lacks the required column(s) {', '.join(missing)}; "
            f"it has {', '.join(counts) or 'no columns'}"
        )
    duplicates = [name for name in required if counts[name.upper()] > 1]
    if duplicates:
        raise ColumnError(
            f"{input_name} has more than one column named {', '.join(duplicates)}"
        )


def normalize_headers(rows: DataFrame) -> DataFrame:
    """Trim and upper-case every column name and replace inner spaces with underscores."""
    names = [name.strip(" ").upper().replace(" ", "_") for name in rows.columns]
    require_columns(names, sorted(set(names)), "the cleaned header")
    return rows.toDF(*names)


def normalize_values(
    rows: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Cast the given columns (default: all) to trimmed, upper-case strings."""
    names = rows.columns if columns is None else columns
    return rows.withColumns(
        {name: clean(_quoted_col(name).cast("string")) for name in names}
    )


def trim_columns(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Trim spaces from the given columns (default: all string columns), preserving case."""
    if columns is None:
        columns = [name for name, data_type in rows.dtypes if data_type == "string"]
    return rows.withColumns({name: trim(_quoted_col(name)) for name in columns})


def tag_source(rows: DataFrame, file_name: ColumnOrName = "file_name") -> DataFrame:
    """Add ``source``, the company name extracted from the start of each row's file name."""
    return rows.withColumn("source", extract_source(file_name))


def add_null_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add null string columns for fields that are missing from a layout."""
    return rows.withColumns({name: lit(None).cast("string") for name in names})


def flatten_struct(rows: DataFrame, column: str) -> DataFrame:
    """Promote a struct's fields to top-level columns, replacing any columns of the same name."""
    names = rows.schema[column].dataType.fieldNames()
    flattened = rows.withColumns({name: col(column)[name] for name in names})
    return flattened if column in names else flattened.drop(column)


def standard_columns(rows: DataFrame, leading: Sequence[str] = ()) -> DataFrame:
    """Select any ``leading`` columns, followed by the five standard columns in fixed order."""
    return rows.select(*leading, *STANDARD_COLUMNS)


def compute_once(rows: DataFrame, *names: str) -> DataFrame:
    """Prevent downstream filters and joins from re-evaluating the named columns.

    Predicate pushdown inlines a projection's expressions into the filter, which duplicates a long
    rule chain for every reference. Filters on a generator's output cannot be pushed below it, so
    the columns are passed through a single-row generator that acts as an optimization barrier.
    """
    other_columns = [_quoted_col(name) for name in rows.columns if name not in names]
    generated = rows.select(*other_columns, inline(array(struct(*names))))
    return generated.select(*map(_quoted_col, rows.columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
