"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(name), lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a text, using ASCII whitespace as the delimiter."""
    return regexp_count(text, lit(r"\S+")).cast("long")


def nulls_last_key(value: Column) -> Column:
    """Return a struct sort key that orders nulls last. Its ``value`` field holds the input."""
    return struct(value.isNull().alias("missing"), value.alias("value"))


def quote_columns(names: Iterable[str]) -> list[Column]:
    """Return columns by their literal names, quoted so that they may contain dots or backticks."""
    return [col("`" + name.replace("`", "``") + "`") for name in names]


def wrap_in_struct(df: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return df.select(struct(*quote_columns(df.columns)).alias("row"))
