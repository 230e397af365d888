"""Transformations that parse a one-line address: ``[venue] [house] street [district,] locality``.

All of them expect trimmed, upper-cased text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    left,
    lit,
    nullif,
    position,
    regexp_replace,
    substr,
    substring,
    substring_index,
    when,
)

from curbline.functions.streets import (
    substring_from_first_number,
    find_highest_priority_marker,
)
from curbline.functions.text import (
    PUNCTUATION_PATTERN,
    is_non_empty,
    collapse_whitespace,
    remove_punctuation,
)
from curbline.vocabulary import STREET_END_MARKERS


def strip_punctuation(rows: DataFrame, column: str) -> DataFrame:
    """Remove ASCII punctuation from the column, so ``37-10`` becomes ``3710``."""
    return rows.withColumn(column, remove_punctuation(column))


def find_street_end(
    rows: DataFrame, column: str, markers: Sequence[str] = STREET_END_MARKERS
) -> DataFrame:
    """Add ``street_end``, the 1-based position of the street's last character.

    The street ends with the first occurrence of the highest-priority marker present, regardless of
    where lower-priority markers appear. Without a marker it extends to the end of the text.
    """
    marker_end = position("_marker", column) + F.length("_marker") - 1
    return (
        rows.withColumn("_marker", find_highest_priority_marker(column, markers))
        .withColumn("street_end", coalesce(marker_end, F.length(column)))
        .drop("_marker")
    )


def drop_venue_prefix(rows: DataFrame, column: str) -> DataFrame:
    """Collapse whitespace in the column and drop the words before its first number, if any."""
    return rows.withColumn(
        column, substring_from_first_number(collapse_whitespace(column))
    )


def infer_city(rows: DataFrame, column: str) -> DataFrame:
    """Fill a missing ``city`` with the text between ``street_end`` and a two-character ``state``.

    The city excludes the character preceding the state's first occurrence, even if that occurrence
    is inside the city name, and is not trimmed. If the text starts with the state, the city extends
    to all but the last character; if the state is not found, to all but the last two.
    """
    state_pos = col("_state_at")
    length = F.length(column)
    street_end = col("street_end")
    city_end = when(state_pos > 1, state_pos - 2).otherwise(length - 2 + state_pos)
    inferred_city = substring(
        column, street_end + 1, greatest(city_end - street_end, lit(0))
    )
    can_infer = ~is_non_empty("city") & (F.length("state") == 2)
    return (
        rows.withColumn("_state_at", when(can_infer, position("state", column)))
        .withColumn(
            "city", when(state_pos.isNotNull(), inferred_city).otherwise(col("city"))
        )
        .drop("_state_at")
    )


def extract_street(rows: DataFrame, column: str) -> DataFrame:
    """Add ``street_address`` and ``street_end``, and strip punctuation from the input column."""
    return (
        strip_punctuation(rows, column)
        .transform(find_street_end, column)
        .transform(_truncate_to_street, column)
    )


def parse_address(rows: DataFrame, column: str) -> DataFrame:
    """Add ``street_address`` and fill a missing ``city``. Requires ``city`` and ``state``."""
    return extract_street(rows, column).transform(infer_city, column).drop("street_end")


def split_street_locality(rows: DataFrame, column: str) -> DataFrame:
    """Add ``street_address`` and ``city_state``, the untrimmed text that follows the street.

    Punctuation is removed, except for the comma in a trailing ``, NY``. If nothing follows the
    street marker, the locality is the last word, or the last two if that comma is present.
    """
    text = col(column)
    length = F.length(column)
    street_end = col("street_end")
    split_pos = when(street_end < length, street_end).otherwise(
        _length_before_locality(text)
    )
    return (
        rows.withColumn(
            column, regexp_replace(text, rf"(?s)(?!,...\z){PUNCTUATION_PATTERN}", "")
        )
        .transform(find_street_end, column)
        .withColumn("street_end", split_pos)
        .transform(_truncate_to_street, column)
        .withColumn("city_state", substr(text, street_end + 1))
        .drop("street_end")
    )


def _truncate_to_street(rows: DataFrame, column: str) -> DataFrame:
    with_street = rows.withColumn("street_address", left(column, "street_end"))
    return drop_venue_prefix(with_street, "street_address")


def _length_before_locality(text: Column) -> Column:
    """Count characters before the space preceding the locality; length - 1 if there is no space."""
    locality = when(text.contains(","), substring_index(text, " ", -2)).otherwise(
        substring_index(text, " ", -1)
    )
    separator_pos = F.length(text) - F.length(locality)
    return coalesce(nullif(separator_pos, lit(0)), F.length(text)) - 1
