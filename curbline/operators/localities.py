"""Transformations that derive a pickup's city and state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    split,
    struct,
    substring,
    trim,
    when,
)

from curbline import vocabulary
from curbline.functions.rules import first_match, lookup_value
from curbline.functions.text import (
    substring_after_last_space,
    substring_before_last_space,
)
from curbline.operators.rewriting import overwrite_where, recode

SUFFIX_LENGTH = 3


def to_register_city(column: str = "city") -> Column:
    """Map a city to the name used in the street register."""
    city = col(column)
    return first_match(city, vocabulary.REGISTER_CITIES).otherwise(city)


def borough_from_state_code(rows: DataFrame) -> DataFrame:
    """Where ``state`` holds a borough code, set ``city`` to the borough and correct ``state``."""
    return overwrite_where(
        rows, "state", ("city", "state"), vocabulary.STATE_BOROUGH_CODES
    )


def parse_city_state(column: str) -> Column:
    """Split a locality at its last space into a struct of ``city`` and ``state``.

    A single word is treated as the city, and the state is set to a single space.
    """
    text = col(column)
    is_single_word = ~text.contains(" ")
    return struct(
        when(is_single_word, text)
        .otherwise(substring_before_last_space(text))
        .alias("city"),
        when(is_single_word, " ")
        .otherwise(substring_after_last_space(text))
        .alias("state"),
    )


def split_city_state(rows: DataFrame, column: str) -> DataFrame:
    """Add ``city`` and ``state`` from a locality such as ``PALISADES PARK NJ``."""
    parts = parse_city_state(column)
    return rows.withColumns({"city": parts["city"], "state": parts["state"]})


def locality_suffix(column: str) -> Column:
    """Return the trailing characters of a one-line address, used to infer its locality."""
    return substring(column, -SUFFIX_LENGTH, SUFFIX_LENGTH)


def city_from_suffix(suffix: Column) -> Column:
    """Look up the city for an address suffix, returning null if the suffix is unknown."""
    return lookup_value(
        suffix, {key: city for key, (city, _) in vocabulary.SUFFIX_LOCALITIES.items()}
    )


def state_from_suffix(suffix: Column) -> Column:
    """Look up the state for an address suffix, falling back to the trimmed suffix if unknown."""
    state_by_suffix = {
        key: state for key, (_, state) in vocabulary.SUFFIX_LOCALITIES.items()
    }
    return coalesce(lookup_value(suffix, state_by_suffix), trim(suffix))


def locality_from_suffix(rows: DataFrame, column: str) -> DataFrame:
    """Add ``city`` and ``state`` derived from the suffix of a one-line address."""
    suffix = col("_suffix")
    return (
        rows.withColumn("_suffix", locality_suffix(column))
        .withColumns(
            {"city": city_from_suffix(suffix), "state": state_from_suffix(suffix)}
        )
        .drop("_suffix")
    )


def split_comma_locality(rows: DataFrame, column: str) -> DataFrame:
    """Add ``city`` and ``state`` from a locality that contains a borough name or a comma.

    If it contains neither, the whole text is the city and the state is null.
    """
    locality = col(column)
    parts = split(
        first_match(locality, vocabulary.COMMA_LOCALITIES).otherwise(locality), ","
    )
    return (
        rows.withColumn("_parts", parts)
        .withColumns({"city": trim(get("_parts", 0)), "state": trim(get("_parts", 1))})
        .drop("_parts")
        .transform(recode, "state", vocabulary.COMMA_REGION_STATES)
    )
