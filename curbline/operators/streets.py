"""Transformations that standardize street text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    get,
    length,
    substr,
    transform,
    when,
)

from curbline import vocabulary
from curbline.functions.streets import (
    ordinal_suffix,
    standardize_street_words,
    substring_through_number,
)
from curbline.operators.rewriting import replace_in_order


def make_ordinal(rows: DataFrame, column: str, position: int) -> DataFrame:
    """Add an ordinal suffix to the n-th number in a string: ``E 21 ST`` becomes ``E 21ST ST``.

    Use position 1 for a street name alone and 2 when a house number comes first. Spacing is
    preserved, and strings with fewer numbers are unchanged.
    """
    text = col(column)

    def insert_suffix(prefix: Column) -> Column:
        with_suffix = concat(
            prefix, ordinal_suffix(prefix), substr(text, length(prefix) + 1)
        )
        return when(prefix != "", with_suffix).otherwise(text)

    # Binding the match to a lambda variable evaluates it only once. It also splits the free-text
    # rules before and after this step into two generated methods. A single method would exceed
    # the JVM's 8,000-byte JIT compilation limit and run at little more than half the speed.
    prefix_array = array(substring_through_number(text, position))
    return rows.withColumn(column, get(transform(prefix_array, insert_suffix), 0))


def abbreviate_address(rows: DataFrame, column: str) -> DataFrame:
    """Abbreviate the street types in a single-line address and make its street number ordinal."""
    abbreviated_df = replace_in_order(
        rows, column, vocabulary.STREET_TYPE_ABBREVIATIONS
    )
    return make_ordinal(abbreviated_df, column, position=2)


def compose_address(rows: DataFrame, house: str, street: str) -> DataFrame:
    """Add ``street_address`` by joining house number and street with a space, skipping nulls."""
    return rows.withColumn("street_address", concat_ws(" ", house, street))


def standardize_words(
    rows: DataFrame, column: str, words: Mapping[str, str] = vocabulary.STREET_WORDS
) -> DataFrame:
    """Standardize street text by matching whole words, so ``SIXMERE RD`` is unchanged."""
    return rows.withColumn(
        column,
        standardize_street_words(column, words, vocabulary.NUMBERED_STREET_TYPES),
    )
