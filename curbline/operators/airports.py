"""Transformations that replace airport codes with the airport's address.

Each takes a mapping from a feed-specific spelling to a key of ``vocabulary.AIRPORTS``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame

from curbline.functions.rules import (
    Replace,
    TextPredicate,
    contains,
    equals,
    first_match,
    starts,
)
from curbline.operators.rewriting import overwrite_where, recode, replace_in_order
from curbline.records import ADDRESS_COLUMNS
from curbline.vocabulary import (
    AIRPORT_CODES,
    AIRPORT_KEYWORDS,
    AIRPORT_PREFIXES,
    AIRPORTS,
    Place,
)


def _resolve_airport_places(spellings: Mapping[str, str]) -> list[tuple[str, Place]]:
    return [(spelling, AIRPORTS[airport]) for spelling, airport in spellings.items()]


def match_airport(
    text: Column,
    make_predicate: Callable[[str], TextPredicate],
    spellings: Mapping[str, str],
) -> Column:
    """Return the airport code of the first spelling whose predicate matches the text, or null."""
    return first_match(
        text, [(make_predicate(spelling), code) for spelling, code in spellings.items()]
    )


def airport_by_prefix(
    rows: DataFrame, column: str, spellings: Mapping[str, str] = AIRPORT_PREFIXES
) -> DataFrame:
    """Overwrite street address, city and state where the column starts with an airport code."""
    rules = [
        (starts(prefix), place) for prefix, place in _resolve_airport_places(spellings)
    ]
    return overwrite_where(rows, column, ADDRESS_COLUMNS, rules)


def airport_by_keyword(
    rows: DataFrame, column: str, spellings: Mapping[str, str] = AIRPORT_KEYWORDS
) -> DataFrame:
    """Replace a one-line address containing an airport keyword with that airport's address."""
    rules = [
        (contains(keyword), f"{place.street_address} {place.city}, {place.state}")
        for keyword, place in _resolve_airport_places(spellings)
    ]
    return recode(rows, column, rules)


def airport_by_code(
    rows: DataFrame, column: str, spellings: Mapping[str, str] = AIRPORT_CODES
) -> DataFrame:
    """Resolve airport codes in a locality column.

    A locality that exactly matches a code sets ``street_address``. A code anywhere in the locality,
    even inside a town name, is replaced with the airport's city and state.
    """
    places = _resolve_airport_places(spellings)
    street_rules = [(equals(code), [place.street_address]) for code, place in places]
    locality_rules = [
        Replace(code, f"{place.city} {place.state}") for code, place in places
    ]
    with_street = overwrite_where(rows, column, ["street_address"], street_rules)
    return replace_in_order(with_street, column, locality_rules)
