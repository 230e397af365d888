"""Column expressions for parsing and standardizing street addresses.

In this module, a *number* is a space-delimited token consisting only of ASCII digits.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    split,
    transform,
    upper,
)

from curbline.functions.rules import contains, ends, first_match, lookup_value
from curbline.functions.text import ColumnOrName, as_column, collapse_whitespace

NUMBER_PATTERN = "[0-9]++(?![^ ])"
_NON_NUMBER_TOKENS_PATTERN = f"(?:(?!{NUMBER_PATTERN})[^ ]*+ )*+"

# English ordinal suffixes keyed by trailing digits. Order matters: the first match wins.
_ORDINAL_SUFFIXES = {
    "11": "TH",
    "12": "TH",
    "13": "TH",
    "1": "ST",
    "2": "ND",
    "3": "RD",
    "": "TH",
}


def ordinal_suffix(text: Column) -> Column:
    """Return the English ordinal suffix for the text's trailing digits."""
    return first_match(
        text, [(ends(ending), suffix) for ending, suffix in _ORDINAL_SUFFIXES.items()]
    )


def substring_through_number(text: ColumnOrName, position: int) -> Column:
    """Return the text through its n-th number, or an empty string if it has fewer numbers."""
    return regexp_extract(
        text, f"^(?:{_NON_NUMBER_TOKENS_PATTERN}{NUMBER_PATTERN}){{{position}}}", 0
    )


def substring_from_first_number(text: ColumnOrName) -> Column:
    """Return the text from its first number onward, or the whole text if it has no number."""
    return regexp_extract(
        text, f"(?s)^(?:{_NON_NUMBER_TOKENS_PATTERN}(?={NUMBER_PATTERN}))?(.*)", 1
    )


def substring_before_first_number(text: ColumnOrName) -> Column:
    """Return the right-trimmed text before the first number, or an empty string if it has none."""
    return rtrim(
        regexp_extract(text, f"^({_NON_NUMBER_TOKENS_PATTERN}){NUMBER_PATTERN}", 1)
    )


def find_highest_priority_marker(text: ColumnOrName, markers: Sequence[str]) -> Column:
    """Return the highest-priority marker in the text, or null. List markers lowest priority first."""
    return first_match(
        as_column(text), [(contains(marker), marker) for marker in markers[::-1]]
    )


def street_name(street_address: ColumnOrName) -> Column:
    """Strip the leading house number, which may contain hyphens, from a street address."""
    return regexp_replace(street_address, "^[0-9-]+ ", "")


def standardize_street_words(
    text: ColumnOrName,
    replacements: Mapping[str, str],
    ordinal_street_types: Sequence[str],
) -> Column:
    """Standardize street text token by token, without replacing substrings within a token.

    Upper-cases the text and removes periods and commas. ``replacements`` maps whole tokens to their
    standard form. A number directly before one of the ``ordinal_street_types`` is converted to an
    ordinal, unless it is the first token, which is treated as the house number.
    """
    tokens = split(collapse_whitespace(regexp_replace(upper(text), "[.,]", "")), " ")
    standardized_tokens = transform(
        tokens, lambda token: coalesce(lookup_value(token, replacements), token)
    )
    street_type_pattern = "|".join(map(re.escape, ordinal_street_types))
    # Whitespace is already normalized to spaces, so a tab is a safe placeholder for the suffix.
    result = regexp_replace(
        array_join(standardized_tokens, " "),
        f"( [0-9]++)(?= (?:{street_type_pattern})(?![^ ]))",
        "$1\t",
    )
    for ending, suffix in _ORDINAL_SUFFIXES.items():
        result = replace(result, lit(f"{ending}\t"), lit(ending + suffix))
    return result
