"""General-purpose string column expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substring_index,
    trim,
    try_divide,
    upper,
)

ColumnOrName = Column | str

# An explicit character class compiles to a bit set, which Java matches faster than \p{Punct}.
PUNCTUATION_PATTERN = (
    "[" + "".join(f"\\{character}" for character in string.punctuation) + "]"
)


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def clean(text: ColumnOrName) -> Column:
    """Trim spaces and convert to upper case. Tabs and non-breaking spaces are preserved."""
    return upper(trim(text))


def is_non_empty(text: ColumnOrName) -> Column:
    """Return whether the text is neither null nor empty. The result is never null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def filled_or_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def without(text: ColumnOrName, substring: str) -> Column:
    """Remove every occurrence of a literal substring."""
    return replace(text, lit(substring))


def remove_punctuation(text: ColumnOrName) -> Column:
    """Remove all ASCII punctuation, including hyphens."""
    return regexp_replace(text, PUNCTUATION_PATTERN, "")


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Replace each run of Unicode whitespace with a single space and trim the result."""
    return trim(regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def normalize_alphanumeric(text: ColumnOrName) -> Column:
    """Upper-case the text and keep only runs of A-Z and 0-9, separated by single spaces."""
    return trim(regexp_replace(upper(text), "[^A-Z0-9]+", " "))


def extract_digits(text: ColumnOrName) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def substring_after_last_space(text: ColumnOrName) -> Column:
    """Return the text after the last space, or the whole text if it has no space."""
    return substring_index(text, " ", -1)


def substring_before_last_space(text: ColumnOrName) -> Column:
    """Return the text before the last space, or an empty string if it has no space."""
    return F.left(text, length(text) - length(substring_after_last_space(text)) - 1)


def trigrams(text: ColumnOrName) -> Column:
    """Return an array of the text's distinct character trigrams."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))"), 1))


def jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two duplicate-free arrays, or null if both are empty."""
    intersection_size = size(array_intersect(left, right))
    return try_divide(intersection_size, size(left) + size(right) - intersection_size)


def extract_source(file_name: ColumnOrName) -> Column:
    """Return the source company: the file name up to the first underscore, preserving case."""
    return substring_index(file_name, "_", 1)
