"""Building blocks for rule tables: text predicates, replacements and first-match expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, replace, try_element_at, when

TextPredicate = Callable[[Column], Column]


def equals(*values: str) -> TextPredicate:
    """Return a predicate that matches text equal to any of the values."""
    return lambda text: text.isin(*values)


def starts(*prefixes: str) -> TextPredicate:
    """Return a predicate that matches text starting with any of the prefixes."""
    return lambda text: reduce(operator.or_, map(text.startswith, prefixes))


def ends(*suffixes: str) -> TextPredicate:
    """Return a predicate that matches text ending with any of the suffixes."""
    return lambda text: reduce(operator.or_, map(text.endswith, suffixes))


def contains(*parts: str) -> TextPredicate:
    """Return a predicate that matches text containing any of the substrings."""
    return lambda text: reduce(operator.or_, map(text.contains, parts))


def any_of(*predicates: TextPredicate) -> TextPredicate:
    """Combine predicates with logical OR."""
    return lambda text: reduce(
        operator.or_, (predicate(text) for predicate in predicates)
    )


def all_of(*predicates: TextPredicate) -> TextPredicate:
    """Combine predicates with logical AND."""
    return lambda text: reduce(
        operator.and_, (predicate(text) for predicate in predicates)
    )


@dataclass(frozen=True)
class Replace:
    """Replace every occurrence of a literal, even inside words, where the optional guard holds."""

    find: str
    new: str
    guard: TextPredicate | None = None

    def __call__(self, text: Column) -> Column:
        replaced = replace(text, lit(self.find), lit(self.new))
        if self.guard is None:
            return replaced
        return when(self.guard(text), replaced).otherwise(text)


def first_match(
    text: Column, cases: Iterable[tuple[TextPredicate, str | int]]
) -> Column:
    """Return the value of the first case whose predicate matches the text, or null.

    The resulting ``CASE`` expression has no ``ELSE`` branch, so callers can chain ``otherwise``.
    """
    (predicate, value), *remaining_cases = cases
    case_expr = when(predicate(text), value)
    for predicate, value in remaining_cases:
        case_expr = case_expr.when(predicate(text), value)
    return case_expr


def collection_literal(collection: list | dict, data_type: str) -> Column:
    """Convert a small list or dict to one array or map literal, avoiding per-entry expressions."""
    return from_json(lit(json.dumps(collection)), data_type)


def lookup_value(key: Column, mapping: Mapping[str, str | None]) -> Column:
    """Look up a key in a small mapping, returning null if it is missing."""
    return try_element_at(collection_literal(dict(mapping), "map<string, string>"), key)
