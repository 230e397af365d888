"""Transformations that apply rules defined in code to a string column."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get

from curbline.functions.rules import (
    Replace,
    TextPredicate,
    collection_literal,
    first_match,
)


def replace_in_order(
    rows: DataFrame, column: str, rules: Iterable[Replace]
) -> DataFrame:
    """Apply replacement rules to a column in order, each to the output of the previous one.

    Unguarded rules nest into one expression. A guarded rule references its input three times, so
    nesting would triple the plan size with every rule; each starts a new projection instead.
    """
    text = col(column)
    for rule in rules:
        if rule.guard is not None:
            rows = rows.withColumn(column, text)
            text = col(column)
        text = rule(text)
    return rows.withColumn(column, text)


def recode(
    rows: DataFrame, column: str, choices: Sequence[tuple[TextPredicate, str]]
) -> DataFrame:
    """Map each string to the value of its first matching predicate, keeping unmatched strings."""
    text = col(column)
    return rows.withColumn(column, first_match(text, choices).otherwise(text))


def overwrite_where(
    rows: DataFrame,
    match_col: str,
    target_cols: Sequence[str],
    choices: Sequence[tuple[TextPredicate, Sequence[str]]],
) -> DataFrame:
    """Set ``target_cols`` to the values of the first choice whose predicate matches ``match_col``.

    Unmatched rows keep their values. All target columns are updated at once, so ``match_col``
    may be one of them.
    """
    choice_index = first_match(
        col(match_col), [(predicate, i) for i, (predicate, _) in enumerate(choices)]
    )
    values_by_target = zip(*[values for _, values in choices], strict=True)
    updates = {
        target: coalesce(
            get(collection_literal(list(values), "array<string>"), "_choice"), target
        )
        for target, values in zip(target_cols, values_by_target, strict=True)
    }
    return rows.withColumn("_choice", choice_index).withColumns(updates).drop("_choice")
