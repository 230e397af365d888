"""Text rewriting with a user-defined table of ordered, guarded replacement rules.

A rule has ``rule_id``, ``step_no``, ``guard_kind``, ``guard_text``, ``find_text`` and ``new_text``.
Rules run in order of step, then ID. When the guard matches, every occurrence of ``find_text`` is
replaced with ``new_text``. The guard kinds are ``always``, ``equals``, ``starts``, ``ends`` and
``contains``; any other value disables the rule.

Every rule is evaluated in order for every row, so the rules are embedded in the query plan as
literals, avoiding a join and a shuffle. A single pass over a small rule table compiles to one
projection per rule, which runs as generated code. Otherwise each row folds over an array of rules,
which keeps the plan small regardless of the number of rules and passes. A table too large for one
array is applied in pages of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    inline_outer,
    isnotnull,
    lit,
    struct,
    when,
)

from curbline.functions.rules import (
    Replace,
    collection_literal,
    contains,
    ends,
    equals,
    starts,
)
from curbline.sources.workspace import materialize

GUARD_KINDS = {
    "always": contains,
    "equals": equals,
    "starts": starts,
    "ends": ends,
    "contains": contains,
}
RULES_PER_PAGE = 5_000

_MAX_COMPILED_RULES = 64

_PAGE_TYPE = (
    "array<struct<rule_id: long, guard_kind: string, guard_text: string, "
    "find_text: string, new_text: string>>"
)
_HITS_TYPE = "array<struct<rule_id: long, changed_text: string>>"


def _guard_matches(text: Column, rule: Column) -> Column:
    """Evaluate the rule's guard, checking ``contains`` first since every guard kind implies it."""
    guard_kind = rule["guard_kind"]
    guard_text = rule["guard_text"]
    position_matches = (
        when(guard_kind == "ends", text.endswith(guard_text))
        .when(guard_kind == "starts", text.startswith(guard_text))
        .when(guard_kind == "equals", text == guard_text)
        .otherwise(True)
    )
    return text.contains(guard_text) & position_matches


def _would_change(text: Column, rule: Column) -> Column:
    find_text = rule["find_text"]
    return (
        text.contains(find_text) & (find_text != "") & (find_text != rule["new_text"])
    )


def _apply_rule(text: Column, rule: Column) -> Column:
    return F.replace(text, rule["find_text"], rule["new_text"]).alias("text")


def _apply_and_count(state: Column, rule: Column) -> Column:
    text = state["text"]
    next_state = struct(_apply_rule(text, rule), (state["fired"] + 1).alias("fired"))
    return when(
        _would_change(text, rule) & _guard_matches(text, rule), next_state
    ).otherwise(state)


def _apply_and_record_hit(state: Column, rule: Column) -> Column:
    text = state["text"]
    changed_text = when(_would_change(text, rule), text)
    hit = struct(rule["rule_id"].alias("rule_id"), changed_text.alias("changed_text"))
    next_state = struct(
        _apply_rule(text, rule), concat(state["hits"], array(hit)).alias("hits")
    )
    return when(_guard_matches(text, rule), next_state).otherwise(state)


def _get_ordered_active_rules(rules: DataFrame) -> DataFrame:
    """Return the rules with a valid guard in execution order, with null strings set to empty.

    An ``always`` guard is expressed as a check that the text contains the empty string.
    """
    guard_text = when(col("guard_kind") == "always", "").otherwise(col("guard_text"))
    return (
        rules.withColumn("guard_text", guard_text)
        .where(col("guard_kind").isin(*GUARD_KINDS) & isnotnull("guard_text"))
        .fillna("", ["find_text", "new_text"])
        .orderBy("step_no", "rule_id")
    )


def _page_literal(rules: Iterable[Row]) -> Column:
    return collection_literal([rule.asDict() for rule in rules], _PAGE_TYPE)


def _rewrite_compiled(
    df: DataFrame, column: str, count_col: str, rules: Iterable[Row]
) -> DataFrame:
    text = col(column)
    df = df.withColumn(count_col, lit(0))
    for rule in rules:
        if rule.find_text not in ("", rule.new_text):
            should_apply = GUARD_KINDS[rule.guard_kind](rule.guard_text)(text)
            if rule.find_text not in rule.guard_text:
                should_apply &= text.contains(rule.find_text)
            replace = Replace(rule.find_text, rule.new_text)
            updates = {column: replace(text), count_col: col(count_col) + 1}
            df = df.withColumns(
                {
                    name: when(should_apply, expr).otherwise(col(name))
                    for name, expr in updates.items()
                }
            )
    return df


class Rulebook:
    """Applies a table of rewrite rules to string columns."""

    def __init__(self, rules: DataFrame, page_rules: int = RULES_PER_PAGE) -> None:
        self._rules = rules
        self._page_rules = page_rules
        self._ordered = _get_ordered_active_rules(rules)
        self._first = self._ordered.take(page_rules + 1)
        self._only_page = (
            _page_literal(self._first) if len(self._first) <= page_rules else None
        )

    def rewrite(
        self, df: DataFrame, column: str, count_col: str = "rules_fired"
    ) -> DataFrame:
        """Apply the rules to a column once, counting those that changed it in ``count_col``."""
        if len(self._first) <= min(_MAX_COMPILED_RULES, self._page_rules):
            return _rewrite_compiled(df, column, count_col, self._first)
        initial_state = struct(col(column).alias("text"), lit(0).alias("fired"))
        updates = {column: col("_state.text"), count_col: col("_state.fired")}
        return (
            self._fold(df, initial_state, _apply_and_count)
            .withColumns(updates)
            .drop("_state")
        )

    def rewrite_until_stable(
        self, df: DataFrame, column: str, max_passes: int
    ) -> DataFrame:
        """Apply the rules repeatedly until a pass changes nothing, up to ``max_passes`` times.

        Adds ``passes``, the number of passes that changed the text, and ``settled``, which is
        false if the text still changed in the last pass. Converged rows skip the remaining passes.
        """
        text = col(column)
        passes = col("passes")
        rewritten = col("_state.text")
        initial_state = struct(text.alias("text"), lit(0).alias("fired"))
        updates = {
            column: coalesce(rewritten, text),
            "passes": when(rewritten != text, passes + 1).otherwise(passes),
        }
        df = df.withColumn("passes", lit(0))
        for pass_index in range(max_passes):
            df = self._fold(
                df, when(passes == pass_index, initial_state), _apply_and_count
            )
            df = df.withColumns(updates)
        return df.withColumn("settled", passes < max_passes).drop("_state")

    def hits(self, df: DataFrame, column: str, weight: str) -> DataFrame:
        """Count, for each rule, how often its guard matched and how often it changed its input.

        ``weight`` names the column holding the number of source rows each row of ``df`` represents.
        """
        initial_state = struct(
            col(column).alias("text"), collection_literal([], _HITS_TYPE).alias("hits")
        )
        is_changed = col("changed_text").isNotNull()
        hit_counts = (
            self._fold(df, initial_state, _apply_and_record_hit)
            .select(weight, inline_outer("_state.hits"))
            .groupBy("rule_id")
            .agg(
                F.sum(weight).alias("rows_guarded"),
                F.sum(when(is_changed, col(weight))).alias("rows_changed"),
                count_distinct("changed_text").alias("texts_changed"),
            )
        )
        return (
            self._rules.select("rule_id", "step_no")
            .join(hit_counts, "rule_id", "left")
            .fillna(0)
        )

    def _fold(
        self,
        df: DataFrame,
        initial_state: Column,
        merge: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Add ``_state`` by folding ``merge`` over all rules; a null initial state stays null."""
        state = col("_state")
        df = df.withColumn("_state", initial_state)
        for page in self._pages():
            next_state = when(state.isNotNull(), aggregate(page, state, merge))
            df = df.withColumn("_state", next_state)
            if self._only_page is None:
                df = materialize(df)
        return df

    def _pages(self) -> Iterator[Column]:
        if self._only_page is not None:
            return iter([self._only_page])
        return map(
            _page_literal, batched(self._ordered.toLocalIterator(), self._page_rules)
        )
