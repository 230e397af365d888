"""Blocking address texts into families with the same digits, and partitioning them across tasks."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from curbline.functions.groups import is_in_values
from curbline.functions.text import extract_digits
from curbline.sources.workspace import materialize_with_stats

# Target characters per task. A task sorts one row of a few dozen bytes per character of input.
_TASK_CHARACTERS = 2**20
_LARGE_GROUP_CHARACTERS = 2 * _TASK_CHARACTERS

Transform = Callable[[DataFrame], DataFrame]


def blocking_key(text_column: str) -> Column:
    """Hash a text's digits into its ``family`` key. Hash collisions only co-locate families."""
    return F.hash(extract_digits(text_column)).alias("family")


@dataclass(frozen=True)
class BlockingPlan:
    """Which families are too ``large`` for one task, and how many ``tasks`` the others need."""

    large: list[int]
    tasks: int

    @classmethod
    def of(cls, texts: DataFrame, text_column: str) -> BlockingPlan:
        """Plan by family size. A family is large if it would overload a task or be a straggler."""
        characters = F.sum(length(text_column)).alias("characters")
        sizes = materialize_with_stats(
            texts.groupBy("family").agg(characters), total=F.sum("characters")
        )
        total_characters = sizes.figures["total"] or 0
        min_tasks = 2 * texts.sparkSession.sparkContext.defaultParallelism
        size_limit = min(_LARGE_GROUP_CHARACTERS, total_characters / min_tasks)
        # Safe to collect: there are fewer large families than tasks.
        large_families = [
            row.family
            for row in sizes.rows.where(col("characters") > size_limit).collect()
        ]
        return cls(
            large_families,
            max(min_tasks, math.ceil(total_characters / _TASK_CHARACTERS)),
        )

    @property
    def is_large(self) -> Column:
        """Whether a row belongs to a large ``family``."""
        return is_in_values("family", self.large)

    def apply(
        self, df: DataFrame, within_task: Transform, across_tasks: Transform
    ) -> DataFrame:
        """Apply ``within_task`` to the small families and ``across_tasks`` to the large ones.

        Small families are repartitioned by ``family`` first, so windows and aggregations in
        ``within_task`` that have ``family`` among their keys need no further shuffle.
        """
        small_result = within_task(
            df.where(~self.is_large).repartition(self.tasks, "family")
        )
        return (
            small_result.unionByName(across_tasks(df.where(self.is_large)))
            if self.large
            else small_result
        )
