"""Filter documents by an operator's keep/drop decisions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, isnull

from curbline.llm.columns import wrap_in_struct
from curbline.operators.joins import lookup_join
from curbline.sources.workspace import materialize_and_clean_up


def filter_kept_documents(
    docs: DataFrame, keys: Mapping[str, Column], evaluate: Callable[[], DataFrame]
) -> DataFrame:
    """Return the documents marked ``kept`` in the output of ``evaluate``, with all their columns.

    ``keys`` maps each join key in that output to an expression that computes it from the document's
    ``row`` struct. Only keys with rejected rows are joined, so the texts are not shuffled when there
    are few of them. If rows with the same keys have conflicting decisions, one of them is kept.
    """

    def find_rejected_keys() -> DataFrame:
        aggregations = bool_or("kept").alias("some"), bool_and("kept").alias("every")
        return evaluate().groupBy(*keys).agg(*aggregations).where(~col("every"))

    rejected_keys = materialize_and_clean_up(
        docs.sparkSession, find_rejected_keys, divided=bool_or("some")
    )
    flagged_docs = lookup_join(
        wrap_in_struct(docs).withColumns(dict(keys)), rejected_keys, list(keys)
    )
    kept_docs = flagged_docs.where(isnull("some"))
    if rejected_keys.figures["divided"]:
        kept_docs = kept_docs.unionByName(
            flagged_docs.where(col("some")).dropDuplicates(list(keys))
        )
    return kept_docs.select("row.*")
