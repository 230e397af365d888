"""Mergeable quantile sketches with a relative error bound (DDSketch; Masson, Rim and Lee, 2019).

A sketch is a set of rows ``(keys..., bin, count)`` with geometrically growing bins. Merging sums
the counts, so it supports map-side aggregation and the result is independent of partitioning.
Values from 1e-6 to 1e9 need fewer than 1,800 bins.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, log, when

RELATIVE_ERROR = 0.01

_BIN_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_MIN_POSITIVE_VALUE = 1e-6
_ZERO_BIN = math.floor(math.log(_MIN_POSITIVE_VALUE, _BIN_GROWTH_FACTOR))


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of a column per key. Nulls are skipped, and values below 1e-6 count as 0."""
    log_bin = ceil(log(_BIN_GROWTH_FACTOR, col(value_col)))
    bin_index = when(col(value_col) >= _MIN_POSITIVE_VALUE, log_bin).otherwise(
        _ZERO_BIN
    )
    return (
        df.where(col(value_col).isNotNull())
        .groupBy(*keys, bin_index.alias("bin"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that share the given keys, for example across days or sources."""
    return sketches.groupBy(*keys, "bin").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per sketch, with its value ``count`` and a column per requested quantile."""
    window = Window.partitionBy(*keys)
    cumulative = sketches.withColumns(
        {
            "upto": F.sum("count").over(window.orderBy("bin")),
            "total": F.sum("count").over(window),
        }
    )
    bin_center = 2 * F.pow(lit(_BIN_GROWTH_FACTOR), "bin") / (_BIN_GROWTH_FACTOR + 1)
    estimate = when(col("bin") > _ZERO_BIN, bin_center).otherwise(0.0)
    return cumulative.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        *(
            F.min(when(col("upto") >= probability * col("total"), estimate)).alias(name)
            for name, probability in probabilities.items()
        ),
    )
