"""Deterministic, seeded random sampling.

Each row's random value is a hash of the seed, the row and its ``position``, which can be any
expression that distinguishes duplicate rows, such as ``sources.tables.row_position()``. Unlike
``rand``, this is stable across task retries and cluster sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit, shiftrightunsigned, xxhash64

from curbline.operators.joins import null_safe_join
from curbline.operators.ranking import top_n_per_group

_FRACTION_BITS = 53


def _draw(df: DataFrame, position: Column, seed: int) -> Column:
    """Return a deterministic, uniformly distributed value in [0, 1) for each row."""
    row_hash = xxhash64(lit(seed), position, *df.columns)
    return shiftrightunsigned(row_hash, 64 - _FRACTION_BITS) / float(2**_FRACTION_BITS)


def mark_sample(
    df: DataFrame, position: Column, fraction: float, seed: int
) -> DataFrame:
    """Add an ``in_sample`` flag, true for each row independently with probability ``fraction``."""
    return df.withColumn("in_sample", _draw(df, position, seed) < fraction)


def filter_sampled_rows(df: DataFrame) -> DataFrame:
    """Keep the rows flagged by :func:`mark_sample` and drop the flag column."""
    return df.where("in_sample").drop("in_sample")


def stratified_sample(
    df: DataFrame, position: Column, strata: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum without replacement, and add ``stratum_rows``."""
    with_random_value = df.withColumn("_draw", _draw(df, position, seed))
    sample_df = top_n_per_group(
        with_random_value, strata, ["_draw"], sample_size, "_rank"
    ).drop("_draw", "_rank")
    stratum_counts = df.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    return null_safe_join(sample_df, stratum_counts, strata)
