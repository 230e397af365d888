"""Ranking and ordering operations that avoid shuffling a whole group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from curbline.operators.joins import lookup_join, null_safe_join
from curbline.sources.workspace import (
    MaterializedFrame,
    materialize,
    materialize_with_stats,
)

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in column ``rank``.

    For small ``n``, Spark's window group limit prunes each input partition before the shuffle.
    Above that optimization's threshold, an explicit per-partition ranking does the same.
    """

    def filter_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return df.withColumn(rank, row_number).where(col(rank) <= n)

    if n > int(rows.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        with_partition_id = rows.withColumn("_slice", spark_partition_id())
        rows = filter_top_n(with_partition_id, *keys, "_slice").drop("_slice", rank)
    return filter_top_n(rows, *keys)


def assign_ordered_ids(
    rows: DataFrame, order: Sequence[Column | str], id_col: str
) -> MaterializedFrame:
    """Materialize the rows with unique, non-consecutive IDs in ``id_col`` that follow ``order``.

    Unlike ``row_number`` over an unpartitioned window, this sorts in parallel.
    """
    return materialize_with_stats(
        rows.orderBy(*order).withColumn(id_col, monotonically_increasing_id())
    )


def ranked_in_order(
    rows: DataFrame, order: Sequence[Column | str], rank: str
) -> DataFrame:
    """Add a consecutive, 0-based ``rank`` without shuffling the rows into a single partition.

    The rows are range-partitioned and sorted; only the partition sizes are summed in one task.
    """
    sorted_df = materialize(
        rows.orderBy(*order).withColumns(
            {"_range": spark_partition_id(), rank: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy("_range").agg(
        count("*").alias("size"), F.min(rank).alias("first")
    )
    start_rank = F.sum("size").over(Window.orderBy("_range")) - col("size")
    offsets = materialize_with_stats(
        partition_stats.select("_range", (start_rank - col("first")).alias("_shift"))
    )
    with_offsets = lookup_join(sorted_df, offsets, ["_range"])
    return with_offsets.withColumn(rank, col(rank) + col("_shift")).drop(
        "_range", "_shift"
    )


def add_previous_value(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``value_col`` within each group as ``output_col``, like ``lag``.

    ``value_col`` must not contain nulls. The rows are range-partitioned first, so a large group
    spans many tasks. Only a group's last value in each partition is carried across partitions.
    """
    partitioned_df = rows.repartitionByRange(*keys, *order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)
    boundary_values = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(max_by(value_col, struct(*order)).alias("_last"))
        .withColumn(
            "_last", lag("_last").over(Window.partitionBy(*keys).orderBy("_range"))
        )
        .where(col("_last").isNotNull())
    )
    partition_lag = lag(value_col).over(
        Window.partitionBy(*keys, "_range").orderBy(*order)
    )
    return (
        partitioned_df.withColumn(output_col, partition_lag)
        .transform(null_safe_join, boundary_values, [*keys, "_range"], "left")
        .withColumn(output_col, coalesce(output_col, "_last"))
        .drop("_range", "_last")
    )
