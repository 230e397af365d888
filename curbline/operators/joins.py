"""Broadcast and salted joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from curbline.functions.groups import is_in_values, row_hash
from curbline.sources.workspace import MaterializedFrame

BROADCAST_BYTES_CONF = "spark.curbline.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_MAX_SALTS = 1024


def fits_broadcast(table: MaterializedFrame) -> bool:
    """Return whether the table's measured size is within the session's broadcast threshold."""
    threshold = table.rows.sparkSession.conf.get(
        BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)
    )
    return table.size <= int(threshold)


def lookup_join(
    rows: DataFrame,
    lookup: MaterializedFrame,
    keys: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join rows to a lookup table of any size, using null-safe key equality.

    A lookup within the broadcast threshold is broadcast, which avoids shuffling ``rows``.
    Otherwise this falls back to :func:`salted_join`. ``how`` is ``left``, ``inner``, ``left_semi``
    or ``left_anti``.
    """
    if fits_broadcast(lookup):
        return null_safe_join(rows, broadcast(lookup.rows), keys, how)
    return salted_join(rows, lookup.rows, keys, how, keys_from)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys and replicating their lookup rows across all tasks.

    Detecting hot keys requires a scan of ``rows``. If they are expensive to compute, e.g. after an
    earlier join, pass a materialized DataFrame with a similar key distribution as ``keys_from``.

    The salt is derived from the row's input partition ID. Unlike a row hash it separates duplicate
    rows, and unlike a random number it is stable across task retries.
    """
    num_salts = min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SALTS
    )
    # Cast to string so a key hashes the same on both sides, even if one is int and the other long.
    key_hash = row_hash(*(col(name).cast("string") for name in keys))
    hot_keys = _find_hot_keys(
        rows if keys_from is None else keys_from, key_hash, num_salts
    )
    rows, lookup = (side.withColumn("_key", key_hash) for side in (rows, lookup))
    num_replicas = when(is_in_values("_key", hot_keys), num_salts).otherwise(1)
    rows = rows.withColumn("_salt", spark_partition_id() % num_replicas).drop("_key")
    lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_replicas - 1))
    ).drop("_key")
    return null_safe_join(rows, lookup, [*keys, "_salt"], how).drop("_salt")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def _find_hot_keys(rows: DataFrame, key: Column, num_tasks: int) -> list[int]:
    """Return the keys with over ``1 / num_tasks`` of the rows (fewer than ``num_tasks`` keys)."""
    total_rows, top_keys = (
        rows.select(key.alias("key"))
        .agg(F.count("*"), expr(f"approx_top_k(key, {num_tasks}, {16 * num_tasks})"))
        .first()
    )
    return [item for item, count in top_keys or [] if count * num_tasks > total_rows]
