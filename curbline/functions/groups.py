"""Column expressions for keys and aggregates."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    expr,
    isnull,
    length,
    lit,
    md5,
    pmod,
    struct,
    unhex,
    xxhash64,
)

from curbline.functions.text import ColumnOrName, as_column


def weighted_mode(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Aggregate to the value with the highest count, breaking ties by smallest value.

    Unlike a ranking window, this combines map-side, so a large group is never shuffled in full to
    a single task.
    """
    sort_key = struct(
        (-as_column(count)).alias("rarity"), as_column(value).alias("value")
    )
    return F.min(sort_key)["value"]


def row_hash(*columns: ColumnOrName) -> Column:
    """Return a 64-bit hash that, unlike plain ``xxhash64``, depends on which values are null."""
    return xxhash64(*[part for column in columns for part in (isnull(column), column)])


def digest(*columns: ColumnOrName) -> Column:
    """Return a 128-bit hash of a composite string key, wide enough to treat as unique."""
    return unhex(md5(concat_ws(":", *map(length, columns), *columns)))


def hash_bucket(num_buckets: int, *columns: ColumnOrName) -> Column:
    """Hash a key to a deterministic bucket number from 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")


def is_in_values(column: str, values: Iterable[int | date]) -> Column:
    """Build a SQL ``IN`` predicate for integers or dates collected to the driver.

    Avoids ``isin``, which makes one JVM call per value and fails on a mistyped year below 1000.
    """
    literals = [
        f"DATE '{value}'" if isinstance(value, date) else f"{value:d}"
        for value in values
    ]
    return expr(f"`{column}` IN ({', '.join(literals)})") if literals else lit(False)
