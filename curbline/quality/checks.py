"""Validation checks for standard records, and checksums for reconciling loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnull, when

from curbline.functions.groups import row_hash
from curbline.functions.text import is_non_empty


class ReconciliationError(RuntimeError):
    """Raised when the rows written by a load do not reconcile with the rows read."""


def checksum(df: DataFrame) -> Row:
    """Return the row count and sum of row hashes, to detect lost, duplicated or changed rows."""
    hash_sum = F.sum(row_hash(*df.columns).cast("decimal(28)"))
    return df.agg(count("*").alias("rows"), hash_sum.alias("checksum")).first()


def failure_conditions() -> dict[str, Column]:
    """Map each check name to a non-null condition that is true when a record fails the check."""
    return {
        "bad_datetime": isnull("datetime"),
        "no_street": ~is_non_empty("street_address"),
        "no_city": ~is_non_empty("city"),
        "bad_state": isnull("state") | ~col("state").rlike(r"^[A-Z]{2}\z"),
    }


def failure_reasons() -> Column:
    """Return the comma-separated names of failed checks, or an empty string for a valid record."""
    return concat_ws(
        ",", *[when(failed, name) for name, failed in failure_conditions().items()]
    )
