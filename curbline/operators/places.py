"""Resolve user-defined place codes, such as hotels and piers, against a lookup table of any size.

The place table has a unique ``code`` with ``place_name``, ``street_address``, ``city`` and
``state``. The joins never duplicate feed rows, and only shuffle them if the table is too large to
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    max_by,
    min_by,
    posexplode,
    split,
    struct,
    substring,
    when,
)

from curbline.functions.text import normalize_alphanumeric, is_non_empty
from curbline.operators.joins import fits_broadcast, lookup_join
from curbline.records import ADDRESS_COLUMNS
from curbline.sources.workspace import MaterializedFrame, materialize_with_stats

# Up to this many codes are inlined into the query plan as a hash set instead of being joined.
_MAX_INLINE_CODES = 10_000


def resolve_places_by_prefix(
    rows: DataFrame, column: str, places: DataFrame
) -> DataFrame:
    """Add the longest ``code`` that the column starts with, and apply that place's address.

    Unmatched rows keep their street address, city and state. Each distinct prefix of the column is
    truncated to every code length, which turns the longest-prefix match into an equi-join.
    """
    codes = materialize_with_stats(
        places.where(is_non_empty("code")).select(
            "code", struct(*ADDRESS_COLUMNS).alias("_place")
        ),
        lengths=collect_set(F.length("code")),
    )
    code_lengths = sorted(codes.figures["lengths"]) or [1]
    with_prefix = rows.withColumn("_opening", substring(column, 1, code_lengths[-1]))
    prefixes = array(*[substring("_opening", 1, length) for length in code_lengths])
    candidates = (
        with_prefix.select("_opening").distinct().withColumn("code", explode(prefixes))
    )
    longest_matches = (
        lookup_join(candidates, codes, ["code"], "inner")
        .groupBy("_opening")
        .agg(
            *[max_by(name, F.length("code")).alias(name) for name in ("code", "_place")]
        )
    )
    is_matched = col("code").isNotNull()
    address_updates = {
        name: when(is_matched, col("_place")[name]).otherwise(col(name))
        for name in ADDRESS_COLUMNS
    }
    resolved = lookup_join(
        with_prefix, materialize_with_stats(longest_matches), ["_opening"]
    )
    return resolved.withColumns(address_updates).drop("_opening", "_place")


def places_by_keyword(rows: DataFrame, column: str, places: DataFrame) -> DataFrame:
    """Join the place for the first word in the column that is a code, and add ``codes_found``.

    Words are runs of A-Z and 0-9 in the upper-cased text; a code inside a longer word does not
    match. Rows without a code get null place columns.
    """
    codes = materialize_with_stats(places.where(col("code").rlike(r"^[A-Z0-9]+\z")))
    can_inline = codes.count <= _MAX_INLINE_CODES and fits_broadcast(codes)
    with_code = (_match_codes_by_set if can_inline else _match_codes_by_join)(
        rows, column, codes
    )
    return lookup_join(with_code, codes, ["code"]).fillna(0, ["codes_found"])


def _words(column: str) -> Column:
    return split(normalize_alphanumeric(column), " ")


def _match_codes_by_set(
    rows: DataFrame, column: str, codes: MaterializedFrame
) -> DataFrame:
    # Codes are alphanumeric, so they are safe to use as SQL literals without escaping.
    code_literals = (
        ", ".join(f"'{code}'" for (code,) in codes.rows.select("code").collect())
        or "NULL"
    )
    matched_codes = expr(
        f"array_distinct(filter(_words, word -> word IN ({code_literals})))"
    )
    return (
        rows.withColumn("_words", _words(column))
        .withColumn("_words", matched_codes)
        .withColumns({"code": get("_words", 0), "codes_found": array_size("_words")})
        .drop("_words")
    )


def _match_codes_by_join(
    rows: DataFrame, column: str, codes: MaterializedFrame
) -> DataFrame:
    words = posexplode(array_distinct(_words(column))).alias("position", "code")
    candidates = rows.select(column).distinct().select(column, words)
    matches = (
        lookup_join(candidates, codes.select("code"), ["code"], "left_semi")
        .groupBy(column)
        .agg(min_by("code", "position").alias("code"), count("*").alias("codes_found"))
        .withColumn("codes_found", col("codes_found").cast("int"))
    )
    return lookup_join(rows, materialize_with_stats(matches), [column])
