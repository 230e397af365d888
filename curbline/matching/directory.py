"""Choosing canonical spellings, cities and venue addresses by majority vote over pickups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    length,
    lit,
    substr,
    upper,
    when,
)

from curbline.functions.groups import weighted_mode
from curbline.functions.streets import substring_before_first_number, street_name
from curbline.functions.text import (
    is_non_empty,
    collapse_whitespace,
    without,
    remove_punctuation,
)
from curbline.operators.columns import compute_once
from curbline.operators.joins import lookup_join
from curbline.operators.localities import to_register_city
from curbline.operators.streets import standardize_words
from curbline.records import ADDRESS_COLUMNS
from curbline.sources.workspace import materialize, materialize_with_stats


def find_canonical_spellings(records: DataFrame) -> DataFrame:
    """Return each distinct address with its match key and that key's most frequent spelling.

    Addresses share a match key if they are equal after removing hyphens, standardizing words and
    mapping the city to its register name.
    """
    match_key = ["match_street", "match_city", "state"]
    addresses = materialize(
        records.where(is_non_empty("street_address"))
        .groupBy(*ADDRESS_COLUMNS)
        .agg(count("*").alias("pickups"))
        .withColumn("match_street", without("street_address", "-"))
        .withColumn("match_city", to_register_city())
        .transform(standardize_words, "match_street")
    )
    canonical_spellings = (
        addresses.groupBy(*match_key, "street_address")
        .agg(F.sum("pickups").alias("pickups"))
        .groupBy(*match_key)
        .agg(
            F.sum("pickups").alias("place_pickups"),
            weighted_mode("street_address", "pickups").alias("preferred_street"),
        )
    )
    return lookup_join(
        addresses, materialize_with_stats(canonical_spellings), match_key
    )


def extract_venues(df: DataFrame, column: str) -> DataFrame:
    """Extract venue names that precede the house number, each with its most frequent address."""
    after_venue = substr("text", length("venue") + 2)
    return (
        df.select(collapse_whitespace(remove_punctuation(upper(column))).alias("text"))
        .withColumn("venue", substring_before_first_number("text"))
        .transform(compute_once, "venue")
        .where(col("venue") != "")
        .groupBy("venue", after_venue.alias("address"))
        .agg(count("*").alias("uses"))
        .groupBy("venue")
        .agg(
            F.sum("uses").alias("pickups"),
            count("*").alias("addresses"),
            weighted_mode("address", "uses").alias("usual_address"),
            F.max("uses").alias("usual_pickups"),
        )
    )


def impute_cities(records: DataFrame) -> DataFrame:
    """Fill each missing city by majority vote, and record the city's origin in ``basis``.

    Uses the most frequent city at the same address, falling back to the most frequent on the same
    street. Records that already have a city bypass the joins.
    """
    has_city = is_non_empty("city")
    votes = materialize(
        records.where(is_non_empty("street_address"))
        .groupBy("street_address", "city")
        .agg(count("*").alias("votes"))
        .withColumn("street", street_name("street_address"))
    )

    def get_top_city_by(key: str) -> DataFrame:
        grouped = votes.where(has_city & is_non_empty(key)).groupBy(key, "city")
        city_votes = grouped.agg(F.sum("votes").alias("votes"))
        return city_votes.groupBy(key).agg(
            weighted_mode("city", "votes").alias(f"by_{key}")
        )

    missing_city = votes.where(~has_city).select("street_address", "street").distinct()
    city_lookup = lookup_join(
        missing_city, materialize_with_stats(get_top_city_by("street")), ["street"]
    ).join(get_top_city_by("street_address"), "street_address", "left")
    basis = (
        when(isnotnull("by_street_address"), "address")
        .when(isnotnull("by_street"), "street")
        .otherwise("none")
    )
    imputed = (
        lookup_join(
            records.where(~has_city),
            materialize_with_stats(city_lookup.drop("street")),
            ["street_address"],
        )
        .withColumns(
            {"city": coalesce("by_street_address", "by_street", "city"), "basis": basis}
        )
        .drop("by_street_address", "by_street")
    )
    return (
        records.where(has_city).withColumn("basis", lit("given")).unionByName(imputed)
    )
