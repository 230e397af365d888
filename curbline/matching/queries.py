"""Address matching queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbline.matching import directory, geocoding, rule_mining, similarity, spelling
from curbline.operators.localities import to_register_city
from curbline.sources.tables import read_table


def harmonize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the companies' variants of each address to one canonical spelling."""
    return directory.find_canonical_spellings(
        read_table(spark, data_dir, "pickup_archive")
    )


def venue_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the venue names in free-text addresses, each with its most frequent address."""
    return directory.extract_venues(
        read_table(spark, data_dir, "pickups_freetext"), "pick_up_address"
    )


def fill_missing_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing cities in the archive from pickups at the same address or street."""
    return directory.impute_cities(read_table(spark, data_dir, "pickup_archive"))


def geocode_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each archived pickup by interpolating along its block in the street register."""
    archive = read_table(spark, data_dir, "pickup_archive")
    return geocoding.geocode(archive, read_table(spark, data_dir, "street_segments"))


def hotspot_zones(
    spark: SparkSession, data_dir: str, cell_metres: int = 250, times_mean: int = 2
) -> DataFrame:
    """Cluster adjacent grid cells with high pickup counts into zones."""
    archive = read_table(spark, data_dir, "pickup_archive")
    register = read_table(spark, data_dir, "street_segments")
    return geocoding.find_hotspot_zones(
        geocoding.count_by_cell(archive, register, cell_metres), times_mean
    )


def correct_street_spelling(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Find the closest registered name for each archived street not in its city's register."""
    archive = read_table(spark, data_dir, "pickup_archive").withColumn(
        "city", to_register_city()
    )
    streets = spelling.count_by_street(archive, by_city=True)
    register = read_table(spark, data_dir, "street_segments")
    return spelling.find_nearest_registered_streets(streets, register, max_edits)


def cluster_street_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster misspelled street names transitively under a canonical name, without a register."""
    archive = read_table(spark, data_dir, "pickup_archive")
    return spelling.cluster_spellings(spelling.count_by_street(archive, by_city=True))


def resolve_street_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each archived street's current name, following rename chains and flagging cycles."""
    streets = spelling.count_by_street(
        read_table(spark, data_dir, "pickup_archive"), by_city=False
    )
    return spelling.resolve_current_names(
        streets, read_table(spark, data_dir, "street_renames")
    )


def suggest_rewrite_rules(
    spark: SparkSession, data_dir: str, min_contexts: int = 3
) -> DataFrame:
    """Mine candidate abbreviation rules from addresses that differ only in their last word."""
    return rule_mining.mine_suffix_rules(
        read_table(spark, data_dir, "pickup_archive"), min_contexts
    )


def similar_address_texts(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Link each raw free-text address to a more frequent near-duplicate."""
    feed = read_table(spark, data_dir, "pickups_freetext")
    return similarity.find_similar_texts(feed, "pick_up_address", threshold)
