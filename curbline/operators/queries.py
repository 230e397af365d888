"""Queries that run individual cleaning steps on the feed tables in a data directory.

Most return the raw value next to the result, so a rule can be inspected before relying on it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, left, trim

from curbline import vocabulary
from curbline.functions import times
from curbline.functions.rules import (
    Replace,
    all_of,
    any_of,
    contains,
    ends,
    equals,
    starts,
)
from curbline.functions.text import clean
from curbline.operators import (
    addresses,
    airports,
    columns,
    localities,
    places,
    sampling,
    streets,
)
from curbline.operators.rewriting import overwrite_where, recode, replace_in_order
from curbline.operators.rulebook import Rulebook
from curbline.operators.times import combine_datetime
from curbline.records import ADDRESS_COLUMNS
from curbline.sources.layouts import CITYSTATE, FIELDED, FREETEXT, Layout
from curbline.sources.tables import read_table, row_position, repartition_if_small
from curbline.sources.workspace import scratch_path

DEFAULT_SAMPLE_FRACTION = 0.0008


def _read_with_clean_copy(
    spark: SparkSession, data_dir: str, layout: Layout, raw_col: str, clean_col: str
) -> DataFrame:
    """Read one raw feed column along with a trimmed, upper-cased copy to transform."""
    return read_table(spark, data_dir, layout.table).select(
        raw_col, clean(raw_col).alias(clean_col)
    )


def _read_freetext_addresses(
    spark: SparkSession, data_dir: str, clean_col: str
) -> DataFrame:
    return _read_with_clean_copy(
        spark, data_dir, FREETEXT, "pick_up_address", clean_col
    )


def _read_and_rewrite(
    spark: SparkSession,
    data_dir: str,
    layout: Layout,
    raw_col: str,
    rules: Iterable[Replace],
) -> DataFrame:
    df = _read_with_clean_copy(spark, data_dir, layout, raw_col, "rewritten")
    return replace_in_order(df, "rewritten", rules)


def _read_fielded_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fielded feed as standard address columns plus ``state_text``, applying no rules."""
    return (
        read_table(spark, data_dir, FIELDED.table)
        .transform(columns.normalize_values, FIELDED.address_fields)
        .transform(streets.compose_address, "address", "street")
        .withColumns({"city": col("pu_from"), "state_text": col("state")})
        .select("state_text", *ADDRESS_COLUMNS)
    )


def _count_street_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each distinct cleaned street in the city-state feed."""
    raw_df = read_table(spark, data_dir, CITYSTATE.table)
    street_counts = (
        raw_df.where(isnotnull("street_address"))
        .groupBy(clean("street_address").alias("street_text"))
        .agg(count("*").alias("row_count"))
    )
    return repartition_if_small(street_counts, read_from=raw_df)


def _load_rulebook(spark: SparkSession, data_dir: str) -> Rulebook:
    return Rulebook(read_table(spark, data_dir, "rewrite_rules"))


# Columns


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and upper-case the column names of the city-state feed."""
    return columns.normalize_headers(read_table(spark, data_dir, CITYSTATE.table))


def normalize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and upper-case every field of the fielded feed."""
    raw_df = read_table(spark, data_dir, FIELDED.table)
    return columns.normalize_values(raw_df.select(*FIELDED.fields))


def trim_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the values of the city-state feed, preserving case."""
    return columns.trim_columns(read_table(spark, data_dir, CITYSTATE.table))


def tag_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the source company of each free-text row from its file name."""
    return columns.tag_source(
        read_table(spark, data_dir, FREETEXT.table).select("file_name")
    )


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the fielded feed's ``pu_from`` column to the standard name ``city``."""
    return read_table(spark, data_dir, FIELDED.table).withColumnRenamed(
        "pu_from", "city"
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the city-state feed's date and time strings with a single ``datetime`` column."""
    raw_df = read_table(spark, data_dir, CITYSTATE.table)
    return combine_datetime(raw_df, times.US_DATE, times.TIME_24H).drop(
        "pickup_date", "pickup_time"
    )


def null_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a null ``city`` column to the free-text feed, whose layout has none."""
    return columns.add_null_columns(read_table(spark, data_dir, FREETEXT.table), "city")


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the city-state feed's locality and flatten its two fields into top-level columns."""
    return (
        read_table(spark, data_dir, CITYSTATE.table)
        .transform(columns.normalize_values, ["city_state"])
        .withColumn("city_state", localities.parse_city_state("city_state"))
        .transform(columns.flatten_struct, "city_state")
    )


def canonical_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the fielded feed onto the five standard columns, in order, applying no rules."""
    return (
        read_table(spark, data_dir, FIELDED.table)
        .withColumnRenamed("pu_from", "city")
        .transform(columns.tag_source)
        .transform(streets.compose_address, "address", "street")
        .transform(combine_datetime, times.DOTTED_DATE, times.TIME_24H)
        .transform(columns.standard_columns)
    )


def conditional_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map borough name variants in the archive to a canonical name and set their state to NY."""
    borough_rules = [
        (any_of(equals("MANHATTAN"), starts("NEW YORK")), ("MANHATTAN", "NY")),
        (all_of(starts("STATEN"), ends("ISLAND")), ("STATEN ISLAND", "NY")),
        *[
            (contains(borough), (borough, "NY"))
            for borough in ("BRONX", "BROOKLYN", "QUEENS")
        ],
    ]
    archive_df = read_table(spark, data_dir, "pickup_archive")
    return overwrite_where(archive_df, "city", ("city", "state"), borough_rules)


# Dates and times


def parse_date_dotted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fielded feed's ``2024.03.07``-style date strings."""
    day = times.parse_date(trim("pickup_date"), times.DOTTED_DATE)
    return read_table(spark, data_dir, FIELDED.table).select(
        "pickup_date", day.alias("pickup_day")
    )


def parse_date_us(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the free-text feed's ``3/7/2024``-style date strings."""
    day = times.parse_date(trim("pickup_date"), times.US_DATE).alias("pickup_day")
    return read_table(spark, data_dir, FREETEXT.table).select("pickup_date", day)


def combine_datetime_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the fielded feed's dates and 24-hour times into local timestamps."""
    raw_df = read_table(spark, data_dir, FIELDED.table).select(
        "pickup_date", "pickup_time"
    )
    return combine_datetime(raw_df, times.DOTTED_DATE, times.TIME_24H)


def combine_datetime_12h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the free-text feed's dates and AM/PM times into local timestamps."""
    raw_df = read_table(spark, data_dir, FREETEXT.table).select(
        "pickup_date", "pickup_time"
    )
    return combine_datetime(raw_df, times.US_DATE, times.TIME_12H)


# Street text


def remove_commas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove commas from the fielded feed's streets."""
    return _read_and_rewrite(
        spark, data_dir, FIELDED, "street", [vocabulary.COMMA_REMOVAL]
    )


def words_to_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert number words to digits in the fielded feed's streets."""
    return _read_and_rewrite(
        spark, data_dir, FIELDED, "street", vocabulary.WORDS_TO_DIGITS
    )


def words_to_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert number words to ordinals in the city-state feed's streets."""
    return _read_and_rewrite(
        spark, data_dir, CITYSTATE, "street_address", vocabulary.WORDS_TO_ORDINALS
    )


def expand_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand CORP, HY and BL to their standard forms in the fielded feed's streets."""
    return _read_and_rewrite(
        spark, data_dir, FIELDED, "street", vocabulary.TOKEN_EXPANSIONS
    )


def expand_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand HY, BL and PZ to their standard forms in the city-state feed's streets."""
    return _read_and_rewrite(
        spark, data_dir, CITYSTATE, "street_address", vocabulary.SUFFIX_EXPANSIONS
    )


def expand_plaza(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the plaza abbreviation PZ to PLZ in the fielded feed's streets."""
    df = _read_with_clean_copy(spark, data_dir, FIELDED, "street", "expanded")
    return replace_in_order(df, "expanded", [vocabulary.PLAZA_EXPANSION])


def abbreviate_street_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abbreviate street types and make the street number ordinal in free-text addresses."""
    return streets.abbreviate_address(
        _read_freetext_addresses(spark, data_dir, "rewritten"), "rewritten"
    )


def ordinal_first_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an ordinal suffix to the first number in each of the fielded feed's streets."""
    df = _read_with_clean_copy(spark, data_dir, FIELDED, "street", "rewritten")
    return streets.make_ordinal(df, "rewritten", position=1)


def ordinal_second_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an ordinal suffix to the number after the house number in free-text addresses."""
    return streets.make_ordinal(
        _read_freetext_addresses(spark, data_dir, "rewritten"), "rewritten", position=2
    )


def compose_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the fielded feed's cleaned house numbers and streets into street addresses."""
    raw_df = read_table(spark, data_dir, FIELDED.table).select("address", "street")
    return streets.compose_address(
        columns.normalize_values(raw_df), "address", "street"
    )


def whole_word_street_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the city-state feed's streets, matching whole words rather than substrings."""
    df = _read_with_clean_copy(spark, data_dir, CITYSTATE, "street_address", "cleaned")
    return streets.standardize_words(df, "cleaned")


# Single-line addresses


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove ASCII punctuation from free-text addresses."""
    return addresses.strip_punctuation(
        _read_freetext_addresses(spark, data_dir, "rewritten"), "rewritten"
    )


def cut_at_street_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip punctuation from free-text addresses and truncate them at the end of the street."""
    df = addresses.strip_punctuation(
        _read_freetext_addresses(spark, data_dir, "text"), "text"
    )
    street = left("text", "street_end").alias("street_text")
    return addresses.find_street_end(df, "text").select("pick_up_address", street)


def drop_venue_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the text before the house number from free-text addresses."""
    return addresses.drop_venue_prefix(
        _read_freetext_addresses(spark, data_dir, "rewritten"), "rewritten"
    )


def extract_street_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the house number and street from free-text addresses, dropping venue and locality."""
    df = addresses.extract_street(
        _read_freetext_addresses(spark, data_dir, "text"), "text"
    )
    return df.select("pick_up_address", "street_address")


def infer_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each free-text address's city from its suffix, or else the text after the street."""
    return parse_address(spark, data_dir).select("pick_up_address", "city")


def parse_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-text addresses into street address, city and state without rewriting them."""
    df = localities.locality_from_suffix(
        _read_freetext_addresses(spark, data_dir, "text"), "text"
    )
    return addresses.parse_address(df, "text").select(
        "pick_up_address", *ADDRESS_COLUMNS
    )


def split_street_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each free-text address into its street and the trailing locality."""
    return addresses.split_street_locality(
        _read_freetext_addresses(spark, data_dir, "text"), "text"
    ).drop("text")


# Cities and states


def city_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace city aliases in the fielded feed with their canonical names."""
    df = _read_with_clean_copy(spark, data_dir, FIELDED, "pu_from", "city")
    return recode(df, "city", vocabulary.CITY_ALIASES)


def borough_from_state_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the fielded feed's city and state where the state column holds a borough code."""
    df = localities.borough_from_state_code(_read_fielded_addresses(spark, data_dir))
    return df.select("state_text", "city", "state")


def resolve_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand borough codes in the city-state feed's localities."""
    df = _read_with_clean_copy(spark, data_dir, CITYSTATE, "city_state", "rewritten")
    return recode(df, "rewritten", vocabulary.BOROUGH_LOCALITIES)


def split_city_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the city-state feed's localities on the last space."""
    df = _read_with_clean_copy(spark, data_dir, CITYSTATE, "city_state", "text")
    return localities.split_city_state(df, "text").drop("text")


def region_to_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map region codes in the city-state feed to their states."""
    df = split_city_state(spark, data_dir).drop("city")
    return recode(df, "state", vocabulary.REGION_STATES)


def locality_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the three-character suffix used to look up each free-text address's locality."""
    suffix = localities.locality_suffix("suffix")
    return _read_freetext_addresses(spark, data_dir, "suffix").withColumn(
        "suffix", suffix
    )


def suffix_to_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the suffix of each free-text address to a city."""
    city = localities.city_from_suffix(col("suffix"))
    return locality_suffix(spark, data_dir).select("suffix", city.alias("city"))


def suffix_to_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the suffix of each free-text address to a state."""
    state = localities.state_from_suffix(col("suffix"))
    return locality_suffix(spark, data_dir).select("suffix", state.alias("state"))


def locality_from_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive city and state from the last three characters of each free-text address."""
    return localities.locality_from_suffix(
        _read_freetext_addresses(spark, data_dir, "text"), "text"
    ).drop("text")


def split_comma_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse city and state from all the text after the street in each free-text address."""
    df = split_street_locality(spark, data_dir).drop("street_address")
    return localities.split_comma_locality(df, "city_state")


def fold_boroughs_into_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every borough except Staten Island to a single city in free-text localities."""
    df = split_street_locality(spark, data_dir).drop("street_address")
    df = df.withColumn("folded", col("city_state"))
    return recode(df, "folded", vocabulary.BOROUGH_TO_CITY_RULES)


# Airports and place codes


def airport_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve airport codes in the fielded feed's state column to addresses."""
    return airports.airport_by_prefix(_read_fielded_addresses(spark, data_dir), "state")


def airport_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace free-text addresses that mention an airport with that airport's address."""
    return airports.airport_by_keyword(
        _read_freetext_addresses(spark, data_dir, "rewritten"), "rewritten"
    )


def airport_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve airport codes in the city-state feed to streets and localities."""
    raw_df = read_table(spark, data_dir, CITYSTATE.table).select(
        *CITYSTATE.address_fields
    )
    return airports.airport_by_code(columns.normalize_values(raw_df), "city_state")


def resolve_place_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve user-defined place codes in the fielded feed's state column to addresses."""
    df = _read_fielded_addresses(spark, data_dir)
    place_codes = read_table(spark, data_dir, "place_codes")
    resolved_df = places.resolve_places_by_prefix(df, "state_text", place_codes)
    return resolved_df.select("state_text", "code", *ADDRESS_COLUMNS)


def resolve_place_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match free-text addresses to user-defined places by the place codes they contain."""
    df = read_table(spark, data_dir, FREETEXT.table).select("pick_up_address")
    place_codes = read_table(spark, data_dir, "place_codes")
    return places.places_by_keyword(df, "pick_up_address", place_codes).select(
        "pick_up_address", "code", "place_name", *ADDRESS_COLUMNS, "codes_found"
    )


# User-defined rules and samples for testing them


def apply_rewrite_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one pass of the user-defined rewrite rules to the city-state feed's streets."""
    df = _read_with_clean_copy(
        spark, data_dir, CITYSTATE, "street_address", "rewritten"
    )
    return _load_rulebook(spark, data_dir).rewrite(
        repartition_if_small(df), "rewritten"
    )


def rewrite_until_stable(
    spark: SparkSession, data_dir: str, max_passes: int = 8
) -> DataFrame:
    """Apply user-defined rules repeatedly to each distinct street and flag whether it converged."""
    street_counts = _count_street_texts(spark, data_dir).withColumn(
        "final_text", col("street_text")
    )
    return _load_rulebook(spark, data_dir).rewrite_until_stable(
        street_counts, "final_text", max_passes
    )


def rewrite_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the streets each user-defined rule matches and changes, to find dead or shadowed rules."""
    street_counts = _count_street_texts(spark, data_dir)
    return _load_rulebook(spark, data_dir).hits(
        street_counts, "street_text", weight="row_count"
    )


def sample_split(
    spark: SparkSession,
    data_dir: str,
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    seed: int = 0,
    sample_path: str | None = None,
) -> DataFrame:
    """Flag a small random sample of the city-state feed and write the sampled rows to Parquet."""
    raw_df = read_table(spark, data_dir, CITYSTATE.table)
    marked_df = sampling.mark_sample(raw_df, row_position(), fraction, seed)
    path = sample_path or scratch_path(spark, "sample")
    sampling.filter_sampled_rows(marked_df).write.parquet(path)
    return marked_df
