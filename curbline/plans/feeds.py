"""The three feed layouts and their cleaning pipelines.

Every step is a projection of built-in expressions, so standardization needs no shuffle and works on
both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from curbline import vocabulary
from curbline.functions import times
from curbline.functions.rules import contains, equals, starts
from curbline.functions.text import clean
from curbline.operators import addresses, airports, columns, localities, streets
from curbline.operators.rewriting import recode, replace_in_order
from curbline.operators.times import combine_datetime, filter_valid_datetimes
from curbline.records import ADDRESS_COLUMNS
from curbline.sources import layouts
from curbline.sources.layouts import Layout
from curbline.sources.tables import read_table, repartition_if_small


@dataclass(frozen=True)
class Feed:
    """A feed layout and the rules that standardize it."""

    layout: Layout
    date_form: times.DateFormat
    clock: times.TimeFormat
    resolve_address: Callable[[DataFrame], DataFrame]
    airport: Callable[[], Column]

    @property
    def name(self) -> str:
        """The layout's name."""
        return self.layout.name

    def date_rows(self, raw_df: DataFrame) -> DataFrame:
        """Add ``layout``, ``source`` and ``datetime`` to raw rows."""
        return (
            raw_df.withColumn("layout", lit(self.name))
            .transform(columns.tag_source)
            .transform(combine_datetime, self.date_form, self.clock)
        )

    def standardize(self, raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return one standard record per raw row, with the ``keep`` columns first.

        Some rules leave leading or trailing spaces in the address; :func:`standardize_feeds` and
        the CSV writer trim them.
        """
        return (
            self.date_rows(raw_df)
            .transform(columns.normalize_values, self.layout.address_fields)
            .transform(self.resolve_address)
            .transform(columns.standard_columns, keep)
        )


def _resolve_fielded_address(rows: DataFrame) -> DataFrame:
    """Standardize the fielded feed's addresses.

    Ordinal suffixes are added before number words are converted, so only street numbers
    originally written as digits get a suffix.
    """
    street_rules = (
        vocabulary.COMMA_REMOVAL,
        *vocabulary.WORDS_TO_DIGITS,
        *vocabulary.TOKEN_EXPANSIONS,
    )
    return (
        rows.withColumnRenamed("pu_from", "city")
        .transform(recode, "city", vocabulary.CITY_ALIASES)
        .transform(localities.borough_from_state_code)
        .transform(streets.make_ordinal, "street", position=1)
        .transform(replace_in_order, "street", street_rules)
        .transform(streets.compose_address, "address", "street")
        .transform(airports.airport_by_prefix, "state")
    )


def _resolve_freetext_address(rows: DataFrame) -> DataFrame:
    """Standardize the free-text feed's addresses.

    Airports are resolved first, so their addresses go through the same steps as any other.
    """
    return (
        rows.transform(airports.airport_by_keyword, "pick_up_address")
        .transform(streets.abbreviate_address, "pick_up_address")
        .transform(localities.locality_from_suffix, "pick_up_address")
        .transform(addresses.parse_address, "pick_up_address")
    )


def _resolve_citystate_address(rows: DataFrame) -> DataFrame:
    """Standardize the city-state feed's addresses.

    Airport and borough codes are expanded first, so every locality can be split the same way.
    """
    street_rules = (*vocabulary.WORDS_TO_ORDINALS, *vocabulary.SUFFIX_EXPANSIONS)
    return (
        rows.transform(airports.airport_by_code, "city_state")
        .transform(recode, "city_state", vocabulary.BOROUGH_LOCALITIES)
        .transform(localities.split_city_state, "city_state")
        .transform(recode, "state", vocabulary.REGION_STATES)
        .transform(replace_in_order, "street_address", street_rules)
    )


FIELDED = Feed(
    layout=layouts.FIELDED,
    date_form=times.DOTTED_DATE,
    clock=times.TIME_24H,
    resolve_address=_resolve_fielded_address,
    airport=lambda: airports.match_airport(
        clean("state"), starts, vocabulary.AIRPORT_PREFIXES
    ),
)
FREETEXT = Feed(
    layout=layouts.FREETEXT,
    date_form=times.US_DATE,
    clock=times.TIME_12H,
    resolve_address=_resolve_freetext_address,
    airport=lambda: airports.match_airport(
        clean("pick_up_address"), contains, vocabulary.AIRPORT_KEYWORDS
    ),
)
CITYSTATE = Feed(
    layout=layouts.CITYSTATE,
    date_form=times.US_DATE,
    clock=times.TIME_24H,
    resolve_address=_resolve_citystate_address,
    airport=lambda: airports.match_airport(
        clean("city_state"), equals, vocabulary.AIRPORT_CODES
    ),
)
FEEDS = {feed.name: feed for feed in (FIELDED, FREETEXT, CITYSTATE)}

RawFeeds = Mapping[Feed, DataFrame]


def read_feeds(spark: SparkSession, data_dir: str) -> RawFeeds:
    """Read the raw tables of all three feeds from a data directory."""
    return {
        feed: read_table(spark, data_dir, feed.layout.table) for feed in FEEDS.values()
    }


def repartition_feeds(raw_feeds: RawFeeds) -> RawFeeds:
    """Repartition each feed as needed to use every core."""
    return {feed: repartition_if_small(raw_df) for feed, raw_df in raw_feeds.items()}


def standardize_feeds(raw_feeds: RawFeeds, keep: Sequence[str] = ()) -> DataFrame:
    """Standardize and union the feeds for publishing: one record per raw row, addresses trimmed."""
    records = columns.union_all(
        feed.standardize(raw_df, keep) for feed, raw_df in raw_feeds.items()
    )
    return columns.trim_columns(records, ADDRESS_COLUMNS)


def parse_feed_datetimes(raw_feeds: RawFeeds) -> DataFrame:
    """Union the feeds' raw rows, adding ``layout``, ``source`` and ``datetime``."""
    return columns.union_all(
        feed.date_rows(raw_df) for feed, raw_df in raw_feeds.items()
    )


def get_dated_pickups(raw_feeds: RawFeeds) -> DataFrame:
    """Return raw rows with a valid ``datetime``, including ``source`` and nullable ``airport``."""
    feeds_with_airport = {
        feed: raw_df.withColumn("airport", feed.airport())
        for feed, raw_df in raw_feeds.items()
    }
    return filter_valid_datetimes(parse_feed_datetimes(feeds_with_airport))


def load_standard_records(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read all three feeds from a data directory and return their standardized records."""
    return standardize_feeds(repartition_feeds(read_feeds(spark, data_dir)), keep)
