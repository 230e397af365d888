"""Standardize feeds using whole-word matching and user-defined places and rewrite rules.

The built-in rules match substrings, which preserves the spellings that existing consumers expect
but corrupts names such as SIXMERE RD and misclassifies DEWRICK RD as an airport. Whole-word
matching avoids both problems.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, inline, lit, struct, trim, when

from curbline import vocabulary
from curbline.functions.rules import collection_literal
from curbline.operators import addresses, columns, localities, streets
from curbline.operators.places import places_by_keyword
from curbline.operators.rewriting import recode
from curbline.operators.rulebook import Rulebook
from curbline.plans.codes import CODE_FIELDS, CodeField
from curbline.plans.feeds import Feed, RawFeeds
from curbline.records import ADDRESS_COLUMNS, STANDARD_COLUMNS

_AIRPORTS_TYPE = (
    "array<struct<code: string, street_address: string, city: string, state: string>>"
)


@dataclass(frozen=True)
class UserRules:
    """A ``places`` lookup table keyed by code and a street ``rulebook``, with no size limits."""

    places: DataFrame
    rulebook: Rulebook

    def standardize(self, raw_feeds: RawFeeds) -> DataFrame:
        """Return one standard record per raw row, with ``basis`` showing how its address resolved.

        ``basis`` is ``place`` or ``airport`` if a whole word matches a code. The leftmost match is
        used, and user-defined codes override airport codes. Otherwise it is ``text``, and the
        street is standardized with whole-word matching and then rewritten by the rulebook.
        """
        rows = columns.union_all(
            self._located(feed, raw_df) for feed, raw_df in raw_feeds.items()
        )
        rewritten_df = self.rulebook.rewrite(rows, "street_address")
        place = col("place")
        address_exprs = {
            name: when(place.isNull(), trim(name)).otherwise(place[name])
            for name in ADDRESS_COLUMNS
        }
        basis = coalesce(place["basis"], lit("text")).alias("basis")
        return rewritten_df.withColumns(address_exprs).select(*STANDARD_COLUMNS, basis)

    def _located(self, feed: Feed, raw_df: DataFrame) -> DataFrame:
        field = CODE_FIELDS[feed.name]
        return (
            raw_df.withColumn("words", field.words())
            .transform(places_by_keyword, "words", self._codes(field))
            .transform(feed.date_rows)
            .transform(columns.normalize_values, feed.layout.address_fields)
            .transform(_WHOLE_WORD_RESOLVERS[feed.name])
            .transform(columns.trim_columns, ["street_address"])
            .transform(columns.standard_columns, ["place"])
        )

    def _codes(self, field: CodeField) -> DataFrame:
        def build_lookup(places_df: DataFrame, basis: str) -> DataFrame:
            place = struct(*ADDRESS_COLUMNS, lit(basis).alias("basis"))
            return places_df.select("code", place.alias("place"))

        airport_rows = [
            {"code": code, **vocabulary.AIRPORTS[airport]._asdict()}
            for code, airport in field.airports.items()
        ]
        single_row_df = self.places.sparkSession.range(1)
        airports_df = single_row_df.select(
            inline(collection_literal(airport_rows, _AIRPORTS_TYPE))
        )
        fallback_df = airports_df.join(self.places, "code", "left_anti")
        return build_lookup(self.places, "place").unionByName(
            build_lookup(fallback_df, "airport")
        )


def _resolve_fielded_address(rows: DataFrame) -> DataFrame:
    return (
        rows.withColumnRenamed("pu_from", "city")
        .transform(recode, "city", vocabulary.CITY_ALIASES)
        .transform(localities.borough_from_state_code)
        .transform(streets.compose_address, "address", "street")
        .transform(streets.standardize_words, "street_address")
    )


def _resolve_freetext_address(rows: DataFrame) -> DataFrame:
    return (
        rows.transform(streets.standardize_words, "pick_up_address")
        .transform(localities.locality_from_suffix, "pick_up_address")
        .transform(addresses.parse_address, "pick_up_address")
    )


def _resolve_citystate_address(rows: DataFrame) -> DataFrame:
    return (
        rows.transform(recode, "city_state", vocabulary.BOROUGH_LOCALITIES)
        .transform(localities.split_city_state, "city_state")
        .transform(recode, "state", vocabulary.REGION_STATES)
        .transform(streets.standardize_words, "street_address")
    )


_WHOLE_WORD_RESOLVERS = {
    "fielded": _resolve_fielded_address,
    "freetext": _resolve_freetext_address,
    "citystate": _resolve_citystate_address,
}
