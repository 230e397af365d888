"""Entry points that train models on the tables in a data directory.

Models and reports are written to the new directory ``output_path``, or to scratch storage if it
is not given.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from curbline.learning import boundaries, cities, entities, forecast, habits, matcher
from curbline.plans.feeds import read_feeds
from curbline.sources.tables import read_table
from curbline.sources.workspace import scratch_path


def learn_city_from_street(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return an out-of-fold city prediction for each archived street address."""
    archive_df = read_table(spark, data_dir, "pickup_archive")
    return cities.train_city_model(
        archive_df, output_path or scratch_path(spark, "city-model")
    )


def learn_street_boundary(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Predict where the street ends in a one-line address, training on the pre-split feed."""
    feed_df = read_table(spark, data_dir, "pickups_citystate")
    examples = boundaries.build_boundary_examples(
        feed_df, "street_address", "city_state"
    )
    return boundaries.train_boundary_model(
        examples, output_path or scratch_path(spark, "gap-model")
    )


def learn_address_match(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Train on the manually labeled address pairs and return a match score for each pair."""
    pairs = read_table(spark, data_dir, "reviewed_pairs")
    return matcher.train_match_model(
        pairs, output_path or scratch_path(spark, "match-model")
    )


def resolve_address_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one entity ID to all raw addresses in the three feeds that are the same location."""
    pairs = read_table(spark, data_dir, "reviewed_pairs")
    model = matcher.MatchModel.train(matcher.prepare_training_pairs(pairs))
    return entities.resolve_entities(
        entities.extract_address_texts(read_feeds(spark, data_dir)), model
    )


def forecast_hourly_pickups(
    spark: SparkSession,
    data_dir: str,
    train_from: date = date(2023, 8, 1),
    train_through: date = date(2024, 1, 17),
    forecast_through: date = date(2024, 1, 31),
    surge_ratio: float = 3.0,
    output_path: str | None = None,
) -> DataFrame:
    """Return forecast and actual hourly pickups per company after the training period."""
    return forecast.forecast_hours(
        read_table(spark, data_dir, "pickup_archive"),
        training=forecast.Period(train_from, train_through),
        horizon=forecast.Period(train_through + timedelta(days=1), forecast_through),
        surge_ratio=surge_ratio,
        output_path=output_path or scratch_path(spark, "forecast"),
    )


def cluster_address_habits(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 4,
    min_pickups: int = 5,
    seed: int = 0,
    output_path: str | None = None,
) -> DataFrame:
    """Regular pickup addresses grouped into morning, evening, night or other kinds of place."""
    profiles = habits.build_hourly_profiles(
        read_table(spark, data_dir, "pickup_archive"), min_pickups
    )
    output_path = output_path or scratch_path(spark, "habits")
    return habits.cluster_profiles(profiles, clusters, seed, output_path)
