"""Predict the city from a street address alone.

The model is a decision list (Yarowsky, 1994). Each address yields several features (the ``cue``
column), ranging from the exact house number and street to the word shape of the street name. The
feature with the highest confidence determines the city. Every street and block has its own feature,
so the model is a lookup table that grows with the data rather than a weight vector.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    try_divide,
    when,
    xxhash64,
)

from curbline.functions.groups import weighted_mode
from curbline.functions.streets import street_name
from curbline.functions.text import (
    substring_before_last_space,
    filled_or_null,
    is_non_empty,
    without,
)
from curbline.learning.validation import write_report
from curbline.operators.joins import lookup_join
from curbline.operators.localities import to_register_city
from curbline.operators.ranking import top_n_per_group
from curbline.operators.streets import standardize_words
from curbline.sources.tables import repartition_if_small, write_table
from curbline.sources.workspace import (
    MaterializedFrame,
    materialize,
    materialize_with_stats,
)

# Added to each feature's address count to reduce the confidence of rare features.
_SMOOTHING = 0.5


def build_labelled_addresses(records: DataFrame) -> DataFrame:
    """Label each distinct street address with its most frequent city, if any, as ``known_city``."""
    city = filled_or_null(to_register_city()).alias("city")
    return (
        records.where(is_non_empty("street_address"))
        .select("street_address", city)
        .groupBy("street_address", "city")
        .agg(count("city").alias("votes"))
        .groupBy("street_address")
        .agg(weighted_mode("city", "votes").alias("known_city"))
    )


def _explode_features(addresses: DataFrame) -> DataFrame:
    """Return one row per address and hashed feature (``cue``).

    The empty feature matches every address, making the most frequent city the fallback.
    """
    house = without("_house", "-")
    street = col("_street")
    is_hyphenated = col("_house").contains("-")
    word_shape = regexp_replace(
        regexp_replace(street, "[0-9]+[A-Z]*", "9"), "[A-Z]{5,}", "A"
    )
    feature_templates = [
        [],
        [is_hyphenated, word_shape],
        [coalesce(filled_or_null(substring_before_last_space(street)), street)],
        [street],
        [street, is_hyphenated],
        [street, left(house, length(house) - 2)],
        [street, house],
    ]
    feature_hashes = array(
        *[
            xxhash64(lit(template_id), *cols)
            for template_id, cols in enumerate(feature_templates)
        ]
    )
    address_cols = {
        "_house": regexp_extract("_text", "^([0-9-]+) ", 1),
        "_street": street_name("_text"),
    }
    return (
        standardize_words(addresses.withColumn("_text", col("street_address")), "_text")
        .withColumns(address_cols)
        .select(*addresses.columns, explode(feature_hashes).alias("cue"))
    )


@dataclass(frozen=True)
class CityModel:
    """Decision list of each feature's address count (``addresses``) and top two cities (``leaders``)."""

    table: MaterializedFrame

    @classmethod
    def train(cls, addresses: DataFrame) -> CityModel:
        """Count cities per feature over the addresses that have a ``known_city``."""
        city_counts = (
            _explode_features(addresses.where(isnotnull("known_city")))
            .groupBy("cue", col("known_city").alias("city"))
            .agg(count("*").alias("votes"))
        )
        top_cities = (
            top_n_per_group(
                city_counts, ["cue"], [desc("votes"), "city"], 2, rank="rank"
            )
            .groupBy("cue")
            .agg(collect_list(struct("city", "votes")).alias("leaders"))
        )
        totals = city_counts.groupBy("cue").agg(F.sum("votes").alias("addresses"))
        return cls(materialize_with_stats(top_cities.join(totals, "cue")))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CityModel:
        """Load a saved model."""
        return cls(materialize_with_stats(spark.read.parquet(path)))

    def save(self, path: str) -> None:
        """Save the model as a Parquet table."""
        write_table(self.table.rows, path)

    def predict(self, addresses: DataFrame) -> DataFrame:
        """Return distinct rows with the ``predicted_city`` for their ``street_address``."""
        return self._decide(addresses, own_vote=lit(None).cast("string"))

    def predict_held_out(self, addresses: DataFrame) -> DataFrame:
        """Return leave-one-out predictions for the training addresses.

        Removing one vote can at most promote a feature's second-ranked city to first, so storing
        the top two cities is enough for an exact result.
        """
        return self._decide(addresses, own_vote=col("known_city"))

    def _decide(self, addresses: DataFrame, own_vote: Column) -> DataFrame:
        total_votes = col("addresses") - own_vote.isNotNull().cast("int")

        def score_candidate(candidate: Column) -> Column:
            votes = candidate["votes"] - candidate["city"].eqNullSafe(own_vote).cast(
                "int"
            )
            uncertainty = 1 - votes / (total_votes + _SMOOTHING)
            return when(
                votes > 0,
                struct(uncertainty.alias("doubt"), candidate["city"].alias("city")),
            )

        best_candidate = least(
            score_candidate(get("leaders", 0)), score_candidate(get("leaders", 1))
        )
        return (
            lookup_join(_explode_features(addresses), self.table, ["cue"])
            .groupBy(*addresses.columns)
            .agg(F.min(best_candidate)["city"].alias("predicted_city"))
        )


def train_city_model(records: DataFrame, output_path: str) -> DataFrame:
    """Train and save a model, report its held-out accuracy, and return the held-out predictions."""
    addresses = repartition_if_small(materialize(build_labelled_addresses(records)))
    model = CityModel.train(addresses)
    model.save(f"{output_path}/model")
    predictions = materialize(model.predict_held_out(addresses))
    is_correct = col("predicted_city") == col("known_city")
    counts_by_city = predictions.groupBy("known_city").agg(
        count("known_city").alias("addresses"), count_if(is_correct).alias("right")
    )
    metrics = counts_by_city.agg(
        F.sum("addresses").alias("addresses"),
        try_divide(F.sum("right"), F.sum("addresses")).alias("accuracy"),
        try_divide(F.max("addresses"), F.sum("addresses")).alias(
            "commonest_city_share"
        ),
    )
    write_report(metrics, output_path)
    return predictions
