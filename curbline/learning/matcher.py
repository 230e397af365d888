"""Train a classifier on labeled pairs to predict whether two raw addresses are the same location.

A logistic regression uses match and conflict features for each address part. A part that is
missing from either address counts as neither a match nor a conflict.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    levenshtein,
    lit,
)

from curbline.functions.text import extract_digits, jaccard, trigrams
from curbline.learning.address_parts import ADDRESS_PARTS, with_parts
from curbline.learning.validation import (
    predict_out_of_fold,
    load_classifier,
    save_classifier,
    conditional_rate,
    write_report,
)
from curbline.sources.tables import repartition_if_small
from curbline.sources.workspace import materialize, materialize_with_stats

MATCH_THRESHOLD = 0.5

_NUM_FOLDS = 2
_MAX_EDIT_DISTANCE = 2
_REGULARIZATION = 0.001
_MAX_ITERATIONS = 25
_TOLERANCE = 1e-4


def _is_within_edit_distance(left: Column, right: Column) -> Column:
    same_digits = extract_digits(left) == extract_digits(right)
    return same_digits & (levenshtein(left, right, _MAX_EDIT_DISTANCE) >= 0)


def _has_part_conflict(a: Column, b: Column, part: str) -> Column:
    return (a[part] != "") & (b[part] != "") & (a[part] != b[part])


def has_location_conflict(a: Column, b: Column) -> Column:
    """Return whether two address structs conflict on state, locality, direction or street."""
    has_conflict = _has_part_conflict(a, b, "state") | _has_part_conflict(
        a, b, "direction"
    )
    for part in ("locality", "name", "tail"):
        has_conflict |= _has_part_conflict(a, b, part) & ~_is_within_edit_distance(
            a[part], b[part]
        )
    return has_conflict


def compare_parts(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Add comparison ``features`` and trigram Jaccard ``overlap`` for two address structs."""
    a, b = col(left_col), col(right_col)
    part_matches = {
        part: (a[part] != "") & (a[part] == b[part]) for part in ADDRESS_PARTS
    }
    is_similar_name = (a["name"] != "") & _is_within_edit_distance(a["name"], b["name"])
    trigram_sets = [
        trigrams(concat_ws(" ", *[address[part] for part in ADDRESS_PARTS]))
        for address in (a, b)
    ]
    features = [
        *part_matches.values(),
        *[_has_part_conflict(a, b, part) for part in ADDRESS_PARTS],
        is_similar_name,
        is_similar_name & ~_has_part_conflict(a, b, "house"),
        has_location_conflict(a, b),
        F.round("overlap", 1),
    ]
    with_overlap = pairs.withColumn(
        "overlap", coalesce(jaccard(*trigram_sets), lit(0.0))
    )
    return with_overlap.withColumn(
        "features", array(*[feature.cast("double") for feature in features])
    )


def _vectorize_features(features_df: DataFrame) -> DataFrame:
    return features_df.withColumn("features", array_to_vector(col("features")))


def compare_texts(pairs: DataFrame) -> DataFrame:
    """Parse the raw addresses ``text_a`` and ``text_b`` and add their comparison features."""
    parsed_df = with_parts(with_parts(pairs, "text_a", "_a"), "text_b", "_b")
    return compare_parts(parsed_df, "_a", "_b").drop("_a", "_b")


@dataclass(frozen=True)
class MatchModel:
    """Address pair classifier. Falls back to ``overlap`` as the score if ``classifier`` is None."""

    classifier: LogisticRegressionModel | None

    @classmethod
    def train(cls, features_df: DataFrame) -> MatchModel:
        """Fit a classifier on the pairs with a ``same_place`` label, if both classes occur."""
        # There are few distinct feature vectors. Aggregate them in one pass over the data so
        # that the optimizer iterates over a small set of weighted rows.
        examples = materialize_with_stats(
            features_df.where(isnotnull("same_place"))
            .groupBy("features", col("same_place").cast("double").alias("label"))
            .agg(count("*").alias("pairs")),
            both_verdicts=F.min("label") < F.max("label"),
        )
        if not examples.figures["both_verdicts"]:
            return cls(None)
        estimator = LogisticRegression(
            weightCol="pairs",
            regParam=_REGULARIZATION,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        )
        return cls(estimator.fit(_vectorize_features(examples.rows)))

    @classmethod
    def load(cls, path: str) -> MatchModel:
        """Load a saved model."""
        return cls(load_classifier(LogisticRegressionModel, path))

    def save(self, path: str) -> None:
        """Save the model to a new directory, even if it has no classifier."""
        save_classifier(self.classifier, path)

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 and a thresholded ``predicted`` label to featurized pairs."""
        scored_df, score = examples, col("overlap")
        if self.classifier is not None:
            scored_df = self.classifier.transform(_vectorize_features(examples))
            score = vector_to_array(col("probability"))[1]
        return (
            scored_df.select(*examples.columns, score.alias("score"))
            .withColumn("predicted", col("score") >= MATCH_THRESHOLD)
            .drop("features", "overlap")
        )


def prepare_training_pairs(pairs: DataFrame) -> DataFrame:
    """Featurize freshly read pairs and materialize them, since training reads them repeatedly."""
    return materialize(
        compare_texts(repartition_if_small(pairs)).drop("text_a", "text_b")
    )


def train_match_model(pairs: DataFrame, output_path: str) -> DataFrame:
    """Train and save a model, report held-out precision and recall, and return all pairs scored.

    Labeled pairs get out-of-fold predictions; unlabeled pairs are scored by the saved model.
    """
    features_df = prepare_training_pairs(pairs)
    model = MatchModel.train(features_df)
    model.save(f"{output_path}/model")
    label = col("same_place")
    predicted = col("predicted")
    out_of_fold_df = predict_out_of_fold(
        features_df.where(label.isNotNull()), "pair_id", _NUM_FOLDS, MatchModel.train
    )
    metrics_df = out_of_fold_df.agg(
        count("*").alias("pairs"),
        conditional_rate(label == predicted, among=lit(True)).alias("accuracy"),
        conditional_rate(label, among=predicted).alias("precision"),
        conditional_rate(predicted, among=label).alias("recall"),
    )
    write_report(metrics_df, output_path)
    return out_of_fold_df.unionByName(model.predict(features_df.where(label.isNull())))
