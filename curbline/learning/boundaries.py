"""Predict the boundary between the street and the locality in a single-line address.

Every gap between two tokens is a candidate boundary. A naive Bayes classifier scores each one using
the surrounding tokens and its distance from either end, and the highest-scoring candidate is chosen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    upper,
)

from curbline.functions.text import filled_or_null, collapse_whitespace
from curbline.learning.validation import (
    predict_out_of_fold,
    load_classifier,
    save_classifier,
    conditional_rate,
    write_report,
)
from curbline.operators.columns import compute_once
from curbline.sources.tables import repartition_if_small
from curbline.sources.workspace import materialize

_NUM_FOLDS = 2
_NUM_HASHED_FEATURES = 2**18
_SMOOTHING = 0.5


def build_boundary_examples(
    df: DataFrame, street_col: str, locality_col: str
) -> DataFrame:
    """Join distinct street/locality pairs into ``address_text``, labelled with ``street_tokens``."""
    normalized_cols = [
        filled_or_null(collapse_whitespace(upper(name))).alias(name)
        for name in (street_col, locality_col)
    ]
    return (
        compute_once(df.select(*normalized_cols), street_col, locality_col)
        .dropna()
        .select(
            concat_ws(" ", street_col, locality_col).alias("address_text"),
            size(split(street_col, " ")).alias("street_tokens"),
        )
        .distinct()
    )


def _explode_candidate_boundaries(addresses: DataFrame) -> DataFrame:
    """Return one row per candidate boundary, with ``gap`` (preceding token count) and ``features``."""
    gap, token_count = col("gap"), size("_tokens")
    prev_token, next_token, last_token = (
        get("_tokens", index) for index in (gap - 1, gap, token_count - 1)
    )
    remaining_count = token_count - gap
    feature_templates = [
        [prev_token],
        [next_token],
        [prev_token, remaining_count],
        [next_token, remaining_count],
        [last_token, remaining_count],
        [length(prev_token), length(next_token), gap],
    ]
    feature_hashes = array(
        *[
            F.hash(lit(template_id), *cols)
            for template_id, cols in enumerate(feature_templates)
        ]
    )
    candidates = (
        addresses.withColumn(
            "_tokens", split(regexp_replace("address_text", "[0-9]+", "9"), " ")
        )
        .withColumn("gap", explode(sequence(lit(1), greatest(token_count - 1, lit(1)))))
        .select(*addresses.columns, "gap", feature_hashes.alias("clues"))
    )
    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    return hashing_tf.transform(candidates)


@dataclass(frozen=True)
class BoundaryModel:
    """Street/locality boundary model. With no classifier, it treats the last token as the locality."""

    classifier: NaiveBayesModel | None

    @classmethod
    def train(cls, examples: DataFrame) -> BoundaryModel:
        """Train on examples with ``address_text`` and ``street_tokens`` columns."""
        if examples.where(col("address_text").like("% % %")).isEmpty():
            return cls(None)
        label = (col("gap") == col("street_tokens")).cast("double")
        # Each task emits full count vectors, so cap the number of partitions at the core count.
        num_cores = examples.sparkSession.sparkContext.defaultParallelism
        candidates = _explode_candidate_boundaries(
            examples.coalesce(num_cores)
        ).withColumn("label", label)
        return cls(NaiveBayes(smoothing=_SMOOTHING).fit(candidates))

    @classmethod
    def load(cls, path: str) -> BoundaryModel:
        """Load a saved model."""
        return cls(load_classifier(NaiveBayesModel, path))

    def save(self, path: str) -> None:
        """Save the model to a new directory, even if it has no classifier."""
        save_classifier(self.classifier, path)

    def predict(self, examples: DataFrame) -> DataFrame:
        """Return distinct rows with ``predicted_tokens``, the street's token count in ``address_text``."""
        candidates = _explode_candidate_boundaries(examples)
        log_odds = lit(0.0)
        if self.classifier is not None:
            log_likelihoods = vector_to_array(col("rawPrediction"))
            candidates = self.classifier.transform(candidates)
            log_odds = log_likelihoods[1] - log_likelihoods[0]
        return (
            candidates.withColumn("odds", log_odds)
            .groupBy(*examples.columns)
            .agg(F.max(struct("odds", "gap"))["gap"].alias("predicted_tokens"))
        )


def train_boundary_model(examples: DataFrame, output_path: str) -> DataFrame:
    """Train and save a model, report its held-out accuracy, and return the held-out predictions."""
    examples = repartition_if_small(materialize(examples))
    BoundaryModel.train(examples).save(f"{output_path}/model")
    predictions = materialize(
        predict_out_of_fold(examples, "address_text", _NUM_FOLDS, BoundaryModel.train)
    )
    is_correct = col("predicted_tokens") == col("street_tokens")
    accuracy = conditional_rate(is_correct, among=lit(True)).alias("accuracy")
    write_report(predictions.agg(count("*").alias("texts"), accuracy), output_path)
    return predictions
