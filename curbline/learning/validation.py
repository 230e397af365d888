"""Model persistence, cross-validation and metrics reporting."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import Any, Protocol

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if, try_divide

from curbline.functions.groups import hash_bucket
from curbline.operators.columns import union_all
from curbline.sources import folders

_UNTRAINED_MARKER = "untrained"

_log = logging.getLogger(__name__)


class Model(Protocol):
    """Interface for models that add prediction columns to a DataFrame."""

    def predict(self, examples: DataFrame) -> DataFrame:
        """Return the examples with prediction columns added."""


def save_classifier(classifier: MLWritable | None, path: str) -> None:
    """Save a classifier to a new directory, or write a marker file if none could be trained."""
    if classifier is None:
        spark = SparkSession.active()
        folders.touch(
            spark, f"{folders.create_new_folder(spark, path)}/{_UNTRAINED_MARKER}"
        )
    else:
        classifier.save(path)


def load_classifier[Classifier: MLReadable](
    model_class: type[Classifier], path: str
) -> Classifier | None:
    """Load a classifier saved by :func:`save_classifier`, or return None if marked untrained."""
    is_untrained = folders.exists(SparkSession.active(), f"{path}/{_UNTRAINED_MARKER}")
    return None if is_untrained else model_class.load(path)


def predict_out_of_fold(
    examples: DataFrame,
    key_col: str,
    num_folds: int,
    train_fn: Callable[[DataFrame], Model],
) -> DataFrame:
    """Predict every example with a model trained on the other folds. Equal keys share a fold."""
    fold = hash_bucket(num_folds, key_col)
    return union_all(
        train_fn(examples.where(fold != fold_id)).predict(
            examples.where(fold == fold_id)
        )
        for fold_id in range(num_folds)
    )


def write_report(metrics_df: DataFrame, output_path: str) -> dict[str, Any]:
    """Write one row of metrics as JSON to ``<output_path>/report``, then log and return it."""
    path = f"{output_path}/report"
    metrics_df.write.option("ignoreNullFields", False).json(path)
    report = (
        metrics_df.sparkSession.read.schema(metrics_df.schema)
        .json(path)
        .first()
        .asDict()
    )
    _log.info("%s: %s", path, report)
    return report


def conditional_rate(condition: Column, among: Column) -> Column:
    """Aggregate the fraction of ``among`` rows that meet ``condition``; null if there are none."""
    return try_divide(count_if(condition & among), count_if(among))
