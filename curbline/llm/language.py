"""Language identification with a byte-level convolutional network."""

from __future__ import annotations

import io
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from curbline.llm import byte_cnn
from curbline.llm.arrays import is_run_start
from curbline.llm.batches import map_text_batches
from curbline.llm.columns import wrap_in_struct
from curbline.operators.joins import lookup_join
from curbline.sources.workspace import materialize_with_stats

UNDETERMINED = "und"

_EXCERPT_CHARACTERS = 512
_SAMPLING_RESOLUTION = 2**40


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: a network and the language label for each output class."""

    languages: tuple[str, ...]
    network: byte_cnn.ByteCNN

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        sample_rows: int = 12_000,
        steps: int = 600,
        seed: int = 0,
    ) -> LanguageModel:
        """Train on the ``text`` and ``lang`` columns of at most ``sample_rows`` rows.

        The sample is stratified equally across languages and drawn by text hash, so duplicates
        appear only once. Rows with no language or no letters are ignored; if no rows remain, the
        model predicts ``und`` for every text.
        """
        sample = _sample_excerpts(labelled, sample_rows, seed).collect()
        if not sample:
            return cls(
                (UNDETERMINED,), byte_cnn.ByteCNN.random(1, np.random.default_rng(seed))
            )
        languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
        texts = [row.excerpt.encode().lower() for row in sample]
        return cls(
            tuple(languages.tolist()), byte_cnn.train(texts, labels, steps, seed)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by :meth:`save`."""
        languages, weights = spark.read.parquet(path).first()
        with np.load(io.BytesIO(weights)) as arrays:
            return cls(tuple(languages), byte_cnn.ByteCNN(**arrays))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new single-row Parquet table."""
        weights = io.BytesIO()
        np.savez(weights, **asdict(self.network))
        model_table = pa.table(
            {"languages": [self.languages], "weights": [weights.getvalue()]}
        )
        spark.createDataFrame(model_table).write.parquet(path)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on ``text``.

        Class probabilities are averaged over all windows of a text, weighted by window length, so
        long texts are not truncated and mixed-language texts score low. No shuffle is required.

        Text that is null or has no letters gets ``und`` with score 0. Ties go to the language that
        sorts first. All rows, including duplicates, and all columns are preserved, except that
        existing ``lang_pred`` and ``score`` columns are overwritten. Empty input produces an empty
        result.
        """
        valid_text = when(_has_letter(col("text")), col("text"))
        predict_batch = partial(_predict_languages, self.languages, self.network)
        prediction = map_text_batches(
            predict_batch, "struct<lang:string,score:double>", valid_text
        )
        scored = docs.withColumn("lang_pred", prediction)
        return scored.withColumns(
            {"lang_pred": col("lang_pred.lang"), "score": col("lang_pred.score")}
        )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents scoring at least ``min_score`` and set ``lang`` to the predicted language.

    Documents whose text is null or has no letters are dropped. All other columns are unchanged.
    """
    scored = model.predict(wrap_in_struct(docs).withColumn("text", col("row.text")))
    filtered = scored.where(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    )
    relabelled = col("row").withField("lang", col("lang_pred"))
    return filtered.select(relabelled.alias("row")).select("row.*")


def _predict_languages(
    languages: tuple[str, ...], network: byte_cnn.ByteCNN, texts: pa.Array
) -> pa.Array:
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    windows, text_idx = byte_cnn.split_into_windows([text.lower() for text in encoded])
    window_weights = 1.0 + np.count_nonzero(windows, axis=1, keepdims=True)
    text_offsets = np.flatnonzero(is_run_start(text_idx))
    votes = np.add.reduceat(
        network.probabilities(windows) * window_weights, text_offsets
    )
    predictions = np.where(
        texts.is_valid(), np.array(languages)[votes.argmax(axis=1)], UNDETERMINED
    )
    scores = np.where(
        predictions == UNDETERMINED, 0.0, votes.max(axis=1) / votes.sum(axis=1)
    )
    return pa.StructArray.from_arrays(
        [pa.array(predictions), pa.array(scores)], ["lang", "score"]
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_excerpts(labelled: DataFrame, sample_rows: int, seed: int) -> DataFrame:
    """Sample rows stratified by language and extract an excerpt from each at a random offset."""
    labelled = labelled.select("lang", "text").where(col("lang").isNotNull())
    lang_counts = materialize_with_stats(labelled.groupBy("lang").count())
    sample_hash = pmod(xxhash64(lit(seed), "text"), lit(_SAMPLING_RESOLUTION))
    num_offsets = greatest(length("text") - _EXCERPT_CHARACTERS + 1, lit(1))
    start = (pmod(sample_hash, num_offsets) + 1).cast("int")
    return (
        lookup_join(labelled, lang_counts, ["lang"])
        .withColumn("rank", sample_hash / _SAMPLING_RESOLUTION * col("count"))
        .where(
            (col("rank") * lang_counts.count < sample_rows) & _has_letter(col("text"))
        )
        .select(
            "rank",
            "lang",
            substring("text", start, _EXCERPT_CHARACTERS).alias("excerpt"),
        )
        .distinct()
        .orderBy("rank", "lang", "excerpt")
        .limit(sample_rows)
    )
