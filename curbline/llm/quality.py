"""Quality filtering with adaptive thresholds per language and source."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    greatest,
    lit,
    map_from_entries,
    sha2,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
)

from curbline.llm import quantiles
from curbline.llm.arrays import run_lengths, splitmix64, is_run_start
from curbline.llm.batches import EncodedWords, map_text_batches, split_lines
from curbline.llm.columns import wrap_in_struct
from curbline.llm.selection import filter_kept_documents
from curbline.operators.joins import lookup_join
from curbline.sources.workspace import materialize, materialize_with_stats

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

_BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_COUNT_COLUMNS = (*_BASE_COUNT_COLUMNS, "n_lines", "n_upper_words")
_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 5
_GROUP_KEYS = ("lang", "source")


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts, flagged as an outlier when too high or, if ``two_sided``, too low.

    ``min_spread`` is a floor on the interquartile range, for groups with almost no variation.
    """

    name: str
    count: str
    per: str
    min_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        """The ratio, or null if the denominator is zero."""
        return try_divide(self.count, self.per)


QUALITY_SIGNALS = (
    QualitySignal(
        "word_length", "word_chars", "n_words", min_spread=0.6, two_sided=True
    ),
    QualitySignal("symbols", "n_symbols", "n_words", min_spread=0.04),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", min_spread=0.1),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", min_spread=0.06),
    QualitySignal("upper_case", "n_upper_words", "n_words", min_spread=0.1),
)


def evaluate_quality(
    docs: DataFrame, tolerance: float = 3.0, min_documents: int = 50
) -> DataFrame:
    """Evaluate each document against thresholds fitted to its language and source.

    Returns one row per input row: ``doc_id``, the first five counts from :func:`count_features`,
    ``base_failed`` (under 10 words, or over 20% of words in repeated passages), ``kept``, and
    ``unusual``, the names of the signals outside the bounds from :func:`fit_thresholds`. A document
    is kept if it passes the base rules and has no outlier signals. Each text is read once, in
    full, regardless of length.

    A null or empty text has no words and fails. A null language or source forms its own group.
    Duplicate rows are each counted and get the same result, and thresholds are inclusive. Other
    columns are ignored, and empty input produces an empty result.
    """
    features = materialize(count_features(docs))
    return apply_thresholds(
        features, fit_thresholds(features, tolerance, min_documents)
    )


def filter_by_quality(
    docs: DataFrame, tolerance: float = 3.0, min_documents: int = 50
) -> DataFrame:
    """Return the rows kept by :func:`evaluate_quality`, with all their columns."""
    # The result depends only on text, language and source, so use those as the key instead of the id.
    key = struct(sha2("row.text", 256).alias("text"), "row.lang", "row.source")
    keyed_docs = wrap_in_struct(docs).select(
        key.alias("doc_id"), "row.text", "row.lang", "row.source"
    )
    return filter_kept_documents(
        docs,
        {"doc_id": key},
        lambda: evaluate_quality(keyed_docs, tolerance, min_documents),
    )


def count_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, ``base_failed`` and the following counts per text.

    - ``n_words``: words, delimited by ASCII whitespace.
    - ``word_chars``: code points in those words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once.
    - ``n_lines``: non-blank lines.
    - ``n_upper_words``: uppercase words.
    """
    counts_type = f"struct<{','.join(f'{name}:bigint' for name in _COUNT_COLUMNS)}>"
    counts = map_text_batches(_count, counts_type, col("text"))
    features = docs.select("doc_id", *_GROUP_KEYS, counts.alias("n"))
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return features.select("doc_id", *_GROUP_KEYS, "n.*").withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def fit_thresholds(
    features: DataFrame,
    tolerance: float = 3.0,
    min_documents: int = 50,
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS,
) -> DataFrame:
    """Compute ``low`` and ``high`` thresholds for each ``signal`` per ``lang`` and ``source``.

    The thresholds are Tukey fences, ``tolerance`` interquartile ranges beyond the quartiles of the
    documents that pass the base rules. Unlike a percentile cutoff, they reject nothing in a clean
    group. A group with fewer than ``min_documents`` falls back to the merged sketch for its
    language, then to the one for the whole corpus.
    """
    values = create_map(
        *(item for signal in signals for item in (lit(signal.name), signal.value))
    )
    observations = features.where(~col("base_failed")).select(
        *_GROUP_KEYS, explode(values).alias("signal", "value")
    )
    sketches = materialize(
        quantiles.sketch(observations, [*_GROUP_KEYS, "signal"], "value")
    )

    def estimate_quartiles(level: str, keys: list[str], min_count: int) -> DataFrame:
        merged = quantiles.merge(sketches, keys)
        estimates = quantiles.estimate_quantiles(
            merged, keys, {"lower": 0.25, "upper": 0.75}
        )
        reliable_quartiles = when(col("count") >= min_count, struct("lower", "upper"))
        return estimates.select(*keys, reliable_quartiles.alias(level))

    groups = estimate_quartiles("own", [*_GROUP_KEYS, "signal"], min_documents)
    for level, keys, min_count in (
        ("language", ["lang", "signal"], min_documents),
        ("corpus", ["signal"], 0),
    ):
        groups = lookup_join(
            groups,
            materialize_with_stats(estimate_quartiles(level, keys, min_count)),
            keys,
        )

    quartiles = coalesce("own", "language", "corpus")
    signal_name = col("signal")
    min_spread = coalesce(
        *(when(signal_name == signal.name, signal.min_spread) for signal in signals)
    )
    margin = tolerance * greatest(quartiles["upper"] - quartiles["lower"], min_spread)
    is_two_sided = signal_name.isin(
        [signal.name for signal in signals if signal.two_sided]
    )
    return groups.select(
        *_GROUP_KEYS,
        "signal",
        when(is_two_sided, quartiles["lower"] - margin).otherwise(0.0).alias("low"),
        (quartiles["upper"] + margin).alias("high"),
    )


def apply_thresholds(
    features: DataFrame,
    thresholds: DataFrame,
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS,
) -> DataFrame:
    """Apply thresholds to document features. Groups without thresholds use only the base rules."""
    entry = struct("signal", struct("low", "high"))
    limits = thresholds.groupBy(*_GROUP_KEYS).agg(
        map_from_entries(collect_list(entry)).alias("limits")
    )

    def name_if_outlier(signal: QualitySignal) -> Column:
        bounds = try_element_at("limits", lit(signal.name))
        return when(~signal.value.between(bounds["low"], bounds["high"]), signal.name)

    outlier_signals = array_compact(array(*map(name_if_outlier, signals)))
    return lookup_join(features, materialize_with_stats(limits), _GROUP_KEYS).select(
        "doc_id",
        *_BASE_COUNT_COLUMNS,
        "base_failed",
        (~col("base_failed") & (size(outlier_signals) == 0)).alias("kept"),
        outlier_signals.alias("unusual"),
    )


def _count(texts: pa.Array) -> pa.Array:
    words = EncodedWords.of(texts)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        word_values = vocab_values.to_numpy(zero_copy_only=False)[words.code]
        return np.bincount(words.owner, word_values, len(texts))

    line_counts, distinct_line_counts = _count_lines(texts)
    counts = {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_per_text(
            pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN)
        ),
        "n_dup_lines": line_counts - distinct_line_counts,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": line_counts,
        "n_upper_words": sum_per_text(pc.utf8_is_upper(words.vocabulary)),
    }
    return pa.StructArray.from_arrays(
        [counts[name].astype(np.int64) for name in _COUNT_COLUMNS], _COUNT_COLUMNS
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines, lines_per_text = split_lines(texts)
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_indices = np.repeat(np.arange(len(texts)), lines_per_text)[has_word]
    line_keys = np.sort(
        text_indices << 32 | lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    distinct_counts = np.bincount(
        line_keys[is_run_start(line_keys)] >> 32, minlength=len(texts)
    )
    return np.bincount(text_indices, minlength=len(texts)), distinct_counts


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    starts, hashes = words.windows(_WINDOW_WORDS)
    text_ngram_keys = splitmix64(hashes) + words.owner[starts].astype(np.uint64)
    order = np.argsort(text_ngram_keys)
    occurrences = run_lengths(text_ngram_keys[order])
    repeated_starts = starts[order[np.repeat(occurrences > 1, occurrences)]]
    is_covered = np.zeros(len(words.code), bool)
    for offset in range(_WINDOW_WORDS):
        is_covered[repeated_starts + offset] = True
    return np.bincount(words.owner[is_covered], minlength=len(words.counts))
