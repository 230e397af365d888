"""Toxicity scoring with a weighted lexicon whose terms and weights can be learned from labels."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count_if,
    explode,
    left,
    length,
    lit,
    log,
    when,
    xxhash64,
)

from curbline.llm.batches import Batches, map_text_batches, slice_batches
from curbline.llm.lexicon import (
    EXCEPTION_PHRASES,
    SEED_TERMS,
    PREFIX_WILDCARD,
    LexiconMatcher,
    normalize_text,
)
from curbline.operators.joins import lookup_join
from curbline.operators.ranking import top_n_per_group
from curbline.sources.workspace import materialize, materialize_with_stats

SEED_WEIGHTS = {
    term: weight for weight, terms in SEED_TERMS.items() for term in terms.split(", ")
}

_RESULT_SCHEMA = (
    "struct<score:double,scale:double,matches:array<struct<term:string,times:bigint>>>"
)
_MATCHES_ARROW_TYPE = pa.list_(pa.struct({"term": pa.string(), "times": pa.int64()}))
_MATCH_RESULT_TYPE = pa.struct(
    {"score": pa.float64(), "scale": pa.float64(), "matches": _MATCHES_ARROW_TYPE}
)
_SMOOTHING_WORDS = 100
_STEM_LENGTHS = range(3, 9)
_MIN_MENTIONS = 3
_MIN_LIFT = 5
_EM_ITERATIONS = 400
_PRIOR_STRENGTH = 0.1
_TERM_PENALTY = 0.1
_MIN_WEIGHT = 0.5


@dataclass(frozen=True)
class ToxicityLexicon:
    """Weighted terms in :class:`LexiconMatcher` format, and phrases exempt from matching."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTION_PHRASES

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 and its contributing ``matches``, based only on ``text``.

        The score is ``1 - exp(-w / sqrt(words + 100))``, where ``w`` is the total match weight.
        Square-root length normalization keeps an isolated match from flagging a long document,
        without letting padding mask heavily toxic text. Texts are never truncated, and no shuffle
        is needed.

        Null or empty texts score 0, and identical texts get the same score. All rows and columns
        are preserved, except that existing ``score`` and ``matches`` columns are overwritten.
        Empty input gives an empty result.
        """
        scored = docs.withColumn("score", _score_text(self.weights, self.exceptions))
        return scored.withColumns(
            {"score": col("score.score"), "matches": col("score.matches")}
        )

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = 20_000,
        max_new_terms: int = 500,
    ) -> ToxicityLexicon:
        """Reweight and extend the lexicon using ``labels`` of ``doc_id`` and ``toxic`` (0 or 1).

        Uses at most ``sample_rows`` labelled documents. The candidate terms are the
        ``max_new_terms`` words and stems most over-represented in the toxic ones. All weights are
        fitted jointly, so a word that only co-occurs with toxic terms gets no weight.

        Null labels and ids are ignored, and a document with conflicting labels counts as toxic.
        With no labels, the lexicon is unchanged.
        """
        sample = _build_labelled_sample(docs, labels, sample_rows)
        prior = dict.fromkeys(
            _select_high_lift_terms(sample, max_new_terms), 0.0
        ) | dict(self.weights)
        matched_docs = (
            sample.withColumn("found", _score_text(prior, self.exceptions))
            .where(F.size("found.matches") > 0)
            .select("doc_id", "toxic", "found.scale", "found.matches")
            .toArrow()
        )
        weights = _fit_weights(matched_docs.sort_by("doc_id"), prior)
        selected_terms = [
            term for term in weights if prior[term] or weights[term] >= _MIN_WEIGHT
        ]
        return ToxicityLexicon(
            {term: weights[term] for term in selected_terms}, self.exceptions
        )


def _score_text(weights: Mapping[str, float], exceptions: Sequence[str]) -> Column:
    """Score ``text`` into a struct of ``score``, length-based ``scale`` and ``matches``."""

    def score_batch(texts: pa.Array) -> pa.Array:
        matcher = LexiconMatcher(weights, exceptions)
        results = []
        for text in texts.to_pylist():
            normalized = normalize_text(text or "")
            matches = sorted(matcher.count(normalized).items())
            scale = (normalized.count(" ") + 1 + _SMOOTHING_WORDS) ** -0.5
            raw_score = scale * sum(weights[term] * count for term, count in matches)
            results.append((1 - math.exp(-raw_score), scale, matches))
        return pa.array(results, _MATCH_RESULT_TYPE)

    return map_text_batches(score_batch, _RESULT_SCHEMA, col("text"))


def _build_labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    doc_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = materialize_with_stats(
        doc_labels.orderBy(xxhash64("doc_id")).limit(max_rows)
    )
    labelled = lookup_join(
        docs.select("doc_id", "text"), sampled_labels, ["doc_id"], "inner"
    )
    return materialize(
        top_n_per_group(labelled, ["doc_id"], ["text"], 1, "rank").drop("rank")
    )


def _select_high_lift_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Return the words and stems that occur far more often in toxic documents than in others."""

    def count_doc_frequencies(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            counts_by_label = Counter(), Counter()
            for row in batch.to_pylist():
                counts_by_label[row["toxic"]].update(
                    set(normalize_text(row["text"] or "").split())
                )
            if words := list(counts_by_label[0].keys() | counts_by_label[1].keys()):
                clean, toxic = (
                    [counts.get(word, 0) for word in words]
                    for counts in counts_by_label
                )
                yield pa.record_batch({"term": words, "toxic": toxic, "clean": clean})

    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    by_term = sample.mapInArrow(
        count_doc_frequencies, "term string, toxic long, clean long"
    ).groupBy("term")
    word_counts = materialize_with_stats(
        by_term.agg(*sums), odds=(F.sum("toxic") + 1) / (F.sum("clean") + 1)
    )

    stems = [
        when(
            length("term") > size, concat(left("term", lit(size)), lit(PREFIX_WILDCARD))
        )
        for size in _STEM_LENGTHS
    ]
    lift = col("toxic") / (col("clean") + 1) / (word_counts.figures["odds"] or 1.0)
    top_terms = (
        word_counts.rows.withColumn(
            "term", explode(array_compact(array("term", *stems)))
        )
        .groupBy("term")
        .agg(*sums, count_if(col("toxic") > 0).alias("forms"))
        .where((col("forms") > 1) | ~col("term").endswith(PREFIX_WILDCARD))
        .where((col("toxic") >= _MIN_MENTIONS) & (lift >= _MIN_LIFT))
        .orderBy((col("toxic") * log(lift)).desc(), "term")
        .limit(max_terms)
    )
    return [row.term for row in top_terms.collect()]


def _fit_weights(
    matched_docs: pa.Table, prior: Mapping[str, float]
) -> dict[str, float]:
    """Fit term weights that maximize the label likelihood, treating scores as probabilities.

    The score is a noisy-OR of the matches, so expectation maximization applies. The E-step splits
    responsibility for each toxic document among its terms. The M-step sets each term's weight to
    its responsibility per length-normalized occurrence, regularized toward the prior.
    """
    terms = list(prior)
    matches = matched_docs["matches"].combine_chunks()
    doc_idx = pc.list_parent_indices(matches).to_numpy()
    term_idx = pc.index_in(
        matches.flatten().field("term"), pa.array(terms, pa.string())
    ).to_numpy()
    exposure = (
        matches.flatten().field("times").to_numpy()
        * matched_docs["scale"].to_numpy()[doc_idx]
    )
    total_exposure = np.bincount(term_idx, exposure, len(terms))
    is_toxic = matched_docs["toxic"].to_numpy()[doc_idx]
    doc_idx = doc_idx[is_toxic]
    term_idx = term_idx[is_toxic]
    exposure = exposure[is_toxic]

    prior_weights = np.array(list(prior.values()), float)
    regularization = np.where(prior_weights > 0, _PRIOR_STRENGTH, _TERM_PENALTY)
    weights = np.maximum(prior_weights, 1.0)
    for _ in range(_EM_ITERATIONS):
        contribution = weights[term_idx] * exposure
        responsibility = (
            contribution
            / -np.expm1(-np.bincount(doc_idx, contribution) - 0.01)[doc_idx]
        )
        total_responsibility = np.bincount(term_idx, responsibility, len(terms))
        weights = (total_responsibility + regularization * prior_weights) / (
            total_exposure + regularization
        )
    return dict(zip(terms, weights.round(3).tolist(), strict=True))
