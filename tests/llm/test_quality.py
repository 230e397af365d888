"""Tests for quality metrics, quantile sketch accuracy and per-group thresholds."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from curbline.llm import quantiles, queries
from curbline.llm.quality import evaluate_quality, filter_by_quality
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_df,
    edge_case_documents,
    random_text,
    read_table_rows,
    split_words,
)
from tests.support import assert_same_rows


def expected_base_counts(doc_id, text, *_):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_query_matches_reference_counts_and_labels(spark, sample):
    rows = queries.quality_verdicts(spark, sample).collect()
    docs = read_table_rows(sample, "documents")
    assert_same_rows(
        [row[:7] for row in rows], [expected_base_counts(*row.values()) for row in docs]
    )
    assert not any(row.kept and row.base_failed for row in rows)
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample, "labels")
    }
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]


def test_counts_for_edge_cases_and_repetitive_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b\n", "\n", "\r\n", "é ", "<#>", "\x0b", "\x1f"]
    rows = [
        (100 + n, "".join(rng.choices(fragments, k=n % 60))) for n in range(600)
    ] + edge_case_documents()
    evaluated = evaluate_quality(create_df(spark, rows)).collect()
    assert_same_rows(
        [row[:7] for row in evaluated], [expected_base_counts(*row) for row in rows]
    )
    assert all(row.kept in (True, False) for row in evaluated)
    filtered = filter_by_quality(create_df(spark, rows)).collect()
    assert_same_rows(
        [row[:1] for row in filtered], [row[:1] for row in evaluated if row.kept]
    )
    assert_conflicting_columns_preserved(filtered)


def test_merged_sketches_stay_within_error_bound(spark):
    rng = np.random.default_rng(0)
    values = np.concatenate([np.zeros(1000), rng.lognormal(0, 3, 9000)])
    df = spark.createDataFrame(
        pa.table({"part": rng.integers(7, size=10_000), "value": values})
    )
    merged_df = quantiles.merge(quantiles.sketch(df, ["part"], "value"), [])
    assert_same_rows(merged_df, quantiles.sketch(df, [], "value"))
    probabilities = {"low": 0.05, "quartile": 0.25, "median": 0.5, "high": 0.999}
    count, *estimates = quantiles.estimate_quantiles(
        merged_df, [], probabilities
    ).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert count == 10_000
    assert estimates == pytest.approx(exact, rel=quantiles.RELATIVE_ERROR)


@pytest.mark.usefixtures("nothing_broadcast")
def test_thresholds_are_applied_per_group(spark):
    rng = random.Random(1)

    def make_symbol_heavy_text():
        return random_text(rng, 60, 10**6).replace(" ", "& ")

    rows = [(n, random_text(rng, 60, 10**6), "en", "news") for n in range(300)]
    rows += [(n, make_symbol_heavy_text(), "en", None) for n in range(300, 360)]
    group_by_doc_id = {
        1000: ("en", "news"),
        1001: ("en", None),
        1002: ("en", "tiny"),
        1003: (None, "x"),
    }
    text = make_symbol_heavy_text()
    rows += [(doc_id, text, *group) for doc_id, group in group_by_doc_id.items()]
    rejected = evaluate_quality(create_df(spark, rows)).where("NOT kept").collect()
    assert {row.doc_id: row.unusual for row in rejected} == dict.fromkeys(
        [1000, 1002, 1003], ["symbols"]
    )


def test_empty_input(spark):
    assert evaluate_quality(create_df(spark, [])).collect() == []
