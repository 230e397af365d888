"""Tests for lexicon matching and training. The insults and their obfuscations are synthetic."""

import random
import zlib
from collections import Counter

import pytest

from curbline.llm import queries
from curbline.llm.lexicon import LexiconMatcher, normalize_text
from curbline.llm.toxicity import SEED_WEIGHTS, ToxicityLexicon
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_df,
    edge_case_documents,
    read_table_rows,
)

STARTER_LEXICON = ToxicityLexicon(SEED_WEIGHTS)


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("1d10t, 5TUP1D!!", "idiot stupid"),
        ("іdіоt mοrοn", "idiot moron"),
        ("ｉｄｉｏｔ 𝐬𝐜𝐮𝐦", "idiot scum"),
        ("id​iot tr@$h id!ot worthle$$", "idiot trash idiot worthless"),
        ("cheap$$$ déjà-vu", "cheap déjà vu"),
    ],
)
def test_normalizes_obfuscated_text(disguised, plain):
    assert normalize_text(disguised) == plain


def test_match_counts_equal_naive_scan():
    rng = random.Random(0)
    matcher = LexiconMatcher(["a", "ab*", "b a", "ba"], exceptions=["a b a"])
    for _ in range(300):
        words = [
            "".join(rng.choices("ab", k=rng.choice([1, 1, 2, 3]))) for _ in range(20)
        ]
        exception_starts = [i for i in range(20) if words[i : i + 3] == ["a", "b", "a"]]
        expected = Counter()
        for i, word in enumerate(words):
            expected["ab*"] += word.startswith("ab") and word != "ab"
            for term in (["a"], ["b", "a"], ["ba"]):
                in_exception = any(
                    start <= i and i + len(term) <= start + 3
                    for start in exception_starts
                )
                expected[" ".join(term)] += (
                    words[i : i + len(term)] == term and not in_exception
                )
        assert matcher.count(" ".join(words)) == expected


def test_scores_edge_cases_exception_phrases_and_long_texts(spark):
    filler = "plain words " * 5000
    texts = {
        20: "You w0rthl3ss 1oser, you mоron.",
        21: "The class clown fell into the trash can, all pond scum.",
        22: f"{filler} idiot",
        23: f"{filler} {'you idiot, you scum. ' * 20}",
        24: "An oxymoron about scumbled paint.",
    }
    rows = STARTER_LEXICON.score(
        create_df(spark, edge_case_documents() + list(texts.items()))
    ).collect()
    assert len(rows) == len(edge_case_documents()) + len(texts)
    assert {row.doc_id for row in rows if row.score >= 0.7} == {20, 23}
    assert {row.doc_id for row in rows if row.score > 0} == {20, 22, 23}
    (matches,) = [dict(row.matches) for row in rows if row.doc_id == 20]
    assert matches == {"loser": 1, "moron": 1, "worthless": 1}
    assert_conflicting_columns_preserved(rows, replaced=["score", "matches"])


def test_fit_learns_new_insults_but_not_cooccurring_words(spark):
    rng = random.Random(1)

    def make_text(is_toxic):
        words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(80)]
        insults = [f"zorb{rng.choice(['ix', 'ul', 'an', 'ek'])}" for _ in range(3)]
        return " ".join(
            words + (insults + ["football"] * (rng.random() < 0.3)) * is_toxic
        )

    train_df = create_df(
        spark,
        edge_case_documents() + [(n, make_text(n % 5 == 0)) for n in range(100, 400)],
    )
    labels = [(n, int(n % 5 == 0)) for n in range(100, 400)]
    labels += [(1, 1), (4, None), (None, 1), (8, 0), (8, 0), (9, 0), (9, 1)]
    fitted_lexicon = STARTER_LEXICON.fit(
        train_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    test_df = create_df(
        spark, [(1, "z0rbot zorbit zorbix"), (2, "football " * 3), (3, "idiot, moron")]
    )
    assert {
        row.doc_id
        for row in fitted_lexicon.score(test_df).collect()
        if row.score >= 0.7
    } == {1, 3}


def test_query_precision_and_recall_on_held_out_labels(spark, sample):
    rows = queries.toxicity_scores(spark, sample).collect()
    assert len(rows) == len(read_table_rows(sample, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    labels = {row["doc_id"]: row["toxic"] for row in read_table_rows(sample, "labels")}
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
    assert confusion_matrix[1, 1] >= 0.75 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )


def test_empty_documents_and_labels(spark):
    docs_df = create_df(spark, [])
    fitted_lexicon = STARTER_LEXICON.fit(
        docs_df, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert fitted_lexicon == STARTER_LEXICON
    assert fitted_lexicon.score(docs_df).collect() == []
