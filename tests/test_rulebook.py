"""Tests for user-defined rewrite rules."""

import pytest

from curbline.operators.rulebook import RULES_PER_PAGE, Rulebook
from tests.support import RULES_SCHEMA, assert_same_rows

RULES = [
    (5, 2, "ends", " AV", " AV", " AVE"),
    (4, 2, "ends", " AVENUE", " AVENUE", " AV"),
    (9, 1, "always", None, ".", None),
    (1, 3, "contains", " CIR", " CIR", " CIRC"),
    (2, 4, "retired", "OAK", "OAK", "ELM"),
    (3, 4, "starts", None, "OAK", "ELM"),
    (6, 4, "equals", "OAK AVE", "", "X"),
]


@pytest.fixture(params=[RULES_PER_PAGE, 2], ids=["one page", "several pages"])
def rulebook(spark, request):
    return Rulebook(
        spark.createDataFrame(RULES, RULES_SCHEMA), page_rules=request.param
    )


@pytest.fixture
def texts(spark):
    rows = [("OAK AVENUE.", 10), ("OAK CIR", 1), ("OAK ST", 100), (None, 1000)]
    return spark.createDataFrame(rows, "text string, rows long")


def test_rewrite_applies_rules_ordered_by_step_then_id(rulebook, texts):
    assert_same_rows(
        rulebook.rewrite(texts.select("text"), "text"),
        [("OAK AVE", 3), ("OAK CIRC", 1), ("OAK ST", 0), (None, 0)],
    )


def test_non_converging_rewrite_stops_at_max_passes(rulebook, texts):
    assert_same_rows(
        rulebook.rewrite_until_stable(texts.select("text"), "text", max_passes=3),
        [
            ("OAK AVE", 1, True),
            ("OAK CIRCCC", 3, False),
            ("OAK ST", 0, True),
            (None, 0, True),
        ],
    )


def test_hits_include_rules_that_never_match(rulebook, texts):
    hits_df = rulebook.hits(texts, "text", weight="rows").drop("step_no")
    matched_rules = [
        (9, 111, 10, 1),
        (4, 10, 10, 1),
        (5, 10, 10, 1),
        (1, 1, 1, 1),
        (6, 10, 0, 0),
    ]
    assert_same_rows(hits_df, [*matched_rules, (2, 0, 0, 0), (3, 0, 0, 0)])


def test_hundreds_of_chained_rules_apply_sequentially(spark):
    increment_rules = [(n, n, "equals", str(n), str(n), str(n + 1)) for n in range(300)]
    rulebook = Rulebook(spark.createDataFrame(increment_rules, RULES_SCHEMA))
    texts_df = spark.createDataFrame(
        [("0",), ("63",), ("64",), ("299",), ("X",)], "text string"
    )
    expected = [("300", 300), ("300", 237), ("300", 236), ("300", 1), ("X", 0)]
    assert_same_rows(rulebook.rewrite(texts_df, "text"), expected)
