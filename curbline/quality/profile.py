"""Profile raw feed columns and audit the impact of current or proposed rewrite rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    regexp_extract_all,
    split,
    upper,
    when,
)

from curbline import vocabulary
from curbline.functions.groups import weighted_mode
from curbline.functions.rules import collection_literal, contains
from curbline.functions.text import (
    clean,
    filled_or_null,
    is_non_empty,
    collapse_whitespace,
)
from curbline.operators.columns import compute_once, union_all
from curbline.plans.feeds import RawFeeds

# Ordinals that the number-word rules intentionally match as substrings.
_ALLOWED_WORDS = ("FOURTH", "SIXTH", "SEVENTH")

_NUMBER_WORDS = [word for word, _, _ in vocabulary.NUMBER_WORDS]
_FREETEXT_SEARCH_TEXTS = [
    *vocabulary.AIRPORT_KEYWORDS,
    *[rule.find for rule in vocabulary.STREET_TYPE_ABBREVIATIONS],
]

# Substrings that the rules match regardless of word boundaries, keyed by raw column.
SEARCH_TEXTS = {
    "street": _NUMBER_WORDS,
    "street_address": _NUMBER_WORDS,
    "city_state": list(vocabulary.AIRPORT_CODES),
    "pick_up_address": [text for text in _FREETEXT_SEARCH_TEXTS if text.isalpha()],
}


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return null, blank, padded and distinct counts, max length and mode for each string column.

    All columns are profiled in one scan. Values are counted first, so later aggregations only
    process distinct values.
    """
    raw, value = col("raw"), col("value")
    value_counts_df = (
        df.select(*columns)
        .unpivot([], list(columns), "column_name", "raw")
        .groupBy("column_name", clean(raw).alias("value"))
        .agg(
            count("*").alias("rows"),
            count_if(raw.startswith(" ") | raw.endswith(" ")).alias("padded"),
            F.max(length(raw)).alias("length"),
        )
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)))

    non_empty_count = when(is_non_empty(value), col("rows")).otherwise(0)
    profile_df = value_counts_df.groupBy("column_name").agg(
        F.sum("rows").alias("row_count"),
        sum_if("rows", value.isNull()).alias("null_count"),
        sum_if("rows", value == "").alias("blank_count"),
        sum_if("padded", value != "").alias("padded_count"),
        F.max("length").alias("max_length"),
        count_if(value != "").alias("distinct_count"),
        weighted_mode(filled_or_null(value), non_empty_count).alias("top_value"),
        F.max(non_empty_count).alias("top_count"),
    )
    # Report every column even when the input is empty.
    column_names_df = df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    count_cols = [name for name in profile_df.columns if name.endswith("_count")]
    return column_names_df.join(profile_df, "column_name", "left").fillna(0, count_cols)


def profile_feeds(raw_feeds: RawFeeds) -> DataFrame:
    """Profile every field of each feed, labeling the results by ``layout``."""
    return union_all(
        profile_columns(raw_df, feed.layout.fields).select(
            lit(feed.name).alias("layout"), "*"
        )
        for feed, raw_df in raw_feeds.items()
    )


def find_substring_collisions(raw_feeds: RawFeeds) -> DataFrame:
    """Find raw words that contain a rule's search text as a proper substring, with row counts."""
    collisions_df = union_all(
        _count_words_containing(raw_df, field, SEARCH_TEXTS[field])
        for feed, raw_df in raw_feeds.items()
        for field in feed.layout.address_fields
        if field in SEARCH_TEXTS
    )
    return collisions_df.groupBy("column_name", "search_text", "word").agg(
        count("*").alias("row_count")
    )


def _count_words_containing(
    raw_df: DataFrame, column: str, search_texts: list[str]
) -> DataFrame:
    word = col("word")
    search_text = col("search_text")
    words = array_distinct(regexp_extract_all("text", lit("[A-Z]+"), 0))
    return (
        raw_df.select(upper(column).alias("text"))
        .select(
            explode(when(contains(*search_texts)(col("text")), words)).alias("word")
        )
        .where(~word.isin(*_ALLOWED_WORDS))
        .withColumn(
            "search_text", explode(collection_literal(search_texts, "array<string>"))
        )
        .where(word.contains(search_text) & (word != search_text))
        .withColumn("column_name", lit(column))
    )


def diff_words(df: DataFrame, before_col: str, after_col: str) -> DataFrame:
    """Summarize the words removed and added between two versions of a string column.

    Changed rows are grouped by their diff, reducing millions of rows to a short list with a count
    and an example for each entry.
    """

    def word_difference(left_col: str, right_col: str) -> Column:
        word_arrays = [
            split(collapse_whitespace(name), " ") for name in (left_col, right_col)
        ]
        return array_join(array_except(*word_arrays), " ")

    return (
        compute_once(df, before_col, after_col)
        .where(col(before_col) != col(after_col))
        .groupBy(
            word_difference(before_col, after_col).alias("lost"),
            word_difference(after_col, before_col).alias("gained"),
        )
        .agg(count("*").alias("row_count"), F.min(before_col).alias("example"))
    )
