"""Tests for column cleaning transformations."""

import pytest

from curbline import vocabulary
from curbline.operators import columns, queries
from curbline.operators.rewriting import recode, replace_in_order
from curbline.operators.streets import standardize_words
from curbline.records import STANDARD_COLUMNS
from curbline.sources.tables import read_table


def test_normalizes_headers_and_values_with_special_column_names(spark):
    df = spark.createDataFrame([(" a b\t ", 7, None)], "a string, b int, c string")
    cleaned_df = columns.normalize_values(
        columns.normalize_headers(df.toDF("  Pick up  Address ", "Car.No", "`odd`"))
    )
    assert cleaned_df.columns == ["PICK_UP__ADDRESS", "CAR.NO", "`ODD`"]
    assert cleaned_df.collect() == [("A B\t", "7", None)]


def test_rejects_duplicate_headers_after_normalization(spark):
    with pytest.raises(columns.ColumnError, match="more than one column named TIME"):
        columns.normalize_headers(spark.createDataFrame([(1, 2)], ["Time", "time "]))


def test_error_lists_missing_columns():
    with pytest.raises(
        columns.ColumnError, match=r"feed.csv lacks .* TIME, STREET; it has DATE"
    ):
        columns.require_columns(["date"], ["DATE", "TIME", "STREET"], "feed.csv")


def test_flatten_struct_overwrites_columns_with_same_name(spark):
    df = spark.sql(
        "SELECT 'old' AS city, named_struct('street', 'OAK', 'city', 'RYE') AS street"
    )
    flattened_df = columns.flatten_struct(df, "street")
    assert flattened_df.first().asDict() == {"city": "RYE", "street": "OAK"}


def test_cleaning_is_idempotent(spark, awkward_dir):
    texts_df = read_table(spark, awkward_dir, "pickups_freetext").selectExpr(
        "pick_up_address AS text"
    )
    transforms = [
        columns.normalize_values,
        lambda df: standardize_words(df, "text"),
        lambda df: replace_in_order(df, "text", [vocabulary.PLAZA_EXPANSION]),
        lambda df: recode(df, "text", vocabulary.BOROUGH_TO_CITY_RULES),
    ]
    for transform in transforms:
        cleaned_df = transform(texts_df)
        assert (
            transform(cleaned_df).collect()
            == cleaned_df.collect()
            != texts_df.collect()
        )


def test_projection_and_overwrite_are_not_no_ops(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert (
        tuple(queries.canonical_projection(spark, data_dir).columns) == STANDARD_COLUMNS
    )
    archive_df = read_table(spark, data_dir, "pickup_archive")
    assert (
        queries.conditional_overwrite(spark, data_dir).exceptAll(archive_df).count()
        > 100
    )
