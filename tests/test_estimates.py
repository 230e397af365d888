"""Tests for sampling and approximate aggregations, validated against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from curbline.analytics import sketches
from curbline.analytics.queries import approx_delay_quantiles, approx_distinct_addresses
from curbline.catalog import expand_sql
from curbline.operators.queries import DEFAULT_SAMPLE_FRACTION, sample_split
from curbline.operators.sampling import mark_sample
from curbline.quality.queries import stratified_review_sample
from curbline.sources.tables import read_table, row_position
from tests.support import assert_same_rows, to_multiset, write_data_dir, run_sql


def is_plausible(count, expected):
    return abs(count - expected) <= 5 * math.sqrt(expected) + 2


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.1") if request.param == "sample" else awkward_dir


def test_sample_split_is_deterministic_and_writes_only_sampled_rows(
    spark, data_root, tmp_path
):
    input_dir = str(data_root / "sf0.1")
    sample_path = str(tmp_path / "sample")
    raw_df = read_table(spark, input_dir, "pickups_citystate")
    split_df = sample_split(spark, input_dir, sample_path=sample_path)
    sample = to_multiset(split_df.where("in_sample").drop("in_sample"))
    assert split_df.drop("in_sample").exceptAll(raw_df).isEmpty()
    assert is_plausible(sample.total(), DEFAULT_SAMPLE_FRACTION * raw_df.count())
    assert to_multiset(spark.read.parquet(sample_path)) == sample
    assert (
        to_multiset(
            sample_split(spark, input_dir, seed=1).where("in_sample").drop("in_sample")
        )
        != sample
    )


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    input_dir = write_data_dir(tmp_path, street_renames=[("A", "B")] * 10_000)
    marked_df = mark_sample(
        read_table(spark, input_dir, "street_renames"), row_position(), 0.1, seed=0
    )
    assert is_plausible(marked_df.where("in_sample").count(), 1000)


def test_stratified_sample_fills_quota_for_each_stratum(spark, set_conf, data_dir):
    archive = to_multiset(run_sql("FROM pickup_archive", data_dir)[1])
    stratum_sizes = Counter(
        (source, city) for _, _, city, _, source in archive.elements()
    )
    sample = stratified_review_sample(spark, data_dir).collect()
    assert Counter((row.source, row.city) for row in sample) == {
        stratum: min(size, 20) for stratum, size in stratum_sizes.items()
    }
    assert all(
        row.stratum_rows == stratum_sizes[row.source, row.city] for row in sample
    )
    assert to_multiset(row[:5] for row in sample) <= archive
    set_conf("spark.sql.shuffle.partitions", "3")
    assert_same_rows(stratified_review_sample(spark, data_dir), sample)


def test_stratified_sample_weights_duplicates_by_frequency(spark, tmp_path):
    streets = ["HOT"] * 50 + [f"{number} OAK ST" for number in range(50)]
    archive = [
        (None, street, str(city), "NY", "Acme")
        for city in range(100)
        for street in streets
    ]
    sample_df = stratified_review_sample(
        spark, write_data_dir(tmp_path, pickup_archive=archive)
    )
    assert is_plausible(sample_df.where(col("street_address") == "HOT").count(), 1000)


def test_approx_distinct_addresses_are_within_tolerance(spark, data_dir):
    sql = """
        SELECT source, month, count(*), count(DISTINCT (street_address, city, state))
        FROM (SELECT *, date_trunc('month', datetime)::DATE AS month FROM pickup_archive)
        WHERE datetime IS NOT NULL AND street_address <> ''
        GROUP BY ROLLUP (source, month)
    """
    exact = {row[:3]: row[3] for row in run_sql(sql, data_dir)[1]}
    estimated = {
        row[:3]: row[3] for row in approx_distinct_addresses(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - count) <= max(2, 0.05 * count)
        for key, count in exact.items()
    )


def test_duplicate_rows_do_not_change_distinct_estimates(spark, data_root):
    def estimate_distinct(df):
        return sketches.estimate_distinct_addresses(
            sketches.address_summaries(df)
        ).drop("pickups")

    archive_df = read_table(spark, str(data_root / "sf0.1"), "pickup_archive")
    assert_same_rows(
        estimate_distinct(archive_df.union(archive_df).repartition(5)),
        estimate_distinct(archive_df),
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_finds_frequent_text_at_threshold_in_long_tailed_data(spark, partitions):
    id_col = col("id")
    text_col = (
        when(id_col < 50, "edge")
        .when(id_col < 99, "below")
        .when(id_col < 30_000, "hot")
    )
    df = spark.range(0, 100_000, 1, partitions).select(
        text_col.otherwise(id_col.cast("string")).alias("text")
    )
    assert_same_rows(
        sketches.find_frequent_texts(df, "text", 0.0005),
        [("EDGE", 50), ("HOT", 29_901)],
    )


def test_approx_delay_quantiles_are_within_rank_tolerance(spark, data_dir):
    sql = """
        SELECT source, date_trunc('month', received_at)::DATE,
            list_sort(list(date_diff('second', datetime, date_trunc('second', received_at))))
        FROM (${dated_feed_rows}) WHERE datetime IS NOT NULL GROUP BY 1, 2
    """
    exact = {row[:2]: row[2] for row in run_sql(expand_sql(sql), data_dir)[1]}
    estimated = approx_delay_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.pickups for row in estimated} == {
        key: len(v) for key, v in exact.items()
    }
    for row in estimated:
        delays = exact[row[:2]]
        tolerance = 0.002 * row.pickups + 1
        assert row.delay_p50 <= row.delay_p90 <= row.delay_p99
        for quantile, delay in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = bisect_left(delays, delay) + 1
            max_rank = bisect_right(delays, delay)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * row.pickups <= max_rank + tolerance
            )
