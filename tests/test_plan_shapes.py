"""Tests for the physical plan properties that keep jobs fast on large inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from curbline import catalog
from curbline.plans.feeds import read_feeds, standardize_feeds
from curbline.plans.jobs import standardize_deliveries
from curbline.sources import landing, tables
from curbline.sources.tables import read_table
from curbline.streaming.inputs import REPLAY_BATCHES

QUERIES = catalog.get_all_queries()
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def small(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_standardization_has_no_shuffle_python_udf_or_oversized_codegen_method(
    spark, small, plan_of, monkeypatch
):
    monkeypatch.setattr(tables, "has_few_splits", lambda _: False)
    deliveries = landing.ParsedDeliveries.of(read_table(spark, small, "landing_files"))
    feed_records_df = standardize_feeds(read_feeds(spark, small))
    for df in (feed_records_df, standardize_deliveries(deliveries, keep=[])):
        assert not re.search("Exchange|Python", plan_of(df))
        method_sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", plan_of(df, "codegen"))
        assert method_sizes
        assert all(0 < int(size) < MAX_COMPILED_METHOD_BYTES for size in method_sizes)


@pytest.mark.parametrize(
    ("name", "loads"),
    [
        ("standardize_landing_files", 1),
        ("replace_redelivered_files", 3),
        # The single-file table is copied first so that it can be replayed in micro-batches.
        ("stream_landing_files", 1 + REPLAY_BATCHES),
    ],
)
def test_each_load_scans_csv_text_once(spark, small, monkeypatch, name, loads):
    scans = []

    def record_scans(write):
        def wrapper(writer, *args, **kwargs):
            plan = writer._df._jdf.queryExecution().executedPlan().toString()
            scans.extend(re.findall(r"Scan \w+ ?\[[^\]]*csv_text", plan))
            write(writer, *args, **kwargs)

        return wrapper

    for method in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter, method, record_scans(getattr(DataFrameWriter, method))
        )
    QUERIES[name](spark, small)
    assert len(scans) == loads


def test_hourly_counts_avoid_expand_operator(spark, small, plan_of):
    assert "Expand" not in plan_of(QUERIES["hourly_pickups_by_city"](spark, small))


def test_source_overlap_avoids_single_partition(spark, small, plan_of):
    assert "SinglePartition" not in plan_of(
        QUERIES["source_address_overlap"](spark, small)
    )


def test_lateness_report_prunes_address_columns_and_parses_each_date_once(
    spark, small, plan_of
):
    plan = plan_of(QUERIES["delivery_lateness"](spark, small))
    assert not any("address" in schema for schema in re.findall("ReadSchema: .*", plan))
    assert plan.count("(?!0000)") == 3


def test_top_addresses_push_down_limit_and_filter_before_shuffle(spark, small, plan_of):
    plan = plan_of(QUERIES["top_addresses_per_city"](spark, small))
    assert re.search(r"row_number\(\), 10, Partial", plan)
    assert re.search(r"PushedFilters: .*IsNotNull\(street_address\)", plan)


@pytest.mark.parametrize(
    "name",
    [
        "geocode_pickups",
        "fill_missing_city",
        "resolve_place_prefixes",
        "resolve_place_keywords",
    ],
)
def test_small_lookups_avoid_shuffle(spark, small, plan_of, name):
    assert not re.search(r"\bExchange", plan_of(QUERIES[name](spark, small)))


@pytest.mark.parametrize(
    "name",
    [
        *catalog.get_package_queries("analytics"),
        *catalog.get_package_queries("quality"),
    ],
)
def test_reports_have_no_cross_join_or_python_udf(spark, small, plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python", plan_of(QUERIES[name](spark, small))
    )
