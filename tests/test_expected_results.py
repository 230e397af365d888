"""Compare each query that has reference SQL against the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from curbline import catalog
from tests.support import NO_BROADCAST_CONFIG, assert_matches_sql

QUERIES = catalog.get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if catalog.load_expected_sql(name)]
QUERIES_WITH_LOOKUPS = [
    "cluster_street_spellings",
    "correct_street_spelling",
    "diff_redeliveries",
    "fill_missing_city",
    "geocode_pickups",
    "harmonize_addresses",
    "hotspot_zones",
    "publish_anonymous_counts",
    "replace_redelivered_files",
    "resolve_place_keywords",
    "resolve_place_prefixes",
    "resolve_street_renames",
    "resume_interrupted_load",
    "standardize_with_user_rules",
    "stream_address_bursts",
    "suggest_rewrite_rules",
    "unresolved_localities",
]
CASES = [
    *[
        (name, dataset)
        for name in QUERIES_WITH_SQL
        for dataset in ("sample", "awkward")
    ],
    *[(name, "awkward without broadcasts") for name in QUERIES_WITH_LOOKUPS],
    *[(name, "empty") for name in QUERIES],
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_dir, empty_dir):
    """Yield a future per selected case, run concurrently since small queries are latency-bound."""
    data_dirs = {"sample": str(data_root / "sf0.01"), "empty": empty_dir}

    def check_query(name, dataset):
        session = spark.newSession()
        data_dir = data_dirs.get(dataset, awkward_dir)
        for key, value in (
            NO_BROADCAST_CONFIG.items() if "without broadcasts" in dataset else ()
        ):
            session.conf.set(key, value)
        result_df = QUERIES[name](session, data_dir)
        if name in QUERIES_WITH_SQL:
            assert_matches_sql(result_df, catalog.load_expected_sql(name), data_dir)
        else:
            assert result_df.collect() == []

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params["case"] for item in selected_items]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(check_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_expected_result(comparisons, case):
    comparisons[case].result()
