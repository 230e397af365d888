"""Tests for exact deduplication against SQL and brute-force reference implementations."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, struct

from curbline.llm import queries
from curbline.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_df,
    edge_case_documents,
    get_physical_plan,
    query_table,
)
from tests.support import assert_same_rows


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


def test_query_matches_reference_sql(spark, sample):
    expected = query_table(queries.EXACT_DUPLICATE_GROUPS_SQL, sample, "documents")
    assert_same_rows(queries.exact_duplicate_groups(spark, sample), expected)


@pytest.mark.usefixtures("nothing_broadcast")
@pytest.mark.parametrize("fan_in", [2, 8])
def test_multi_round_merge_handles_edge_cases_and_skew(spark, fan_in):
    rows = edge_case_documents() + [
        (100 + n, "hot" if n % 3 else f"text {n % 70}") for n in range(900)
    ]
    rows += [(20, " hot"), (21, "hot "), (22, "Hot"), (23, "\nhot")]
    assert_same_rows(
        find_exact_duplicates(create_df(spark, rows, partitions=11), fan_in),
        brute_force_dedup(rows),
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    deduplicated = drop_exact_duplicates(
        create_df(spark, edge_case_documents() * 2)
    ).collect()
    expected = [row[:1] for row in brute_force_dedup(edge_case_documents()) if row[3]]
    assert_same_rows([row[:1] for row in deduplicated], expected)
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input(spark):
    assert find_exact_duplicates(create_df(spark, [])).collect() == []


def test_merge_runs_uses_sort_aggregate_and_separates_hash_collisions(spark):
    entries_df = spark.range(16).select(
        lit(b"same digest").alias("digest"),
        (col("id") % 2).alias("witness"),
        col("id").alias("run"),
        struct("id").alias("smallest"),
        lit(1).alias("group_size"),
    )
    merged_df = merge_runs(entries_df, runs=16, fan_in=4)
    plan = get_physical_plan(merged_df)
    assert plan.count("REPARTITION_BY_NUM") == 2
    assert "SortAggregate" in plan and "HashAggregate" not in plan
    assert_same_rows(merged_df.select("smallest.id", "group_size"), [(0, 8), (1, 8)])
