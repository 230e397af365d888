"""Tests for joins, ranking and graph traversal on inputs with skewed keys or long chains."""

import random
from itertools import pairwise

import pytest
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    lit,
    rand,
    repeat,
    sort_array,
    spark_partition_id,
    when,
)

from curbline.operators.graphs import resolve_chains, label_connected_components
from curbline.operators.joins import fits_broadcast, lookup_join
from curbline.operators.ranking import (
    ranked_in_order,
    top_n_per_group,
    add_previous_value,
)
from curbline.sources.workspace import materialize_with_stats
from tests.support import assert_same_rows


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    if request.param == "shuffle":
        request.getfixturevalue("nothing_broadcast")


def test_only_small_tables_fit_broadcast_threshold(spark):
    assert fits_broadcast(
        materialize_with_stats(spark.range(100).select(lit("x").alias("text")))
    )
    wide_df = spark.range(100).select(repeat(lit("x"), 2**20).alias("text"))
    assert not fits_broadcast(materialize_with_stats(wide_df))


@pytest.mark.usefixtures("nothing_broadcast")
def test_lookup_join_spreads_hot_key_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "32")
    df = spark.range(0, 64_000, 1, 32).select(
        when(rand(1) < 0.5, col("id")).alias("key")
    )
    lookup_df = materialize_with_stats(
        df.distinct().withColumn("value", coalesce("key", lit(-1)))
    )
    joined_df = lookup_join(df, lookup_df, ["key"])
    correct_count = count_if(col("value") == coalesce("key", lit(-1)))
    partition_counts = [
        count
        for _, count in joined_df.groupBy(spark_partition_id())
        .agg(correct_count)
        .collect()
    ]
    assert sum(partition_counts) == 64_000
    assert max(partition_counts) < 64_000 / 8


@pytest.mark.usefixtures("nothing_broadcast")
def test_lookup_join_matches_hot_key_across_integer_types(spark):
    df = spark.range(0, 1000, 1, 8).select(lit(7).cast("int").alias("id"))
    assert (
        lookup_join(
            df, materialize_with_stats(spark.range(10)), ["id"], "inner"
        ).count()
        == 1000
    )


@pytest.mark.parametrize("count", [3, 1200])
def test_top_n_per_group(spark, count):
    df = spark.range(0, 9000, 1, 4).withColumn("group", when(col("id") < 2, "small"))
    large_group_rows = [(9000 - rank, None, rank) for rank in range(1, count + 1)]
    top_df = top_n_per_group(df, ["group"], [desc("id")], count, "rank")
    assert_same_rows(top_df, [(1, "small", 1), (0, "small", 2), *large_group_rows])


def test_ranks_are_consecutive_across_range_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_df = ranked_in_order(spark.range(500), [desc("id")], "rank")
    assert_same_rows(ranked_df, [(n, 499 - n) for n in range(500)])


def test_previous_value_crosses_range_partition_boundaries(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(1000).withColumn(
        "group", when(col("id") < 900, "hot").otherwise("rest")
    )
    lagged_df = add_previous_value(df, ["group"], ["id"], "id", "previous").select(
        "id", "previous"
    )
    assert_same_rows(
        lagged_df, [(n, None if n in (0, 900) else n - 1) for n in range(1000)]
    )


@pytest.mark.usefixtures("either_join")
def test_connected_components_of_path_star_and_isolated_nodes_across_partitions(
    spark, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = list(range(300))
    star = list(range(300, 900))
    edges = [*pairwise(path), *[(leaf, star[-1]) for leaf in star], (900, 900), (1, 0)]
    labeled_df = label_connected_components(
        spark.range(902),
        "id",
        spark.createDataFrame(edges, "a long, b long"),
        "component",
    )
    components = (
        labeled_df.groupBy("component").agg(sort_array(collect_list("id"))).collect()
    )
    assert sorted(members for _, members in components) == [path, star, [900], [901]]
    assert all(label in members for label, members in components)


@pytest.mark.usefixtures("either_join")
def test_resolve_chains_matches_sequential_traversal(spark):
    rng = random.Random(3)
    edges = {node: rng.randrange(204) for node in range(200)}
    edges |= {node: node + 1 for node in range(1000, 1130)} | {-1: -1, -2: -1}

    def traverse(node):
        for hops in range(len(edges) + 1):
            if node not in edges:
                return node, hops
            node = edges[node]
        return None

    chains = resolve_chains(
        spark.createDataFrame(list(edges.items()), "node long, target long")
    )
    rows = chains.rows.collect()
    actual = {row.node: (row.target, row.hops) if row.ended else None for row in rows}
    assert actual == {node: traverse(node) for node in edges}
