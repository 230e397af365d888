"""Iterative graph algorithms that converge in a number of passes logarithmic in the path length."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from curbline.operators.joins import lookup_join
from curbline.sources.workspace import MaterializedFrame, materialize_with_stats

# Limits each task to buffering about a million edges, regardless of partition size.
_MAX_BUFFERED_BATCHES = 100


def label_connected_components(
    rows: DataFrame, node_column: str, links: DataFrame, component_column: str
) -> DataFrame:
    """Label each row with its node's connected component, given undirected edges ``(a, b)``.

    Each pass assigns the nodes pseudo-random priorities. Every task computes components over its
    local edges and emits each component's minimum-priority node as a candidate label. Each node is
    then merged into its minimum-priority candidate, and the resulting self-loops are dropped.

    This is randomised contraction (Bögeholz, Brand and Todor, 2020) with wider neighbourhoods: the
    graph shrinks by a constant factor per pass regardless of topology, and a high-degree node's
    edges stay distributed across tasks. Each label is the ID of a node in the component.
    """
    label_mappings: list[MaterializedFrame] = []
    edges = _normalize_edges(links)
    while edges.count:
        label_mappings.append(
            _propagate_min_labels(edges.rows, seed=len(label_mappings))
        )
        edges = _normalize_edges(_relabel(edges.rows, label_mappings[-1], "a", "b"))

    # Later mappings are smaller, so composing them in reverse order keeps every join small.
    while len(label_mappings) > 1:
        last_mapping = label_mappings.pop()
        label_mappings[-1] = materialize_with_stats(
            _relabel(label_mappings[-1].rows, last_mapping, "component")
        )
    rows = rows.withColumn(component_column, col(node_column))
    return (
        _relabel(rows, label_mappings[0], component_column) if label_mappings else rows
    )


def _normalize_edges(edges: DataFrame) -> MaterializedFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize_with_stats(ordered.where(col("a") != col("b")).distinct())


def _propagate_min_labels(edges: DataFrame, seed: int) -> MaterializedFrame:
    def priority(column: str) -> Column:
        return xxhash64(lit(seed), column).alias(f"{column}_draw")

    # These functions are nested so they are pickled by value and executors don't need this package.
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffered in batched(batches, _MAX_BUFFERED_BATCHES):
            yield label_local_components(pa.Table.from_batches(buffered))

    def label_local_components(table: pa.Table) -> pa.RecordBatch:
        endpoints = pa.chunked_array(table["a"].chunks + table["b"].chunks)
        priorities = np.concatenate([table["a_draw"], table["b_draw"]])
        # Vectorized union-find over nodes indexed in priority order: attach the higher root of each
        # edge to the lower one and compress paths, until no edge spans two components.
        nodes = endpoints.take(np.argsort(priorities)).unique()
        a, b = (pc.index_in(table[endpoint], nodes).to_numpy() for endpoint in "ab")
        parent = np.arange(len(nodes))
        while (is_cross_edge := a != b).any():
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            a = parent[a[is_cross_edge]]
            b = parent[b[is_cross_edge]]
        return pa.record_batch({"a": nodes, "b": nodes.take(parent)})

    with_priorities = edges.select("a", "b", priority("a"), priority("b"))
    candidates = with_priorities.mapInArrow(label_partition, edges.schema).toDF(
        "node", "offer"
    )
    return materialize_with_stats(
        candidates.groupBy("node").agg(
            min_by("offer", priority("offer")).alias("component")
        )
    )


def _relabel(
    rows: DataFrame, label_mapping: MaterializedFrame, *columns: str
) -> DataFrame:
    input_rows = rows
    for column in columns:
        labels = label_mapping.select(
            col("node").alias(column), col("component").alias("_label")
        )
        rows = lookup_join(rows, labels, [column], keys_from=input_rows)
        rows = rows.withColumn(column, coalesce("_label", column)).drop("_label")
    return rows


def resolve_chains(edges: DataFrame) -> MaterializedFrame:
    """Follow directed edges ``(node, target)``, at most one per node, to the end of each chain.

    Returns ``node``, the ``target`` reached, the number of ``hops`` and ``ended``, which is false
    if the chain runs into a cycle. Pointer jumping doubles the distance covered in each pass.
    Chains of every length up to the longest exist, so once a pass resolves no new chain, only
    cycles remain.
    """

    def materialize_chains(df: DataFrame) -> MaterializedFrame:
        return materialize_with_stats(df, ended=count_if("ended"))

    chains = materialize_chains(
        edges.withColumns({"hops": lit(1).cast("long"), "ended": lit(False)})
    )
    prev_ended_count = -1
    while prev_ended_count < chains.figures["ended"] < chains.count:
        prev_ended_count = chains.figures["ended"]
        successors = chains.select(
            col("node").alias("target"),
            struct("target", "hops", "ended").alias("onward"),
        )
        chains = materialize_chains(
            lookup_join(chains.rows, successors, ["target"]).select(
                "node",
                coalesce("onward.target", "target").alias("target"),
                (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
                coalesce("onward.ended", lit(True)).alias("ended"),
            )
        )
    return chains
