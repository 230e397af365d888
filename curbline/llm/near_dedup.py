"""Near-duplicate detection using LSH on DartMinHash signatures, with exact verification."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from curbline.llm import darts
from curbline.llm.batches import map_text_batches
from curbline.llm.columns import nulls_last_key, text_or_empty
from curbline.llm.selection import filter_kept_documents
from curbline.llm.shingles import build_shingles, find_spanning_edges
from curbline.operators.graphs import label_connected_components
from curbline.operators.joins import lookup_join
from curbline.sources.tables import repartition_by_keys
from curbline.sources.workspace import (
    materialize,
    materialize_with_stats,
    materialize_and_clean_up,
)

_ROW_OVERHEAD_BYTES = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if the weighted Jaccard similarity of their shingles is at least ``threshold``.
    They become a candidate pair if they collide in any of ``bands`` bands of ``band_width``
    signature values. The default false negative rate is one in 20,000 at similarity 0.8 and one in
    five billion at 0.9. Large buckets are split into stripes of about ``stripe_bytes`` of text.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_width: int = 5
    stripe_bytes: int = 2 * 2**20

    def band_keys(self, texts: pa.Array) -> pa.Array:
        """Return each text's LSH bucket key for every band."""
        signatures = darts.compute_minhash_signatures(
            build_shingles(texts, self.shingle_words), self.bands * self.band_width
        )
        keys = signatures.reshape(-1, self.band_width).sum(axis=1).view(np.int64)
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1) * self.bands, keys)


def find_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents into duplicate classes, the connected components of the similarity graph.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest id in the class),
    ``class_size`` and ``kept``, which is true for exactly one row per class. Every edge is
    verified on the full texts, regardless of length, and bucket sizes are not capped.

    Null, empty and blank texts form one class. A text shorter than a shingle only matches texts
    with the same words. A null ``doc_id`` sorts last, and duplicate rows or tied ids still yield
    one kept row. Other columns are ignored, and empty input produces an empty result.
    """
    assignments = materialize_and_clean_up(
        docs.sparkSession, lambda: _assign_duplicate_classes(docs, likeness)
    )
    return assignments.rows.select("doc_id", "class_id", "class_size", "kept")


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, with all columns regardless of name."""
    keys = {
        "doc_id": col("row.doc_id"),
        "node": _text_node_id(text_or_empty("row.text")),
    }
    return filter_kept_documents(
        docs, keys, lambda: _assign_duplicate_classes(docs, likeness)
    )


def _text_node_id(text: Column) -> Column:
    """Hash a text to a graph node id, so exact duplicates share a node and need no comparison."""
    return unhex(substring(sha2(text, 256), 1, 32)).alias("node")


def _assign_duplicate_classes(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    texts = docs.select(
        "doc_id", text_or_empty().alias("text"), _text_node_id(text_or_empty())
    )
    member_key = nulls_last_key(col("doc_id")).withField("node", col("node"))
    bucketed_docs = materialize(
        texts.select(
            "node",
            member_key.withField("copy", monotonically_increasing_id()).alias("member"),
            (octet_length("text") + _ROW_OVERHEAD_BYTES).alias("bytes"),
            map_text_batches(likeness.band_keys, "array<bigint>", col("text")).alias(
                "buckets"
            ),
        )
    )
    labels = materialize_with_stats(
        _label_connected_components(
            _find_bucket_members(bucketed_docs), texts, likeness
        )
    )

    labeled_docs = lookup_join(bucketed_docs.select("node", "member"), labels, ["node"])
    labeled_docs = materialize(
        labeled_docs.withColumn("label", coalesce("label", "node"))
    )
    classes = labeled_docs.groupBy("label").agg(
        F.min("member").alias("keeper"), count("*").alias("size")
    )
    canonical_key = coalesce("keeper", "member")
    member_key = col("member")
    return lookup_join(
        labeled_docs, materialize_with_stats(classes.where(col("size") > 1)), ["label"]
    ).select(
        member_key["value"].alias("doc_id"),
        "node",
        canonical_key["value"].alias("class_id"),
        coalesce("size", lit(1)).alias("class_size"),
        (canonical_key == member_key).alias("kept"),
    )


def _find_bucket_members(bucketed_docs: DataFrame) -> DataFrame:
    """Return the nodes of each shared ``bucket``. ``centrality`` sums a node's bucket sizes."""
    nodes = materialize(bucketed_docs.select("node", "bytes", "buckets").distinct())
    memberships = nodes.select("node", "bytes", explode("buckets").alias("bucket"))
    shared_buckets = materialize_with_stats(
        memberships.groupBy("bucket").count().where(col("count") > 1)
    )
    return materialize(
        lookup_join(memberships, shared_buckets, ["bucket"], "inner")
        .withColumn("centrality", F.sum("count").over(Window.partitionBy("node")))
        .drop("count")
    )


def _label_connected_components(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Assign a component ``label`` to each ``node`` in a shared bucket.

    The result is equivalent to comparing all pairs in each bucket. The first pass compares each
    bucket's most central node (its hub) with the others, which resolves a cluster of near
    duplicates in linear time. If a bucket still spans several components, the second pass compares
    the nodes outside its largest component with all the rest.
    """
    candidates = materialize_with_stats(members.select("node").distinct())
    texts = materialize(
        lookup_join(
            texts.select("node", "text"), candidates, ["node"], "left_semi"
        ).distinct()
    )
    hubs = members.groupBy("bucket").agg(
        F.max(struct("centrality", "node"))["node"].alias("hub")
    )
    spokes = lookup_join(members, materialize_with_stats(hubs), ["bucket"]).where(
        col("node") != col("hub")
    )
    edges = _compare(_build_star_tiles(spokes, likeness), texts, likeness)
    labels = materialize_with_stats(
        label_connected_components(candidates.rows, "node", edges, "label")
    )

    spokes = lookup_join(spokes, labels, ["node"], keys_from=members)
    spokes = materialize(spokes.select("bucket", "node", "label", "bytes"))
    edges = _compare(_build_remaining_tiles(spokes, likeness), texts, likeness)
    merged = label_connected_components(labels.rows, "label", edges, "merged")
    return merged.select("node", col("merged").alias("label"))


def _num_stripes(size: Column, likeness: SimilarityConfig) -> Column:
    return ceil(size / likeness.stripe_bytes)


def _build_star_tiles(spokes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Build tiles that pair each hub with every stripe of the other nodes in its buckets."""
    pairs = materialize(spokes.select("hub", "node", "bytes").distinct())
    stripe_counts = pairs.groupBy("hub").agg(
        _num_stripes(F.sum("bytes"), likeness).alias("stripes")
    )
    return (
        lookup_join(pairs, materialize_with_stats(stripe_counts), ["hub"])
        .select(
            xxhash64("hub", pmod(xxhash64("node"), "stripes")).alias("tile"),
            "hub",
            explode(array("hub", "node")).alias("node"),
        )
        .withColumns({"label": col("node"), "asks": col("node") == col("hub")})
        .drop("hub")
        .distinct()
    )


def _build_remaining_tiles(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Pair each stripe outside a bucket's largest component with the bucket's other stripes."""
    component_sizes = members.groupBy("bucket", "label").agg(
        F.sum("bytes").alias("bytes")
    )
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(struct("bytes", "label"))["label"].alias("largest"),
        _num_stripes(F.sum("bytes") - F.max("bytes"), likeness).alias("outer"),
        _num_stripes(F.max("bytes"), likeness).alias("inner"),
    )
    outer_stripes = col("outer")
    node_hash = xxhash64("node")
    is_query = col("label") != col("largest")
    stripe = when(is_query, pmod(node_hash, outer_stripes)).otherwise(
        outer_stripes + pmod(node_hash, "inner")
    )
    last_partner = (
        when(is_query, outer_stripes + col("inner")).otherwise(outer_stripes) - 1
    )
    tile = xxhash64("bucket", least(stripe, "partner"), greatest(stripe, "partner"))
    return (
        lookup_join(
            members,
            materialize_with_stats(bucket_stats.where(outer_stripes > 0)),
            ["bucket"],
            "inner",
        )
        .withColumn("partner", explode(sequence(lit(0), last_partner)))
        .where(col("partner") != stripe)
        .select(tile.alias("tile"), "node", "label", is_query.alias("asks"))
    )


def _compare(
    seats: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return edges ``(a, b)`` between the labels of similar texts assigned to the same ``tile``."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        labels = tile["label"].combine_chunks()
        pairs = find_spanning_edges(
            build_shingles(tile["text"].combine_chunks(), likeness.shingle_words),
            labels.dictionary_encode().indices.to_numpy(),
            tile["asks"].to_numpy(),
            likeness.threshold,
        )
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.table({"a": labels.take(a), "b": labels.take(b)})

    tiles = repartition_by_keys(seats.join(texts, "node"), "tile").groupBy("tile")
    return tiles.applyInArrow(find_tile_edges, "a binary, b binary")
