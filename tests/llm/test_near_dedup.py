"""Tests for DartMinHash collision rates and near-duplicate clustering against brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from curbline.llm import darts, near_dedup, queries
from curbline.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    apply_random_edits,
    create_df,
    edge_case_documents,
    random_text,
    read_table_rows,
    split_words,
)
from tests.support import assert_same_rows


def shingle_units(text):
    words = split_words((text or "").lower())
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return {
        hash((shingle, occurrence))
        for shingle, count in counts.items()
        for occurrence in range(count)
    }


def brute_force_dedup(rows):
    labels = list(range(len(rows)))
    for (a, set_a), (b, set_b) in combinations(
        enumerate(shingle_units(row[1]) for row in rows), 2
    ):
        overlap = len(set_a & set_b)
        if labels[a] != labels[b] and 5 * overlap >= 4 * (
            len(set_a) + len(set_b) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    clusters = defaultdict(list)
    for label, row in zip(labels, rows, strict=True):
        clusters[label].append(row[0])
    for ids in clusters.values():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        yield from (
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize(
    ("size", "scale"), [(1, 3.0), (30, 0.01), (30, 50.0), (20_000, 1.0)]
)
def test_collision_rate_matches_weighted_jaccard_similarity(size, scale):
    rng = np.random.default_rng(size)
    a, b = rng.exponential(scale, (2, size))
    elements = np.tile(np.arange(size, dtype=np.uint64), 2)
    sets = darts.WeightedSets(elements, np.concatenate([a, b]), np.array([size, size]))
    signature_a, signature_b = darts.compute_minhash_signatures(sets, 4000)
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert (signature_a == signature_b).mean() == pytest.approx(expected, abs=0.03)
    assert (
        darts.compute_minhash_signatures(sets.take(np.array([1])), 4000) == signature_b
    ).all()


def test_query_matches_brute_force_on_full_table(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert_same_rows(
        queries.near_duplicate_classes(spark, data_dir), brute_force_dedup(rows)
    )


@pytest.mark.usefixtures("nothing_broadcast")
def test_edge_cases_and_near_threshold_clusters_across_many_stripes(spark):
    rng = random.Random(0)
    texts = [random_text(rng, size) for size in (12, 60, 100, 150)] + [
        "ha " * 50,
        "ha " * 56,
        "ha " * 99,
    ]
    for _ in range(350):
        texts.append(
            apply_random_edits(
                rng, rng.choice(texts[: rng.choice([4, 400])]), rng.randrange(6)
            )
        )
    rows = edge_case_documents() + list(enumerate(texts, start=100))
    clusters_df = find_near_duplicates(
        create_df(spark, rows), SimilarityConfig(stripe_bytes=20_000)
    )
    assert_same_rows(clusters_df, brute_force_dedup(rows))


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = edge_case_documents() + [(30, "twice the very same row")] * 2
    deduplicated = drop_near_duplicates(create_df(spark, rows)).collect()
    expected = [(doc_id,) for doc_id, *_, is_kept in brute_force_dedup(rows) if is_kept]
    assert_same_rows([row[:1] for row in deduplicated], expected)
    assert_conflicting_columns_preserved(deduplicated)


def test_comparison_cost_is_linear_for_skewed_cluster(spark, monkeypatch):
    original_compare = near_dedup._compare
    tile_sizes = []

    def compare_spy(tiled_df, *args):
        tile_sizes.extend(
            row["count"] for row in tiled_df.groupBy("tile").count().collect()
        )
        return original_compare(tiled_df, *args)

    monkeypatch.setattr(near_dedup, "_compare", compare_spy)
    # Every variant is a near-duplicate of the original, but rarely of another variant.
    words = [f"word{n}" for n in range(60)]
    variants = [
        [*words[: n % 60], f"own{n}", *words[n % 60 + 1 :]] for n in range(2000)
    ]
    rows = list(enumerate(" ".join(doc_words) for doc_words in [*variants, words]))
    clusters_df = find_near_duplicates(
        create_df(spark, rows), SimilarityConfig(stripe_bytes=100_000)
    )
    assert clusters_df.select("class_id").distinct().collect() == [(0,)]
    assert sum(tile_sizes) < 5 * len(rows)
    assert max(tile_sizes) < len(rows) / 5


def test_empty_input(spark):
    assert find_near_duplicates(create_df(spark, [])).collect() == []
