"""Tests for the line-level set-similarity join against a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from curbline.llm import line_dedup, queries
from curbline.llm.batches import hash_words
from curbline.llm.line_dedup import remove_repeated_lines
from curbline.llm.line_index import find_candidate_entries
from curbline.llm.line_signatures import (
    NUM_COUNT_BUCKETS,
    WordSets,
    compute_signatures,
    meets_jaccard_threshold,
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


def is_similar(a, b, threshold):
    overlap = len(a & b)
    return Fraction(overlap, len(a) + len(b) - overlap) >= threshold


def brute_force_dedup(rows, threshold=Fraction(4, 5)):
    documents = sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0])
    )
    seen_word_sets, results = set(), {}
    for doc_id, text in documents:
        kept_lines, removed_indices = [], []
        for line_index, line in enumerate((text or "").split("\n")):
            words = frozenset(split_words(line))
            if words and any(
                is_similar(words, other, threshold) for other in seen_word_sets
            ):
                removed_indices.append(line_index)
            else:
                kept_lines.append(line)
            seen_word_sets.add(words)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(kept_lines),
            tuple(removed_indices),
        )
    return [results[row[:2]] for row in rows]


def outcomes(rows):
    return [(row.doc_id, row.text, tuple(row.removed_lines)) for row in rows]


def generate_similar_lines(rng, count):
    lines = [
        random_text(rng, size) for size in (1, 2, 4, 5, 9, 11, 14, 33, 40, 120, 400)
    ]
    while len(lines) < count:
        base_line = rng.choice(lines)
        lines.append(
            apply_random_edits(rng, base_line, rng.randrange(2 + len(base_line) // 30))
            or "w1"
        )
    return lines


def test_word_hashes_are_equal_iff_words_are_equal():
    rng = random.Random(0)
    parts = [
        "a",
        "b",
        "aaaaaaaa",
        "bbbbbbbb",
        "\x00",
        "é",
        "\x1f",
        " ",
        "\t",
        "\r",
        "\x0b",
    ]
    texts = [
        None,
        *("".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(5000)),
    ]
    hashes, counts = hash_words(pa.array(texts))
    assert counts.tolist() == [len(split_words(text)) for text in texts]
    words = [word for text in texts for word in split_words(text)]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(51, 100), Fraction(4, 5), Fraction(19, 20)]
)
def test_filters_have_no_false_negatives_with_arbitrary_token_order(threshold):
    lines = generate_similar_lines(random.Random(1), 400)
    counts = np.random.default_rng(0).integers(5, size=NUM_COUNT_BUCKETS)
    word_sets = WordSets.of(pa.array(lines), counts)
    overlap_bounds = defaultdict(dict)
    for signature, line_index, bound in zip(
        *compute_signatures(word_sets, threshold), strict=True
    ):
        overlap_bounds[line_index][signature] = bound
    similar_pairs = [
        (a, b)
        for (a, words_a), (b, words_b) in combinations(
            enumerate(set(x.split()) for x in lines), 2
        )
        if words_a != words_b and is_similar(words_a, words_b, threshold)
    ]
    assert len(similar_pairs) > 50
    for a, b in similar_pairs:
        shared_signatures = overlap_bounds[a].keys() & overlap_bounds[b].keys()
        bound = max(
            min(overlap_bounds[a][sig], overlap_bounds[b][sig])
            for sig in shared_signatures
        )
        assert meets_jaccard_threshold(
            bound, word_sets.sizes[a], word_sets.sizes[b], threshold
        )


def test_small_shards_with_skewed_signatures_yield_same_candidates(spark):
    rng = random.Random(2)
    common_prefix = random_text(rng, 30)
    lines = generate_similar_lines(rng, 300) + [
        f"{common_prefix} own{n}" for n in range(600)
    ]
    lines += [random_text(rng, 20, 10**9) for _ in range(300)]
    docs_df = create_df(spark, list(enumerate(lines)))
    counts = np.zeros(NUM_COUNT_BUCKETS)
    counts[0] = 30_000
    unsharded, sharded = (
        set(
            find_candidate_entries(docs_df, counts, Fraction(4, 5), shard_size)
            .drop("signature")
            .collect()
        )
        for shard_size in (10**6, 1000)
    )
    assert sharded == unsharded
    assert 700 < len({row.set_key for row in unsharded}) < 900


def test_query_matches_brute_force_on_full_table(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    actual = queries.deduplicated_lines(spark, data_dir).collect()
    assert_same_rows(outcomes(actual), brute_force_dedup(rows))


@pytest.mark.usefixtures("nothing_broadcast")
def test_handles_edge_cases_and_dense_near_duplicate_clusters(spark):
    rng = random.Random(3)
    lines = generate_similar_lines(rng, 900)
    rng.shuffle(lines)
    rows = edge_case_documents() + [
        (100 + n, "\n".join(lines[n::200])) for n in range(200)
    ]
    actual = remove_repeated_lines(create_df(spark, rows)).collect()
    assert_same_rows(outcomes(actual), brute_force_dedup(rows))
    assert_conflicting_columns_preserved(actual, replaced=["removed_lines"])


def test_near_duplicate_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    original_verified = line_dedup._verified
    pair_counts = []

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", count_and_verify)
    common_prefix = " ".join(f"word{n}" for n in range(30))
    rows = [(n, f"{common_prefix} {n}") for n in range(1, 5001)] + [
        (0, f"{common_prefix} a b c d e f g")
    ]
    non_empty_df = remove_repeated_lines(create_df(spark, rows)).where("text != ''")
    assert sorted(row.doc_id for row in non_empty_df.collect()) == [0, 1]
    assert sum(pair_counts) < 100 * len(rows)


def test_empty_input(spark):
    assert remove_repeated_lines(create_df(spark, [])).collect() == []
