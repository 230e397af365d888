"""Tests for curriculum mixing against a pure-Python reference implementation."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from curbline.llm import queries, recipe
from curbline.llm.mixing import Curriculum, Schedule, mix_documents, plan_mix
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_df,
    edge_case_documents,
    get_physical_plan,
    random_text,
    read_table_rows,
    split_words,
)
from tests.support import assert_same_rows


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    budget, targets = 1.5 * sum(sizes.values()), {}
    while weights:
        rate = budget / sum(weights.values())
        capped = [
            source
            for source, weight in weights.items()
            if weight * rate > 2 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * rate for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets


def assert_meets_targets(plan, rows):
    doc_sizes = [
        (doc_id, len(split_words(text)), source) for doc_id, text, _, source in rows
    ]
    assert_same_rows([(row.doc_id, row.size, row.source) for row in plan], doc_sizes)
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_size = Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_size[row.source] = max(max_doc_size[row.source], row.size)
    targets = expected_targets(sizes)
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        assert (
            abs(sampled_sizes[row.source] - row.target)
            <= max_doc_size[row.source] / 2 + 1e-6
        )


def test_query_meets_targets_on_full_table(spark, sample):
    rows = [tuple(row.values())[:4] for row in read_table_rows(sample, "documents")]
    plan = queries.curriculum_mix(spark, sample)
    assert "rangepartitioning" in get_physical_plan(plan)
    assert "Python" not in get_physical_plan(plan)
    assert_meets_targets(plan.collect(), rows)


@pytest.mark.usefixtures("nothing_broadcast")
def test_edge_cases_and_skewed_sources_are_independent_of_partitioning(spark, set_conf):
    rng = random.Random(0)
    sources = ["￿", "😀", *(f"s{int(40 ** rng.random())}" for _ in range(500))]
    rows = [
        (100 + n, random_text(rng, rng.randrange(900)), None, source)
        for n, source in enumerate(sources)
    ]
    rows += edge_case_documents()
    plan = plan_mix(create_df(spark, rows), recipe.CURRICULUM).collect()
    assert_meets_targets(plan, rows)

    set_conf("spark.sql.shuffle.partitions", "3")
    mixed = mix_documents(
        create_df(spark, rows, partitions=5), recipe.CURRICULUM
    ).collect()
    assert_conflicting_columns_preserved(mixed)
    pending_positions = defaultdict(list)
    for row in plan:
        pending_positions[row.doc_id] = sorted(
            pending_positions[row.doc_id] + row.positions
        )
    positions = [pending_positions[row.doc_id].pop(0) for row in mixed]
    assert positions == sorted(positions)
    assert not any(pending_positions.values())


def test_positions_follow_source_schedules(spark):
    schedules = {
        "rising": Schedule.through(0, 2),
        "late": Schedule(((0, 0), (0.5, 0), (0.5, 2), (1, 2))),
        None: Schedule.through(1),
    }
    rows = [
        (n, "two words", None, [*schedules, "unlisted"][n % 4]) for n in range(4000)
    ]
    plan = plan_mix(
        create_df(spark, rows), Curriculum(schedules, volume=0.75)
    ).collect()
    positions = defaultdict(list)
    for row in plan:
        positions[row.source] += row.positions
    fractions = (np.arange(1000) + 0.5) / 1000
    assert sorted(positions["rising"]) == pytest.approx(np.sqrt(fractions))
    assert sorted(positions["late"]) == pytest.approx(0.5 + fractions / 2)
    assert sorted(positions[None]) == pytest.approx(fractions)
    assert positions["unlisted"] == []


@pytest.mark.parametrize("points", [(), ((0, 1), (0.5, 1)), ((0, 1), (1, -1))])
def test_rejects_invalid_schedule(points):
    with pytest.raises(ValueError):
        Schedule(points)


def test_empty_input(spark):
    assert plan_mix(create_df(spark, []), recipe.CURRICULUM).collect() == []
