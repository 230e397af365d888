"""Test address matching against brute-force results on dense inputs. Misspellings are synthetic."""

import random
import re
from collections import defaultdict
from itertools import combinations, product
from string import ascii_uppercase

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, concat, isnotnull, lit, when

from curbline.catalog import load_expected_sql
from curbline.matching import geocoding, queries, rule_mining, similarity
from curbline.matching.families import BlockingPlan, blocking_key
from curbline.records import STANDARD_SCHEMA
from curbline.sources.tables import read_table
from tests.support import assert_matches_sql, assert_same_rows, write_data_dir, run_sql


def words(rng, count, alphabet, lengths):
    return ["".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(count)]


def make_archive_rows(streets):
    return [(None, street, "RYE", "NY", "Acme") for street in streets]


def assert_all_matches_found(spark, data_dir):
    valid_matches = defaultdict(set)
    for text, pickups, *match in run_sql(
        load_expected_sql("similar_text_partners"), data_dir
    )[1]:
        valid_matches[text, pickups].add(tuple(match))
    result_df = queries.similar_address_texts(spark, data_dir)
    assert result_df.columns == [
        "address_text",
        "pickups",
        "similar_text",
        "similarity",
    ]
    rows = result_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(valid_matches)
    assert [row for row in rows if row[2:] not in valid_matches[row[:2]]] == []
    assert any(row.similar_text for row in rows)


@pytest.fixture
def meetings(monkeypatch):
    """Return a function that records the pre-filter row counts of a module's inner lookup joins."""

    def spy_on_joins(module):
        original_join, row_counts = module.lookup_join, []

        def counting_join(df, lookup, keys, how="left", **options):
            joined_df = original_join(df, lookup, keys, how, **options)
            row_counts.append(joined_df.count() if how == "inner" else 0)
            return joined_df

        monkeypatch.setattr(module, "lookup_join", counting_join)
        return row_counts

    return spy_on_joins


def test_finds_similar_texts_in_sample_data(spark, data_root):
    assert_all_matches_found(spark, str(data_root / "sf0.01"))


@pytest.mark.usefixtures("nothing_broadcast")
def test_finds_similar_texts_among_many_near_duplicates(spark, tmp_path):
    rng = random.Random(0)
    texts = words(rng, 12, "ABCDEF ", [3, 7, 12, 20, 40, 400]) + [None, "", "ab", "é1é"]
    for _ in range(1200):
        text = rng.choice(texts) or "1"
        pos = rng.randrange(len(text) + 1)
        texts.append(
            text[:pos]
            + rng.choice(["", "a", "G", ", "])
            + text[pos + rng.randrange(2) :]
        )
    feed = [("A_1.csv", None, None, None, text) for text in texts]
    assert_all_matches_found(spark, write_data_dir(tmp_path, pickups_freetext=feed))


def test_large_block_of_near_duplicates_avoids_all_pairs_comparison(spark, tmp_path):
    address = "105 HOLLOWBROOK CRESCENT BY THE QUAY, JAMESTOWN"
    near_duplicates = [
        f"{address} {''.join(suffix)}" for suffix in product(ascii_uppercase, repeat=3)
    ]
    frequent_outlier = [f"GRAND EXHIBITION PAVILION {address}"] * 2
    feed = [
        ("A_1.csv", None, None, None, text)
        for text in frequent_outlier + near_duplicates
    ]
    matches_df = queries.similar_address_texts(
        spark, write_data_dir(tmp_path, pickups_freetext=feed)
    )
    assert matches_df.where("similar_text IS NULL").count() == 2


def test_block_with_varied_notes_scales_linearly_and_maintains_recall(spark, meetings):
    rng = random.Random(3)
    join_counts = meetings(similarity)
    candidate_counts = []
    vocabulary = words(rng, 25, ascii_uppercase, [4, 5, 6])
    texts = sorted(
        {f"12 OAK ST NYC {' '.join(rng.sample(vocabulary, 5))}" for _ in range(5000)}
    )
    texts += [f"{text}S" for text in texts[:200]]
    for block in (texts[::2], texts):
        df = spark.createDataFrame([(text,) for text in block], "text string")
        matches_df = similarity.find_similar_texts(df, "text", 0.8).where(
            isnotnull("similar_text")
        )
        candidate_counts.append(sum(join_counts))
        join_counts.clear()
    assert candidate_counts[1] < 2.6 * candidate_counts[0]

    trigrams = {text: {text[i : i + 3] for i in range(len(text) - 2)} for text in texts}
    matches = dict(matches_df.select("address_text", "similar_text").collect())

    def is_valid_match(text, other):
        overlap = len(trigrams[text] & trigrams[other]) if other < text else 0
        return 5 * overlap >= 4 * (len(trigrams[text]) + len(trigrams[other]) - overlap)

    assert all(is_valid_match(*pair) for pair in matches.items())
    matchable_texts = [
        text
        for text in texts[-500:]
        if any(is_valid_match(text, other) for other in texts)
    ]
    assert (
        sum(text in matches for text in matchable_texts)
        >= 0.9 * len(matchable_texts)
        >= 180
    )


def test_small_blocks_do_not_materialize_or_shuffle_exploded_trigrams(
    spark, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet
    written_counts = []

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)
        written_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    streets = [
        f"{house_number} HOLLOWBROOK CRESCENT JAMESTOWN" for house_number in range(1000)
    ]
    texts = [(street + suffix,) for street in streets for suffix in ("", "E")]
    matches_df = similarity.find_similar_texts(
        spark.createDataFrame(texts, "text string"), "text", 0.8
    )
    pairs_df = matches_df.dropna().select("address_text", "similar_text")
    assert_same_rows(pairs_df, [(f"{street}E", street) for street in streets])
    assert max(written_counts) == len(texts)
    assert not re.search(r"Exchange \w+\([^)]*\bkey#", capsys.readouterr().out)


def test_single_task_and_distributed_matching_agree(spark, monkeypatch):
    rng = random.Random(4)
    vocabulary = words(rng, 10, ascii_uppercase, [4, 5, 6])
    notes = [" ".join(rng.sample(vocabulary, 5)) for _ in range(3000)]
    texts = [(f"{rng.choice([7, 12])} OAK ST NYC {note}",) for note in notes]
    df = spark.createDataFrame(texts, "text string")
    results = []
    block_keys = [
        row.family for row in df.select(blocking_key("text")).distinct().collect()
    ]
    for large_key in block_keys:
        monkeypatch.setattr(
            BlockingPlan,
            "of",
            lambda *_, large_key=large_key: BlockingPlan([large_key], 4),
        )
        results.append(similarity.find_similar_texts(df, "text", 0.8).collect())
    assert any(row.similar_text for row in results[0])
    assert_same_rows(*results)


def test_only_skewed_block_is_flagged_as_large(spark):
    house_number = when(col("id") < 1000, col("id")).otherwise(5000)
    df = spark.range(3000).select(concat(house_number, lit(" OAK ST")).alias("text"))
    df = df.select("text", blocking_key("text"))
    large_blocks_df = df.where(BlockingPlan.of(df, "text").is_large)
    assert_same_rows(large_blocks_df.select("text").distinct(), [("5000 OAK ST",)])


@pytest.mark.parametrize(
    "name", ["correct_street_spelling", "cluster_street_spellings"]
)
def test_finds_all_close_spellings(spark, tmp_path, name):
    rng = random.Random(1)
    (long_text,) = words(rng, 1, "ABC ", [3000])
    streets = [
        *words(rng, 700, "AAABBÑ1", range(1, 9)),
        f"A{long_text}",
        f"A{long_text}X",
        f"AB{long_text}X",
    ]
    street_names = [*words(rng, 150, "AAABBÑ1", range(9)), f"A{long_text}"]
    segments = [
        (segment_id, street, "RYE", "NY", *[None] * 6)
        for segment_id, street in enumerate(street_names)
    ]
    data_dir = write_data_dir(
        tmp_path, pickup_archive=make_archive_rows(streets), street_segments=segments
    )
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir), load_expected_sql(name), data_dir
    )


def test_rule_counts_are_exact_with_skewed_contexts(spark, tmp_path):
    rng = random.Random(2)
    suffixes = words(rng, 500, "ABCDEF", [1, 2])
    streets = [f"{int(rng.expovariate(0.2))} {suffix}" for suffix in suffixes]
    data_dir = write_data_dir(tmp_path, pickup_archive=make_archive_rows(streets))
    rules_df = queries.suggest_rewrite_rules(spark, data_dir)
    assert rules_df.count() > 100
    assert_matches_sql(rules_df, load_expected_sql("suggest_rewrite_rules"), data_dir)


def test_two_large_contexts_avoid_all_pairs_comparison(spark, tmp_path):
    streets = [
        f"{stem} E{n}" for n in range(30_000) for stem in ("HOT", "WARM", f"{n} OWN")
    ]
    data_dir = write_data_dir(
        tmp_path, pickup_archive=make_archive_rows([*streets, "1 OWN E2"])
    )
    assert queries.suggest_rewrite_rules(spark, data_dir).collect() == [
        ("E1", "E2", 3, 1.0)
    ]


def test_rule_mining_scales_linearly_when_suffixes_share_one_large_context(
    spark, meetings
):
    join_counts = meetings(rule_mining)
    candidate_counts = []
    for grid_size in (40, 80):
        # The contexts form a Latin square, so any two suffixes share at most one of them.
        cells = product(range(grid_size), repeat=2)
        stems = {f"E{x}-{y}": (f"X{x}", f"Y{y}", (x + y) % grid_size) for x, y in cells}
        streets = [f"{stem} {suffix}" for suffix in stems for stem in stems[suffix]]
        records_df = spark.createDataFrame(make_archive_rows(streets), STANDARD_SCHEMA)
        assert rule_mining.mine_suffix_rules(records_df, 3).count() == 0
        candidate_counts.append(sum(join_counts))
        join_counts.clear()
    assert candidate_counts[1] <= 4 * candidate_counts[0]


@pytest.mark.parametrize("min_contexts", [1, 2, 5])
def test_rule_counts_are_exact_for_any_min_contexts(spark, min_contexts):
    rng = random.Random(4)
    contexts = {f"E{n}": set(rng.sample(range(25), 1 + n % 20)) for n in range(60)}
    streets = [
        f"{stem} {suffix}" for suffix, stems in contexts.items() for stem in stems
    ]
    ranked_suffixes = sorted(
        contexts, key=lambda suffix: (-len(contexts[suffix]), suffix)
    )
    candidate_rules = [
        (b, a, len(contexts[a] & contexts[b]))
        for a, b in combinations(ranked_suffixes, 2)
    ]
    records_df = spark.createDataFrame(make_archive_rows(streets), STANDARD_SCHEMA)
    rules_df = rule_mining.mine_suffix_rules(records_df, min_contexts).drop(
        "confidence"
    )
    assert_same_rows(
        rules_df, [rule for rule in candidate_rules if rule[2] >= min_contexts]
    )


def test_long_street_fallback_matches_same_blocks(spark, awkward_dir):
    archive_df = read_table(spark, awkward_dir, "pickup_archive")
    segments_df = read_table(spark, awkward_dir, "street_segments")
    expected_df = geocoding.match_blocks(archive_df, segments_df)
    assert expected_df.where("block IS NOT NULL").count() > 100
    assert_same_rows(
        geocoding.match_blocks(archive_df, segments_df, listed_blocks=1), expected_df
    )


def test_hotspot_zones_connect_diagonally_but_not_across_gaps(spark):
    hotspot_cells = [(-1, 5), (0, 4), (1, 5), (1, 6), (3, 6)]
    cells = [(*cell, 10) for cell in hotspot_cells] + [(2, y, 1) for y in range(20)]
    counts_df = spark.createDataFrame(cells, "cell_x int, cell_y int, pickups long")
    expected = [(*cell, 10, -1, 5, 4, 40) for cell in hotspot_cells[:4]] + [
        (3, 6, 10, 3, 6, 1, 10)
    ]
    assert_same_rows(geocoding.find_hotspot_zones(counts_df, times_mean=2), expected)
