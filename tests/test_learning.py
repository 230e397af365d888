"""Tests for the ML models: held-out accuracy, label leakage, and saving and loading."""

import json
import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from string import ascii_uppercase

import numpy as np
import pytest
from pyspark.sql.functions import explode, expr, lit, sequence

from curbline.learning import queries
from curbline.learning.address_parts import with_parts
from curbline.learning.boundaries import BoundaryModel, build_boundary_examples
from curbline.learning.cities import CityModel
from curbline.learning.forecast import Period, forecast_hours
from curbline.learning.matcher import MatchModel, compare_texts
from curbline.sources.tables import read_table
from tests.support import assert_same_rows, write_data_dir, run_sql


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.01")


def read_report(output_dir):
    (part_file,) = (output_dir / "report").glob("*.json")
    return json.loads(part_file.read_text())


def share(values):
    return np.mean(list(values))


def test_city_model(spark, sample, tmp_path):
    result_df = queries.learn_city_from_street(spark, sample, str(tmp_path))
    sql = """
        SELECT street_address, first(city ORDER BY votes DESC, city) FROM (
            SELECT street_address, city, count(city) AS votes FROM (
                SELECT street_address,
                    nullif(replace(city, 'NEW YORK CITY', 'MANHATTAN'), '') AS city
                FROM pickup_archive WHERE street_address <> '') GROUP BY ALL) GROUP BY ALL
    """
    assert_same_rows(result_df.drop("predicted_city"), run_sql(sql, sample)[1])
    rows = result_df.collect()
    city_counts = Counter(row.known_city for row in rows if row.known_city)
    accuracy = share(
        row.predicted_city == row.known_city for row in rows if row.known_city
    )
    assert accuracy > max(city_counts.values()) / city_counts.total() + 0.3
    assert {row.predicted_city for row in rows} <= set(city_counts)
    assert read_report(tmp_path)["accuracy"] == pytest.approx(accuracy)

    unlabeled_df = result_df.where("known_city IS NULL").drop("known_city")
    loaded_model = CityModel.load(spark, str(tmp_path / "model"))
    assert_same_rows(
        loaded_model.predict(unlabeled_df.select("street_address")), unlabeled_df
    )


def test_held_out_city_predictions_match_leave_one_out_retraining(spark):
    rng = random.Random(0)
    rows = [
        (f"{n * 70} {rng.choice(['OAK', 'ELM'])} ST", rng.choice("ABC"))
        for n in range(7)
    ]

    def to_df(data):
        return spark.createDataFrame(
            data, "street_address string, known_city string"
        ).coalesce(1)

    expected = [
        CityModel.train(to_df(sorted(set(rows) - {row}))).predict(to_df([row])).first()
        for row in rows
    ]
    assert_same_rows(
        CityModel.train(to_df(rows)).predict_held_out(to_df(rows)), expected
    )


def test_boundary_model(spark, sample, tmp_path):
    rows = queries.learn_street_boundary(spark, sample, str(tmp_path)).collect()
    accuracy = share(row.predicted_tokens == row.street_tokens for row in rows)
    assert len({row[:2] for row in rows}) == len(rows) > 5000
    assert accuracy > 0.98
    assert read_report(tmp_path)["accuracy"] == pytest.approx(accuracy)
    unseen_df = spark.createDataFrame(
        [("12 W 9TH ST UNSEEN FALLS NJ",)], "address_text string"
    )
    assert (
        BoundaryModel.load(str(tmp_path / "model"))
        .predict(unseen_df)
        .first()
        .predicted_tokens
        == 4
    )


def test_boundary_examples_tokenize_on_any_whitespace(spark):
    rows = [
        (" 1\u00a0oak\tst ", "Rye  NY"),
        ("1 OAK ST", "RYE NY"),
        ("1 OAK", "ST RYE NY"),
    ]
    rows += [(None, "M"), ("OAK", "\t"), (" ", "JFK")]
    feed_df = spark.createDataFrame(rows, "street string, town string")
    expected = [("1 OAK ST RYE NY", 3), ("1 OAK ST RYE NY", 2)]
    assert_same_rows(build_boundary_examples(feed_df, "street", "town"), expected)


def test_boundary_model_does_not_memorize_random_labels(spark, tmp_path):
    rng = random.Random(0)

    def make_random_row():
        words = ["".join(rng.choices(ascii_uppercase, k=8)) for _ in range(3)]
        boundary = rng.choice([1, 2])
        return (
            "A_1.csv",
            None,
            None,
            None,
            " ".join(words[:boundary]),
            " ".join(words[boundary:]),
        )

    data_dir = write_data_dir(
        tmp_path, pickups_citystate=[make_random_row() for _ in range(1000)]
    )
    rows = queries.learn_street_boundary(spark, data_dir).collect()
    assert share(row.predicted_tokens == row.street_tokens for row in rows) < 0.6


def test_match_model(spark, sample, tmp_path):
    rows = queries.learn_address_match(spark, sample, str(tmp_path)).collect()
    labels = run_sql("SELECT pair_id, same_place FROM reviewed_pairs", sample)[1]
    assert_same_rows([row[:2] for row in rows], labels)
    labeled = [row for row in rows if row.same_place is not None]
    assert share(row.predicted == row.same_place for row in labeled) > 0.93
    report = read_report(tmp_path)
    assert report["recall"] == pytest.approx(
        share(r.predicted for r in labeled if r.same_place)
    )
    assert report["precision"] == pytest.approx(
        share(r.same_place for r in labeled if r.predicted)
    )

    unseen = [
        ("diner 4 East 9 Street NYC", "4 E NINTH ST M"),
        ("4 E 9 St NYC", "40 E 9TH ST M"),
    ]
    pairs_df = compare_texts(
        spark.createDataFrame(unseen, "text_a string, text_b string")
    )
    scored_df = MatchModel.load(str(tmp_path / "model")).predict(pairs_df)
    assert [row.predicted for row in scored_df.collect()] == [True, False]


def test_pair_label_does_not_leak_into_its_score(spark, data_root, tmp_path):
    (pair_id, *texts, _), *other_pairs = run_sql(
        "FROM reviewed_pairs", data_root / "sf0.001"
    )[1]
    scores = []
    for label in (True, False):
        pairs = [(pair_id, *texts, label), *other_pairs]
        data_dir = write_data_dir(tmp_path / str(label), reviewed_pairs=pairs)
        scored_df = queries.learn_address_match(spark, data_dir)
        scores.append(scored_df.where(scored_df.pair_id == pair_id).first().score)
    assert scores[0] == pytest.approx(scores[1])


@pytest.mark.parametrize("data", ["awkward", "single row"])
def test_models_return_valid_predictions_on_edge_case_data(
    spark, awkward_dir, tmp_path, data
):
    data_dir = awkward_dir
    if data == "single row":
        data_dir = write_data_dir(
            tmp_path,
            reviewed_pairs=[(1, None, "", True)],
            pickups_citystate=[("A_1.csv", None, None, None, "OAK", "M")],
            pickup_archive=[(datetime(2024, 1, 1), "OAK", "RYE", "NY", "Acme")] * 5,
        )

    def collect_rows(query):
        rows = query(spark, data_dir).collect()
        assert rows
        return rows

    for row in collect_rows(queries.learn_address_match):
        assert 0 <= row.score <= 1
        assert row.predicted == (row.score >= 0.5)
    for row in collect_rows(queries.learn_street_boundary):
        assert 1 <= row.predicted_tokens <= row.address_text.count(" ")
    for row in collect_rows(queries.learn_city_from_street):
        assert (row.predicted_city is None) == (data == "single row")
    for row in collect_rows(queries.forecast_hourly_pickups):
        assert 0 <= row.predicted_pickups < math.inf
    assert all(
        0 <= row.cluster_no < 4 for row in collect_rows(queries.cluster_address_habits)
    )
    assert all(row.entity_id for row in collect_rows(queries.resolve_address_entities))


def test_parses_address_parts(spark):
    cases = {
        "oak gym 24  76 10 Ave Kelby, BK": "76||10TH|AVE||BROOKLYN|NY",
        '4-03 B West Sixth Street. "side door" NYC': "403|W|6TH|ST||MANHATTAN|NY",
        "Deli se Old Mill Highway #2 Port Elm, NJ.": "||OLD MILL|HWY||PORT ELM|NJ",
        "12A OAK PL AT 51ST ST RYE WE": "12||OAK|PL||RYE|NY",
        "1 AVE BRONX NY": "||1ST|AVE||BRONX|NY",
        "9 Avenue Q NYC": "9||Q|AVE||MANHATTAN|NY",
        "195 Bowery New York": "195||BOWERY|||MANHATTAN|NY",
        "1 Martin Luther King Blvd NYC": "1||MARTIN LUTHER KING|BLVD||MANHATTAN|NY",
        "1 Martin Van Buren NYC": "1||MARTIN||VAN BUREN|MANHATTAN|NY",
        "8 Oak St West New York NJ": "8||OAK|ST||W NEW YORK|NJ",
        "2 Elm Rd – fl 3, NY": "2||ELM|RD|||",
        "552 E 197 Steet M": "552|E|197TH|ST||MANHATTAN|NY",
        None: "||||||",
    }
    texts_df = spark.createDataFrame([(text,) for text in cases], "text string")
    parsed = with_parts(texts_df, "text", "parts").collect()
    assert {text: "|".join(parts) for text, parts in parsed} == cases


def test_typo_features_are_symmetric_and_length_independent(spark):
    short, long = (f"1 OAK ST {'Q' * length}" for length in (100, 101))
    pairs = [(short, long), (long, short), ("1 OAK ST QQQQ", "1 OAK ST QQQQQ")]
    features_df = compare_texts(
        spark.createDataFrame(pairs, "text_a string, text_b string")
    )
    assert features_df.select("features").distinct().count() == 1


def test_models_without_classifier_can_be_saved_and_loaded(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        reviewed_pairs=[(1, "1 OAK ST", "1 OAK ST", True)],
        pickups_citystate=[("A_1.csv", None, None, None, "OAK", "M")],
    )
    queries.learn_address_match(spark, data_dir, f"{tmp_path}/match")
    queries.learn_street_boundary(spark, data_dir, f"{tmp_path}/gap")
    assert MatchModel.load(f"{tmp_path}/match/model") == MatchModel(None)
    assert BoundaryModel.load(f"{tmp_path}/gap/model") == BoundaryModel(None)


def test_entity_resolution_merges_variants_and_separates_distinct_places(
    spark, sample, tmp_path
):
    expected_entities = [
        {
            "5 THORNBURY AVE NYC",
            "5 THORNBURY AVE. NEW YORK",
            "5 THORNBURY AV M",
            "5 THORNBRY AV M",
            "5 THORNBURX AVE NYC",
            "DINER 5 THORNBURY AVENUE, NY",  # No city, so it resolves to the more frequent entity
        },
        {"5 THORNBURY AVE BX", "5 THORNBURY AVE BRONX NY"},
        {"6 THORNBURY AVE NYC"},
        {"5 E 12 ST NYC"},
        {"5 W 12 ST NYC"},
        {"5 E 13 ST NYC"},
        {"JFK TERMINAL 4", "JFK"},
        {"DPK12 DOOR 2"},
        {"RPK12 DOOR 2"},
        {"5 THOMPSON AVE NYC"},
        {"104 DEWRICK RD BX"},
        {"390 TELGA ST BK"},
        {"EWR TERMINAL B"},
        {"LGA DOOR 2", "LA GUARDIA"},
        {"1 MARTIN LUTHER KING BLVD NYC"},
        {"1 MARTIN VAN BUREN ST NYC"},
        {"2 MARTIN LUTHER KING NYC"},
        {"2 MARTIN VAN BUREN NYC"},
        {"8 OAK ST NYC"},
        {"8 OAK ST WEST NEW YORK NJ"},
        {"8 OAK ST GREENWICH CT"},
        {"8 OAK ST GREENWICH NY"},
        {"---"},
        {"?"},
    ]
    common_fields = ("A_1.csv", None, None, None)
    citystate = [("5 THORNBURY AV", "M"), ("5 THORNBRY AV", "M"), (" ", "JFK")]
    other_feed_texts = {" ".join(row).strip() for row in citystate} | {
        "5 THORNBURY AVE BRONX NY"
    }
    freetext = [
        *(set.union(*expected_entities) - other_feed_texts),
        *["5 THOMPSON AVE NYC"] * 20,
    ]
    data_dir = write_data_dir(
        tmp_path,
        pickups_fielded=[(*common_fields, "NY", "Bronx", "5", "THORNBURY AVE")],
        pickups_citystate=[(*common_fields, *row) for row in citystate],
        pickups_freetext=[(*common_fields, text.title()) for text in freetext],
        reviewed_pairs=run_sql("FROM reviewed_pairs", sample)[1],
    )
    texts_by_entity = defaultdict(set)
    for row in queries.resolve_address_entities(spark, data_dir).collect():
        texts_by_entity[row.entity_id].add(row.address_text)
    assert sorted(map(sorted, texts_by_entity.values())) == sorted(
        map(sorted, expected_entities)
    )


def test_entity_resolution_precision_and_recall_on_held_out_pairs(
    spark, sample, tmp_path
):
    sql = "FROM reviewed_pairs WHERE trim(text_a) <> '' AND trim(text_b) <> ''"
    pairs = run_sql(sql, sample)[1]
    training = pairs[::2]
    held_out = [pair for pair in pairs[1::2] if pair[3] is not None]
    feed_rows = [
        ("A_1.csv", None, None, None, text) for pair in held_out for text in pair[1:3]
    ]
    data_dir = write_data_dir(
        tmp_path, reviewed_pairs=training, pickups_freetext=feed_rows
    )
    resolved_df = queries.resolve_address_entities(spark, data_dir)
    entity_by_text = dict(resolved_df.select("address_text", "entity_id").collect())
    outcomes = [
        (
            entity_by_text[a.strip(" ").upper()]
            == entity_by_text[b.strip(" ").upper()],
            label,
        )
        for _, a, b, label in held_out
    ]
    assert share(label for predicted, label in outcomes if predicted) > 0.95
    assert share(predicted for predicted, label in outcomes if label) > 0.8


def test_forecast_beats_mean_baseline_without_leaking_future_data(
    spark, sample, tmp_path
):
    archive = run_sql("FROM pickup_archive WHERE datetime IS NOT NULL", sample)[1]
    training = [
        row for row in archive if datetime(2023, 8, 1) <= row[0] < datetime(2024, 1, 18)
    ]
    totals = Counter(row[4] for row in training)
    actual = Counter(
        (row[4], row[0].replace(minute=0, second=0, microsecond=0)) for row in archive
    )

    forecast_df = queries.forecast_hourly_pickups(
        spark, sample, output_path=str(tmp_path)
    )
    rows = forecast_df.collect()
    assert len({row[:2] for row in rows}) == len(rows) == 336 * len(totals)
    assert min(row.pickup_hour for row in rows) == datetime(2024, 1, 18)
    assert all(row.actual_pickups == actual[row[:2]] for row in rows)
    forecast_mse = share(
        (row.predicted_pickups - row.actual_pickups) ** 2 for row in rows
    )
    baseline_mse = share(
        (totals[row.source] / (170 * 24) - row.actual_pickups) ** 2 for row in rows
    )
    assert forecast_mse < 0.95 * baseline_mse
    assert read_report(tmp_path)["baseline_rmse"] == pytest.approx(
        math.sqrt(baseline_mse)
    )

    training_only_df = queries.forecast_hourly_pickups(
        spark, write_data_dir(tmp_path, pickup_archive=training)
    )
    assert_same_rows(
        training_only_df.drop("actual_pickups"), forecast_df.drop("actual_pickups")
    )


def test_forecast_is_robust_to_outlier_spike(spark, tmp_path):
    mornings = [datetime(2023, 8, 1, 8) + timedelta(days=day) for day in range(170)]
    archive = [
        (time, "OAK", "RYE", "NY", "Acme")
        for time in mornings * 2 + mornings[:1] * 5000
    ]
    forecast_df = queries.forecast_hourly_pickups(
        spark, write_data_dir(tmp_path, pickup_archive=archive)
    )
    for row in forecast_df.collect():
        assert row.predicted_pickups == pytest.approx(
            2 * (row.pickup_hour.hour == 8), abs=0.6
        )


def test_forecast_handles_short_history_and_scales_with_volume(
    spark, data_root, tmp_path
):
    def run_forecast(name, df, training_start):
        horizon = Period(date(2024, 1, 18), date(2024, 1, 31))
        training = Period(training_start, date(2024, 1, 17))
        forecast_df = forecast_hours(df, training, horizon, 3.0, str(tmp_path / name))
        report = read_report(tmp_path / name)
        assert report["forecast_rmse"] < report["baseline_rmse"]
        return dict(forecast_df.groupBy("source").avg("predicted_pickups").collect())

    def replicate(copies):
        return large_df.withColumn("copy", explode(sequence(lit(1), lit(copies))))

    large_df = read_table(spark, str(data_root / "sf0.1"), "pickup_archive")
    small_df = read_table(spark, str(data_root / "sf0.01"), "pickup_archive")
    run_forecast("twelve days", large_df, date(2024, 1, 6))
    means_2x, means_20x = (
        run_forecast(f"week {n}", replicate(n), date(2024, 1, 11)) for n in (2, 20)
    )
    assert sum(means_20x.values()) == pytest.approx(
        10 * sum(means_2x.values()), rel=0.05
    )

    hour_col = expr("TIMESTAMP_NTZ '2024-01-11' + id % 504 * INTERVAL 1 HOUR").alias(
        "datetime"
    )
    new_source_df = spark.range(50_400).select(hour_col, lit("New").alias("source"))
    combined_df = small_df.unionByName(new_source_df, allowMissingColumns=True)
    assert run_forecast("newcomer", combined_df, date(2023, 8, 1))[
        "New"
    ] == pytest.approx(100, rel=0.05)


def test_addresses_are_assigned_to_nearest_centroid(spark, sample, tmp_path):
    sql = """
        SELECT street_address, city, count(*), list(hour(datetime)) FROM pickup_archive
        WHERE datetime IS NOT NULL AND street_address <> '' GROUP BY ALL HAVING count(*) >= 5
    """
    hours = {row[:3]: row[3] for row in run_sql(sql, sample)[1]}
    rows = queries.cluster_address_habits(
        spark, sample, output_path=str(tmp_path)
    ).collect()
    assert_same_rows([row[:3] for row in rows], hours.keys())

    profiles = np.array(
        [np.bincount(hours[row[:3]], minlength=24) / row.pickups for row in rows]
    )
    labels = np.array([row.cluster_no for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    nearest = np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1)
    assert share(nearest == labels) >= 0.99

    saved_clusters = (
        spark.read.parquet(str(tmp_path / "clusters")).orderBy("cluster_no").collect()
    )
    assert [row.addresses for row in saved_clusters] == list(np.bincount(labels))
    assert np.allclose([row.mean_profile for row in saved_clusters], centroids)
