"""Tests for data quality reports on feeds with known defects."""

from datetime import date, datetime

from curbline.quality.queries import failure_rate_drift, whole_word_rule_impact
from tests.support import assert_same_rows, write_data_dir


def test_date_format_change_triggers_drift_alarm_on_first_day(spark, tmp_path):
    def make_delivery(day, bad_date_count):
        dates = ["2024-03-01"] * bad_date_count + ["3/1/2024"] * (50 - bad_date_count)
        return [
            ("A_1.csv", datetime(2024, 3, day), date_str, "7:15", "OAK ST", "M")
            for date_str in dates
        ]

    feed = [
        row
        for day, bad_count in enumerate([5, 4, 7, 50], start=2)
        for row in make_delivery(day, bad_count)
    ]
    drift_df = failure_rate_drift(
        spark, write_data_dir(tmp_path, pickups_citystate=feed)
    )
    assert drift_df.where("alarm").select("arrival_day").collect() == [
        (date(2024, 3, 5),)
    ]


def test_rule_impact_lists_affected_words(spark, tmp_path):
    addresses = [
        ("1 SIXMERE RD", "M"),
        ("2 Sixmere Rd", "BX"),
        ("3 SIXTH ST", "M"),
        (" ", "JFK"),
    ]
    feed = [("A_1.csv", None, None, None, *address) for address in addresses]
    impact_df = whole_word_rule_impact(
        spark, write_data_dir(tmp_path, pickups_citystate=feed)
    )
    assert_same_rows(impact_df, [("6MERE", "SIXMERE", 2, "1 6MERE RD")])
