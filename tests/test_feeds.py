"""Tests for the three feeds' standardization rules, using hand-computed expected values."""

from datetime import datetime

import pytest

from curbline.operators.times import with_utc_time
from curbline.plans.feeds import CITYSTATE, FIELDED, FREETEXT, standardize_feeds

# Each case is (raw address fields, expected (street address, city, state)).
FIELDED_CASES = [
    (("NY ", "Manhattan", "217", "E 7 ST  "), ("217 E 7TH ST", "MANHATTAN", "NY")),
    (("NY", "MANHATTAN", "244", "E 21 St"), ("244 E 21ST ST", "MANHATTAN", "NY")),
    (("NY", "MANHATTAN", "312", "11 AVE"), ("312 11TH AVE", "MANHATTAN", "NY")),
    (
        ("NY", "QUEENS", "27", "CORP KENNEDY ST"),
        ("27 CORPORAL KENNEDY ST", "QUEENS", "NY"),
    ),
    (("EWR PICK-UP AREA 3", None, " ", " "), ("3 BREWSTER RD", "NEWARK", "NJ")),
    (("jfk Area A", "JFK", None, None), ("148-18 134TH ST", "JAMAICA", "NY")),
    (("M", "HARLEM", "8", "FIFTH AVE"), ("8 5 AVE", "MANHATTAN", "NY")),
    (("NY", "BRONX", "8", "5, AVE"), ("8 5 AVE", "BRONX", "NY")),
    (("NJ", "WEST NEW YORK", "8", "E 112 ST"), ("8 E 112TH ST", "NEW YORK CITY", "NJ")),
    (("NY", "QUEENS", "8", "N BLAKE BL"), ("8 N BLVDAKE BLVD", "QUEENS", "NY")),
    (("NY", "QUEENS", " ", "SUNRISE HY"), (" SUNRISE HWY", "QUEENS", "NY")),
    ((None, None, None, None), ("", None, None)),
]
FREETEXT_CASES = [
    (("5360 Broadway Kingsbridge, BX",), ("5360 BROADWAY", "BRONX", "NY")),
    ((" 610 W 204 St NYC",), ("610 W 204TH ST", "NEW YORK CITY", "NY")),
    (("2558 Grand Concourse Bronx",), ("2558 GRAND CONCOURSE", "BRONX", "NY")),
    (("casino  801 Yonkers Ave YONKERS, NY.",), ("801 YONKERS AVE", "YONKERS", "NY")),
    (("corner  ne 10 Ave NYC",), ("10 AVE", "NEW YORK CITY", "NY")),
    (("30 Park Ter E NYC",), ("30 PARK TER", "NEW YORK CITY", "NY")),
    (("JFK LA 2530",), ("14818 134TH ST", "JAMAICA", "NY")),
    (("LGA TERMINAL B",), ("10205 DITMARS BLVD", "EAST ELMHURST", "NY")),
    (("EWR GATE 4",), ("3 BREWSTER RD", "NEWARK", "NJ")),
    (("10 PARK ST NYC",), ("10 PARK", "NEW YORK CITY", "NY")),
    (("7 AVENUE B NYC",), ("7 AVE", "NEW YORK CITY", "NY")),
    (("1 BOWERY NYC",), ("1 BOWERY NYC", "NEW YORK CITY", "NY")),
    (("10 MAIN ST ALBANY, NY",), ("10 MAIN ST", "ALB", "NY")),
    (("NYU 10 MAIN ST RYE, NY",), ("10 MAIN ST", "RYE N", "NY")),
    (("9 BROADWAY RYE, NY",), ("9 BROADWAY", " RYE", "NY")),
    (("9 OAK AVE RYE, N.",), ("9 OAK AVE", "RYE", "N.")),
    (("37-10 30 AVE QU",), ("3710 30 AVE", "QUEENS", "NY")),
    (("4 OAK ROAD LONG ISLAND",), ("4 OAK RD", "STATEN ISLAND", "NY")),
    (("4 OAK AVE BRONC",), ("4 OAK AVE", "BRONX", "ONC")),
    (("4 OAK AVE HOBOKEN",), ("4 OAK AVE", None, "KEN")),
    (("note " * 20_000 + "4 E 2 AVE BK",), ("4 E 2ND AVE", "BROOKLYN", "NY")),
    (("  ",), ("", None, "")),
    ((None,), (None, None, None)),
]
CITYSTATE_CASES = [
    (("  622 THIRD AV ", "  M "), ("622 3RD AV", "MANHATTAN", "NY")),
    (("67 WEST BLVD", "PALISADES PARK NJ"), ("67 WEST BLVD", "PALISADES PARK", "NJ")),
    (("130 NECK RD", "SANDS POINT LI"), ("130 NECK RD", "SANDS POINT", "NY")),
    (("5229 35TH ST", "NEW YORK QU"), ("5229 35TH ST", "NEW YORK CITY", "NY")),
    ((" ", "LAG"), ("102-05 DITMARS BLVD", "EAST ELMHURST", "NY")),
    ((None, "BDL"), ("SCHOEPHOESTER RD", "WINDSOR LOCKS", "CT")),
    (("3857 KINGS HY", "BK"), ("3857 KINGS HWY", "BROOKLYN", "NY")),
    (("1271 SIXTH AV", "M"), ("1271 6TH AV", "MANHATTAN", "NY")),
    (("9 SIXTEENTH ST", "PELHAM"), ("9 6TEENTH ST", "MANHATTAN", "NY")),
    (("2 PENN PZ", "SI"), ("2 PENN PLZ", "STATEN ISLAND", "NY")),
    (("4 OAK RD", "FLAGTOWN NJ"), ("4 OAK RD", "FEAST ELMHURST NYTOWN", "NJ")),
    (("4 OAK RD", "HOBOKEN"), ("4 OAK RD", "HOBOKEN", " ")),
    ((None, None), (None, None, None)),
]

TIME_CASES = {
    FIELDED: [
        ("2024.03.07", "7:15", datetime(2024, 3, 7, 7, 15)),
        (" 2024.3.10 ", "02:30", datetime(2024, 3, 10, 2, 30)),
        ("2024.2.29", "0:00", datetime(2024, 2, 29)),
        ("2023.2.29", "0:00", None),
        ("2024-03-07", "7:15", None),
        ("2024.03.07", "24:00", None),
        ("2024.03.07", "7:15:00", None),
    ],
    FREETEXT: [
        ("7/1/2024", "12:02:03 AM", datetime(2024, 7, 1, 0, 2, 3)),
        ("07/01/2024", "12:00:00 pm", datetime(2024, 7, 1, 12)),
        ("11/3/2024", "1:30:00 PM", datetime(2024, 11, 3, 13, 30)),
        ("7/1/2024", "0:30:00 AM", None),
        ("7/1/2024", "13:00:00 PM", None),
        ("7/1/2024", "1:00 PM", None),
    ],
    CITYSTATE: [
        ("7/1/2024", "    20:27   ", datetime(2024, 7, 1, 20, 27)),
        ("2/30/2024", "20:27", None),
        ("7/1/24", "20:27", None),
        ("7/1/2024", None, None),
        (None, "20:27", None),
    ],
}


def create_raw_df(spark, feed, rows):
    received_at = datetime(2024, 7, 2)
    raw_rows = [("Acme_x.csv", received_at, *row) for row in rows]
    return spark.createDataFrame(raw_rows, feed.layout.schema)


@pytest.mark.parametrize(
    ("feed", "cases"),
    [
        (FIELDED, FIELDED_CASES),
        (FREETEXT, FREETEXT_CASES),
        (CITYSTATE, CITYSTATE_CASES),
    ],
    ids=["fielded", "freetext", "citystate"],
)
def test_standardizes_addresses(spark, feed, cases):
    raw_df = create_raw_df(spark, feed, [(None, None, *fields) for fields, _ in cases])
    assert feed.standardize(raw_df).collect() == [
        (None, *address, "Acme") for _, address in cases
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kathmandu"])
@pytest.mark.parametrize("feed", TIME_CASES, ids=lambda feed: feed.name)
def test_timestamp_parsing_is_independent_of_time_zone_and_ansi_mode(
    spark, set_conf, feed, zone, ansi
):
    set_conf("spark.sql.session.timeZone", zone)
    set_conf("spark.sql.ansi.enabled", ansi)
    null_address = [None] * len(feed.layout.address_fields)
    raw_df = create_raw_df(
        spark, feed, [(date, time, *null_address) for date, time, _ in TIME_CASES[feed]]
    )
    parsed = [row.datetime for row in feed.date_rows(raw_df).collect()]
    assert parsed == [expected for _, _, expected in TIME_CASES[feed]]


def test_published_records_are_trimmed(spark):
    raw_df = create_raw_df(spark, CITYSTATE, [(None, None, "4 OAK RD", "HOBOKEN")])
    published_df = standardize_feeds({CITYSTATE: raw_df})
    assert published_df.collect() == [(None, "4 OAK RD", "HOBOKEN", "", "Acme")]


def test_utc_conversion_handles_dst_transitions(spark):
    expected = [
        (datetime(2024, 3, 10, 1, 59), datetime(2024, 3, 10, 6, 59), None),
        (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 7, 30), "skipped"),
        (datetime(2024, 3, 10, 3, 0), datetime(2024, 3, 10, 7, 0), None),
        (datetime(2024, 11, 3, 0, 59), datetime(2024, 11, 3, 4, 59), None),
        (datetime(2024, 11, 3, 1, 30), datetime(2024, 11, 3, 5, 30), "repeated"),
        (datetime(2024, 11, 3, 2, 0), datetime(2024, 11, 3, 7, 0), None),
        (None, None, None),
    ]
    df = spark.createDataFrame([row[:1] for row in expected], "datetime timestamp_ntz")
    assert with_utc_time(df, "America/New_York").collect() == expected
