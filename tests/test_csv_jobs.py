"""Tests for the CSV-to-CSV jobs. All input files, including malformed ones, are synthetic."""

import csv
import gzip
import json
import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from curbline.operators.columns import ColumnError
from curbline.plans import jobs
from curbline.plans.feeds import CITYSTATE, FIELDED, FREETEXT
from curbline.records import STANDARD_SCHEMA
from curbline.sources.csv_files import export_by_source, read_feed_csv, read_records_csv
from curbline.sources.layouts import LAYOUTS
from curbline.streaming.inputs import read_csv_stream
from tests.awkward_data import generate_edge_case_tables
from tests.support import assert_same_rows

HEADER = "DATETIME,STREET_ADDRESS,CITY,STATE,SOURCE"
CITYSTATE_FILE = (
    "\ufeffDate,Time,    Street_Address ,    City_State \r\n"
    "3/10/2024,    02:30   ,   9 THIRD AV   ,   M   \r\n"
    "\r\n"
    '7/1/2024,13:40,"4 OAK RD, REAR",HOBOKEN\r\n'
    "7/1/24,13:40\r\n"
)
CITYSTATE_LINES = [
    "2024-03-10 02:30:00,9 3RD AV,MANHATTAN,NY,Acme",
    '2024-07-01 13:40:00,"4 OAK RD, REAR",HOBOKEN,"",Acme',
    ",,,,Acme",
]
FREETEXT_FILE = 'PICK UP ADDRESS,DATE,TIME\n" 9 Broadway Rye, NY",7/1/2024,1:00:00 PM\n'
EXPORT_WITH_LOGGING_SCRIPT = """
import sys
from curbline.session import build_session
from curbline.sources.csv_files import export_by_source

log = {"enabled": "true", "dir": sys.argv[1], "compress": "false", "rolling.enabled": "false"}
settings = {f"spark.eventLog.{key}": value for key, value in log.items()}
spark = build_session("local[2]", {"spark.ui.enabled": "false", **settings})
records = spark.range(50_000).selectExpr(
    "cast(null AS timestamp_ntz) AS datetime", "concat(id, ' OAK ST') AS street_address",
    "'RYE' AS city", "'NY' AS state", "if(id < 10, 'Bolt', 'Acme') AS source",
)
before = spark.conf.getAll
export_by_source(records, sys.argv[1] + "/export")
assert spark.conf.getAll == before
spark.stop()
"""


def write_files(path, files):
    path.mkdir()
    for name, content in files.items():
        (path / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(path)


def data_lines(output_dir):
    parts = [part.read_text().splitlines() for part in output_dir.glob("*.csv")]
    assert all(lines[0] == HEADER for lines in parts)
    return sorted(line for lines in parts for line in lines[1:])


def test_feed_job_overwrites_existing_output(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"Acme_1.csv": CITYSTATE_FILE})
    output_dir = write_files(tmp_path / "out", {"stale.csv": "stale"})
    jobs.run_feed_job(spark, CITYSTATE, f"{input_dir}/Acme_1.csv", output_dir)
    assert data_lines(tmp_path / "out") == sorted(CITYSTATE_LINES)


def test_single_file_option_writes_one_file(spark, set_conf, tmp_path):
    set_conf("spark.sql.files.maxRecordsPerFile", "2")
    input_dir = write_files(
        tmp_path / "in", {f"Acme_{n}.csv": CITYSTATE_FILE for n in range(3)}
    )
    jobs.run_feed_job(
        spark, CITYSTATE, input_dir, str(tmp_path / "out"), single_file=True
    )
    assert len(list((tmp_path / "out").glob("*.csv"))) == 1
    assert data_lines(tmp_path / "out") == sorted(CITYSTATE_LINES * 3)


@pytest.mark.parametrize("broadcast", [True, False])
def test_columns_are_mapped_by_header_per_file(spark, request, tmp_path, broadcast):
    if not broadcast:
        request.getfixturevalue("nothing_broadcast")
    files = {
        "A+B Cars 100%_1.csv": "DATE,TIME,PICK UP ADDRESS\nd1,t1,007\n",
        "plain.csv": '\n pick up address ,"Car, unit",time,date\na2,x,t2,d2\na3\n',
        "Zip_1.csv.gz": gzip.compress(b"Time,Date,Pick_Up_Address\nt4,d4,a4,surplus\n"),
    }
    raw_df = read_feed_csv(spark, write_files(tmp_path / "in", files), FREETEXT.layout)
    expected = [
        ("A+B Cars 100%_1.csv", "d1", "t1", "007"),
        ("plain.csv", "d2", "t2", "a2"),
        ("plain.csv", None, None, "a3"),
        ("Zip_1.csv.gz", "d4", "t4", "a4"),
    ]
    assert_same_rows(raw_df.drop("received_at"), expected)


def test_large_file_is_split_across_partitions(spark, set_conf, tmp_path):
    set_conf("spark.sql.files.maxPartitionBytes", "4096")
    text = "DATE,TIME,PICK UP ADDRESS\n" + "".join(f"d,t,{n}\n" for n in range(5000))
    raw_df = read_feed_csv(
        spark, write_files(tmp_path / "in", {"A_1.csv": text}), FREETEXT.layout
    )
    assert raw_df.rdd.getNumPartitions() > 5
    assert_same_rows(raw_df.select("pick_up_address"), [(str(n),) for n in range(5000)])


def test_only_files_with_multiline_fields_are_read_unsplit(spark, set_conf, tmp_path):
    set_conf("spark.sql.files.maxPartitionBytes", "4096")
    header = "DATE,TIME,PICK UP ADDRESS"
    files = {
        "A_1.csv": header + "".join(f'\nd,t,"{n}"' for n in range(5000)),
        "A_2.csv": f'{header}\r\nd,t,"diner\n610 W 204 St NYC"\r\n\r\nd,t,last\r\n',
    }
    raw_df = read_feed_csv(spark, write_files(tmp_path / "in", files), FREETEXT.layout)
    assert raw_df.select(spark_partition_id()).distinct().count() > 5
    expected = [*map(str, range(5000)), "diner\n610 W 204 St NYC", "last"]
    assert_same_rows(raw_df.select("pick_up_address"), [(text,) for text in expected])


@pytest.mark.parametrize("others", [{}, {"B_1.csv": FREETEXT_FILE}])
def test_file_is_parsed_independently_of_other_files(spark, tmp_path, others):
    files = {"A_1.csv": "Note,DATE,TIME,PICK UP ADDRESS,note \nx,d,t,a,y\n", **others}
    raw_df = read_feed_csv(spark, write_files(tmp_path / "in", files), FREETEXT.layout)
    assert ("A_1.csv", "d", "t", "a") in raw_df.drop("received_at").collect()


@pytest.mark.parametrize("layout", LAYOUTS, ids=lambda layout: layout.name)
def test_edge_case_feeds_round_trip_through_csv_in_batch_and_streaming(
    spark, tmp_path, layout
):
    rows = [row[2:] for row in generate_edge_case_tables()[layout.table]]
    (tmp_path / "in").mkdir()
    for order in (1, -1):
        with open(
            f"{tmp_path}/in/A+{order}%.csv", "w", encoding="utf-8-sig", newline=""
        ) as file:
            lines = [[name.title() for name in layout.headers], *rows]
            csv.writer(file, lineterminator="\n").writerows(
                line[::order] for line in lines
            )
    expected = [
        (f"A+{n}%.csv", *(value or None for value in row))
        for row in rows
        for n in (1, -1)
    ]
    assert_same_rows(
        read_feed_csv(spark, f"{tmp_path}/in", layout).drop("received_at"), expected
    )

    writer = read_csv_stream(
        spark, f"{tmp_path}/in", layout, files_per_batch=1
    ).writeStream
    writer = writer.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/log"
    )
    writer.start(f"{tmp_path}/out").awaitTermination()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").drop("received_at"), expected
    )


@pytest.mark.parametrize(
    ("header", "complaint"),
    [
        (
            "Date,Time,Street_Address",
            r"Bad_1.csv lacks the required column\(s\) CITY_STATE",
        ),
        (
            "Date,Time,time ,Street_Address,City_State",
            "more than one column named TIME",
        ),
    ],
)
def test_feed_job_fails_if_any_header_is_invalid(spark, tmp_path, header, complaint):
    input_dir = write_files(
        tmp_path / "in", {"Acme_1.csv": CITYSTATE_FILE, "Bad_1.csv": header}
    )
    with pytest.raises(ColumnError, match=complaint):
        jobs.run_feed_job(spark, CITYSTATE, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_publish_validates_all_feeds_before_writing(spark, data_root, tmp_path):
    table_path = str(tmp_path / "table")
    valid_feeds = {
        CITYSTATE: write_files(tmp_path / "in", {"Acme_1.csv": CITYSTATE_FILE})
    }
    published = jobs.publish_feeds(spark, valid_feeds, table_path).collect()
    invalid_feeds = {FIELDED: str(data_root / "sf0.001" / "pickups_freetext.parquet")}
    with pytest.raises(ColumnError, match="state, pu_from, address, street"):
        jobs.publish_feeds(spark, valid_feeds | invalid_feeds, table_path)
    assert len(published) == 3
    assert_same_rows(spark.read.parquet(table_path), published)


def test_landing_job_loads_mixed_layouts_and_rejects_invalid_files(spark, tmp_path):
    files = {
        "Acme_1.csv": CITYSTATE_FILE,
        "Bolt_1 é%.csv": FREETEXT_FILE,
        "Bolt_2.csv": "Date;Time\n1;2\n",
        "Bolt_3.csv": "DATE,TIME,PICK UP ADDRESS,time\n",
        "Bolt_4.csv": b"\xff\xfe\x00",
        "Bolt 5%+.csv": "",
        "_SUCCESS": "",
    }
    input_dir = write_files(tmp_path / "in", files)
    rejects_path = str(tmp_path / "rejects")
    jobs.run_landing_job(spark, input_dir, str(tmp_path / "out"), rejects_path)
    expected = [*CITYSTATE_LINES, "2024-07-01 13:00:00,9 BROADWAY,RYE,NY,Bolt"]
    assert data_lines(tmp_path / "out") == sorted(expected)
    assert_same_rows(
        spark.read.parquet(rejects_path).select("file_name", "status"),
        [
            ("Bolt_2.csv", "unknown_layout"),
            ("Bolt_3.csv", "duplicate_column"),
            ("Bolt_4.csv", "empty"),
            ("Bolt 5%+.csv", "empty"),
        ],
    )


def test_export_writes_one_standard_csv_file_per_source(spark, set_conf, tmp_path):
    set_conf("spark.sql.sources.partitionOverwriteMode", "dynamic")
    output_dir = tmp_path / "export"
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 999)
    stale_df = spark.createDataFrame([(timestamp, "", "", "", "Gone")], STANDARD_SCHEMA)
    export_by_source(stale_df, str(output_dir))

    streets = ['1 "A", B\\', "2\nLINES\r\n\r", "\tÑ\t", "\\", '"', '\x00"']
    sources = ["Acme", "ACME", " Acme", "a/b=c", ""]
    rows = [
        (timestamp, street, "", None, source)
        for street in streets
        for source in sources
    ]
    export_by_source(spark.createDataFrame(rows, STANDARD_SCHEMA), str(output_dir))

    files = list(output_dir.glob("*/*.csv"))
    assert (
        len({file.parent.name.lower() for file in files}) == len(files) == len(sources)
    )
    for file in files:
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *lines = csv.reader(csv_file)
        assert header == HEADER.split(",")
        assert sorted(line[1] for line in lines) == sorted(streets)
    expected = [("2024-03-10 02:30:00", *row[1:4], row[4].strip()) for row in rows]
    assert_same_rows(read_records_csv(spark, str(output_dir)), expected)


def test_export_write_tasks_do_not_buffer_rows_in_memory(tmp_path):
    # Use a subprocess because event logging can only be enabled when an application starts.
    command = [sys.executable, "-c", EXPORT_WITH_LOGGING_SCRIPT, tmp_path.as_uri()]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=600)
    (event_log,) = tmp_path.glob("local-*")
    metrics = [
        json.loads(line).get("Task Metrics")
        for line in event_log.read_text().splitlines()
    ]
    peak_memory_by_row_count = {
        task["Output Metrics"]["Records Written"]: task["Peak Execution Memory"]
        for task in filter(None, metrics)
    }
    assert peak_memory_by_row_count[10] == peak_memory_by_row_count[49_990] == 0
