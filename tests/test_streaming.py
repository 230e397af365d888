"""Tests for streaming jobs with incremental file arrivals and micro-batch retries."""

import random
from datetime import datetime, timedelta

import pytest

from curbline.catalog import load_expected_sql
from curbline.plans.feeds import CITYSTATE, FIELDED, FREETEXT
from curbline.records import STANDARD_SCHEMA
from curbline.sources.landing import DELIVERIES_SCHEMA
from curbline.streaming.bursts import AddressBursts
from curbline.streaming.counts import AirportWindows, HourlyCounts
from curbline.streaming.ingest import FeedIngest, LandingIngest, RepeatFilter
from curbline.streaming.inputs import REPLAY_BATCHES, replay_table, read_parquet_stream
from curbline.streaming.job import ROCKSDB_STATE_CONFIG
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    write_data_dir,
    write_rows,
)

# Maps the name of each job's expected-result SQL to (input table, input schema, job factory).
JOBS = {
    "stream_standardize_feeds": (
        CITYSTATE.layout.table,
        CITYSTATE.layout.schema,
        lambda df, path: FeedIngest({CITYSTATE: df}, path),
    ),
    "stream_hourly_counts": (
        CITYSTATE.layout.table,
        CITYSTATE.layout.schema,
        lambda df, path: HourlyCounts({CITYSTATE: df}, path),
    ),
    "stream_airport_windows": (
        FIELDED.layout.table,
        FIELDED.layout.schema,
        lambda df, path: AirportWindows({FIELDED: df}, path),
    ),
    "stream_drop_repeats": (
        FREETEXT.layout.table,
        FREETEXT.layout.schema,
        RepeatFilter,
    ),
    "stream_landing_files": ("landing_files", DELIVERIES_SCHEMA, LandingIngest),
    "stream_address_bursts": ("pickup_archive", STANDARD_SCHEMA, AddressBursts),
}


def start_job(spark, tmp_path, name, **options):
    """Create a job that reads from an empty input directory.

    Return the job and a function that writes rows to that directory and processes them.
    """
    table, schema, job_factory = JOBS[name]
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    job = job_factory(
        read_parquet_stream(spark, str(input_dir), schema, 1),
        str(tmp_path / "job"),
        **options,
    )

    def deliver(rows):
        write_rows(input_dir / f"{len(list(input_dir.iterdir()))}.parquet", table, rows)
        job.catch_up()

    return job, deliver


@pytest.mark.parametrize("name", ["stream_landing_files", "stream_drop_repeats"])
def test_batch_retry_is_idempotent_after_compaction(spark, tmp_path, name):
    table = JOBS[name][0]
    rows = generate_edge_case_tables(seed=2, rows=600)[table]
    job, deliver = start_job(spark, tmp_path, name, compact_every=2)
    deliver(rows[::3])
    deliver(rows[1::3])
    for commit_file in (tmp_path / "job" / "checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()
    deliver(rows)
    assert {batch_dir.name for batch_dir in tmp_path.glob("job/*/batches/*")} == {
        "batch_no=2"
    }
    assert_matches_sql(
        job.read(), load_expected_sql(name), write_data_dir(tmp_path, **{table: rows})
    )


def test_late_record_merges_two_bursts_across_midnight(spark, tmp_path):
    def time_at(minutes):
        return datetime(2024, 1, 31, 23, 45) + timedelta(minutes=minutes)

    def make_pickups(source, *offsets):
        return [
            (time_at(minutes), "1 OAK ST", None, "NY", source) for minutes in offsets
        ]

    job, deliver = start_job(spark, tmp_path, "stream_address_bursts")
    deliver(make_pickups("Acme", 0, 0, 5, 25, 30, 40, 51))
    assert_same_rows(
        job.read().select("burst_start", "pickups"), [(time_at(0), 3), (time_at(25), 3)]
    )
    deliver(make_pickups("Bolt", 15))
    assert job.read().collect() == [("1 OAK ST", None, time_at(0), time_at(40), 7, 2)]
    deliver(make_pickups("Acme", -10))
    assert job.read().collect() == [("1 OAK ST", None, time_at(-10), time_at(40), 8, 2)]


def test_running_job_picks_up_new_files(spark, tmp_path):
    job, _ = start_job(spark, tmp_path, "stream_hourly_counts")
    query = job.start(every="100 milliseconds")
    try:
        for day in (2, 20):
            row = (
                "A_1.csv",
                datetime(2024, 3, day),
                "3/1/2024",
                "7:15",
                "1 OAK ST",
                "M",
            )
            write_rows(tmp_path / "next.parquet", CITYSTATE.layout.table, [row])
            (tmp_path / "next.parquet").rename(tmp_path / "arrivals" / f"{day}.parquet")
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.read().collect() == [("A", datetime(2024, 3, 1, 7), 1, 1)]


def test_invalid_files_are_rejected_once(spark, tmp_path):
    job, deliver = start_job(spark, tmp_path, "stream_landing_files")
    received_at = datetime(2024, 5, 1)
    deliver([(1, "A_1.csv", received_at, None), (2, "A_2.csv", received_at, "a;b")])
    deliver([(3, "A_1.csv", received_at, None)])
    rejects_df = job.rejects().select("delivery_id", "status")
    assert_same_rows(rejects_df, [(1, "empty"), (2, "unknown_layout")])


def test_restart_resumes_from_checkpoint_after_first_batch(spark, data_root, tmp_path):
    path = str(data_root / "sf0.001" / "pickups_citystate.parquet")
    job = FeedIngest(
        {CITYSTATE: replay_table(spark, path, CITYSTATE.layout.schema)}, str(tmp_path)
    )
    job.stop_after_first_batch()
    assert [
        file.name for file in (tmp_path / "checkpoint" / "offsets").glob("[0-9]*")
    ] == ["0"]
    assert job.read().count() == 400
    job.catch_up()
    assert job.read().count() == 1200


def test_replay_runs_multiple_batches_and_preserves_session_conf(
    spark, data_root, tmp_path
):
    conf_before = {key: spark.conf.get(key, None) for key in ROCKSDB_STATE_CONFIG}
    path = str(data_root / "sf0.001" / "pickups_freetext.parquet")
    query = RepeatFilter(
        replay_table(spark, path, FREETEXT.layout.schema), str(tmp_path)
    ).start()
    query.awaitTermination()
    rows_per_batch = [progress.numInputRows for progress in query.recentProgress]
    assert len(rows_per_batch) == REPLAY_BATCHES
    assert sum(rows_per_batch) == spark.read.parquet(path).count()
    assert {
        key: spark.conf.get(key, None) for key in ROCKSDB_STATE_CONFIG
    } == conf_before
