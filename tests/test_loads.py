"""Tests for table loads under retries, out-of-order delivery and failures."""

import math
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from curbline.catalog import load_expected_sql
from curbline.loads import queries
from curbline.loads.address_book import AddressBook
from curbline.loads.archive import Archive
from curbline.loads.incremental import DELIVERY_KEY, IncrementalLoad
from curbline.loads.quarantine import Amendments, ValidatedLoad
from curbline.loads.redeliveries import LatestDeliveryTable
from curbline.loads.warehouse import DIM_ADDRESS, DIM_DAY, Warehouse
from curbline.operators.rulebook import Rulebook
from curbline.plans.feeds import CITYSTATE, standardize_feeds
from curbline.quality.checks import ReconciliationError
from curbline.quality.records import FILE_KEY, build_file_report
from curbline.records import STANDARD_COLUMNS, STANDARD_SCHEMA
from curbline.sources import folders, workspace
from curbline.sources.compaction import CompactingTable
from curbline.sources.landing import DELIVERIES_SCHEMA
from curbline.sources.stored import BatchTable, PartitionedTable
from tests.support import RULES_SCHEMA, assert_matches_sql, assert_same_rows

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 5, 7, 15) for month in (1, 2, 3))


class SimulatedCrashError(Exception):
    """Raised to simulate an application crash."""


def crash(*_):
    raise SimulatedCrashError


def feed(spark, *rows):
    """Build a city-state feed from (file name, arrival time, locality) tuples."""
    raw_rows = [
        (name, arrival, "1/5/2024", "7:15", "1 OAK ST", locality)
        for name, arrival, locality in rows
    ]
    return {CITYSTATE: spark.createDataFrame(raw_rows, CITYSTATE.layout.schema)}


def records(spark, *rows):
    """Build standardized records from (pickup time, street address) tuples."""
    return spark.createDataFrame(
        [(*row, None, "NY", "Acme") for row in rows], STANDARD_SCHEMA
    )


def get_parquet_mtimes(directory):
    return {file: file.stat().st_mtime_ns for file in directory.rglob("*.parquet")}


def test_scratch_path_uses_session_checkpoint_dir(spark, monkeypatch, tmp_path):
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    assert workspace.scratch_path(spark, "trial") != workspace.scratch_path(
        spark, "trial"
    )
    assert spark.sparkContext.getCheckpointDir() == checkpoint_dir
    conf = {workspace.CHECKPOINT_DIR_CONF: tmp_path.as_uri()}
    monkeypatch.setattr(type(spark.conf), "get", lambda _, key, default: conf.get(key))
    assert workspace.scratch_path(spark, "trial").startswith(tmp_path.as_uri())


def test_short_lived_scratch_deletes_only_its_own_tables(spark):
    outer_df = workspace.materialize(spark.range(3))
    with workspace.short_lived_scratch(spark):
        temp_file, *_ = workspace.materialize(outer_df).inputFiles()
    assert not folders.exists(spark, temp_file)
    assert workspace.materialize(outer_df).count() == 3


def test_scratch_path_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_CONF):
        workspace.scratch_path(spark, "trial")


def test_batch_table_is_idempotent_and_ignores_uncommitted_batches(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id long")
    for batch_no in (0, 1, 1, 10):
        table.write(batch_no, spark.range(1))
    (tmp_path / "batch_no=10" / "_SUCCESS").unlink()
    assert_same_rows(table.read(), [(0, 0), (0, 1)])
    assert_same_rows(table.read_before(1), [(0, 0)])


def test_interrupted_partition_overwrite_is_applied_exactly_once(
    spark, tmp_path, monkeypatch
):
    table = PartitionedTable(spark, str(tmp_path), "total long, part int", "part")
    table.create(spark.createDataFrame([(1, 1), (1, 2)], table.schema))

    def add_ten(df):
        return df.where("part = 1").withColumn("total", col("total") + 10)

    with monkeypatch.context() as patch:
        patch.setattr(PartitionedTable, "_publish", crash)
        with pytest.raises(SimulatedCrashError):
            table.replace_partitions("add ten", add_ten)
    # Worst-case crash: the old partition is deleted but the new one is not yet published.
    for file in (tmp_path / "current" / "part=1").iterdir():
        file.unlink()
    for _ in range(2):
        table.replace_partitions("add ten", add_ten)
        assert_same_rows(table.read(), [(11, 1), (1, 2)])


def test_failed_load_is_not_visible_and_retry_includes_new_deliveries(spark, tmp_path):
    load = IncrementalLoad(spark, str(tmp_path))
    rows = [
        *[("A_1.csv", FEBRUARY, "M")] * 2,
        ("A_1.csv", MARCH, "BX"),
        ("A_0.csv", JANUARY, "QU"),
    ]
    source_df = standardize_feeds(feed(spark, *rows), keep=DELIVERY_KEY)
    assert load.run(source_df.where("month(received_at) = 2")) == 2
    with pytest.raises(SimulatedCrashError):
        load.run(source_df.where("file_name = 'A_1.csv'"), audit=crash)
    assert get_parquet_mtimes(tmp_path / "records" / "batch_no=2")
    assert load.records().count() == 2
    assert [load.run(source_df) for _ in range(2)] == [2, 0]
    cities = sorted(row.city for row in load.records().collect())
    assert cities == ["BRONX", "MANHATTAN", "MANHATTAN", "QUEENS"]
    assert_same_rows(
        load.ledger().select("received_at", "row_count"),
        [(JANUARY, 1), (FEBRUARY, 2), (MARCH, 1)],
    )


@pytest.mark.parametrize(
    "loads", [[[0, 1], [2, 3, 4, 5]], [[2, 3, 5], [4], [0, 1]], [range(6)]]
)
def test_redelivery_result_is_independent_of_load_order(spark, tmp_path, loads):
    header = "DATE,TIME,PICK UP ADDRESS\n"
    deliveries = [
        (10, "A_1.csv", JANUARY, header + ",,1 OLD ST BK\n,,2 OLD ST BK"),
        (11, "A_2.csv", JANUARY, header + ",,3 WITHDRAWN ST BK"),
        (5, "A_1.csv", FEBRUARY, header + ",,4 NEW ST BK"),
        (6, "A_2.csv", FEBRUARY, header),
        (4, "A_1.csv", FEBRUARY, header + ",,5 TIED ST BK"),
        (20, "A_1.csv", MARCH, "not a header"),
    ]
    table = LatestDeliveryTable(spark, str(tmp_path))
    for indices in loads:
        table.apply(
            spark.createDataFrame([deliveries[i] for i in indices], DELIVERIES_SCHEMA)
        )
    assert table.read().select("delivery_id", "street_address").collect() == [
        (5, "4 NEW ST")
    ]


def test_merge_inserts_only_new_records_without_rewriting_files(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.create(records(spark, (JANUARY, "A"), (JANUARY, "A"), (JANUARY, None)))
    mtimes_before = get_parquet_mtimes(tmp_path)
    incoming_df = records(
        spark, (JANUARY, "A"), (JANUARY, None), (JANUARY, ""), (None, "B")
    )
    archive.merge(incoming_df.union(incoming_df))
    archive.merge(incoming_df)
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()
    assert_same_rows(
        archive.read().select("street_address", "inserted"),
        [("A", False), ("A", False), (None, False), ("", True)],
    )


def test_backfill_is_idempotent_and_rewrites_only_target_month(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.create(
        records(spark, *[(time, "OAK CIR") for time in (JANUARY, FEBRUARY, None)])
    )
    february_dir = tmp_path / "current" / "pickup_month=2024-02-01"
    mtimes_before = get_parquet_mtimes(february_dir)
    non_idempotent_rules = Rulebook(
        spark.createDataFrame([(1, 1, "always", None, "CIR", "CIRC")], RULES_SCHEMA)
    )
    for _ in range(2):
        archive.backfill(date(2024, 1, 1), non_idempotent_rules)
    archive.merge(records(spark, (JANUARY, "OAK CIR"), (JANUARY, "OAK CIRC")))
    assert mtimes_before
    assert get_parquet_mtimes(february_dir) == mtimes_before
    assert_same_rows(
        archive.read().select("datetime", "street_address", "changed"),
        [
            (JANUARY, "OAK CIRC", True),
            (FEBRUARY, "OAK CIR", False),
            (None, "OAK CIR", False),
        ],
    )


def test_address_book_ignores_replayed_batch(spark, tmp_path):
    address_book = AddressBook(spark, str(tmp_path), buckets=2)
    first_batch_df = records(spark, (FEBRUARY, "A"), (None, "B"), (MARCH, ""))
    address_book.upsert(0, first_batch_df)
    address_book.upsert(1, records(spark, (JANUARY, "A"), (MARCH, "C")))
    address_book.upsert(0, first_batch_df)
    assert_same_rows(
        address_book.outcomes(1).drop("city", "state"),
        [
            ("A", 2, JANUARY, FEBRUARY, "updated"),
            ("B", 1, None, None, "kept"),
            ("C", 1, MARCH, MARCH, "inserted"),
        ],
    )


def test_small_upsert_writes_only_affected_addresses(spark, tmp_path):
    address_book = AddressBook(spark, str(tmp_path))
    address_book.upsert(
        0, records(spark, *[(JANUARY, f"{n} OAK ST") for n in range(2000)])
    )
    mtimes_before = get_parquet_mtimes(tmp_path)
    small_batch_df = records(
        spark, *[(MARCH, f"{n} OAK ST") for n in range(1950, 2050)]
    )
    address_book.upsert(1, small_batch_df)
    written_files = get_parquet_mtimes(tmp_path).items() - mtimes_before.items()
    assert spark.read.parquet(*[str(file) for file, _ in written_files]).count() == 100

    expected = address_book.read().collect()
    address_book.compact()
    address_book.upsert(1, small_batch_df)
    assert_same_rows(address_book.read(), expected)
    assert (
        spark.read.parquet(*address_book.read().inputFiles()).count()
        == len(expected)
        == 2050
    )


def test_compaction_recovers_from_crash_and_rewrites_only_changed_partitions(
    spark, tmp_path
):
    table = CompactingTable(spark, str(tmp_path), "id long", col("id") % 2)

    def assert_table_ids(*ids, no_orphan_files=True):
        assert_same_rows(table.read(), [(row_id,) for row_id in ids])
        data_files = {
            file.as_uri()
            for file in get_parquet_mtimes(tmp_path)
            if "ledger" not in file.parts
        }
        assert (len(data_files) == len(table.read().inputFiles())) == no_orphan_files

    assert all(table.append(batch_no, spark.range(3)) for batch_no in (7, 2))
    with pytest.raises(SimulatedCrashError):
        table.compact(audit=crash)
    assert_table_ids(0, 0, 1, 1, 2, 2, no_orphan_files=False)
    table.compact()
    assert not table.append(2, spark.range(3))
    compacted_mtimes = get_parquet_mtimes(tmp_path)
    table.compact()
    assert get_parquet_mtimes(tmp_path) == compacted_mtimes

    assert table.append(5, spark.range(9, 10))
    table.compact()
    assert_table_ids(0, 0, 1, 1, 2, 2, 9)
    (unchanged_file,) = [file for file in compacted_mtimes if "part=0" in file.parts]
    assert (
        get_parquet_mtimes(tmp_path)[unchanged_file] == compacted_mtimes[unchanged_file]
    )


def test_compaction_reconciles_output_and_retains_files_from_earlier_runs(
    spark, tmp_path, monkeypatch
):
    BatchTable(spark, str(tmp_path / "batches"), "id long").write(1, spark.range(3))
    table = CompactingTable(spark, str(tmp_path), "id long", lit("all"))
    with monkeypatch.context() as patch:
        patch.setattr(
            table, "_in_slices", lambda df, _: df.limit(2).selectExpr("*", "0 part")
        )
        with pytest.raises(ReconciliationError):
            table.compact()
    assert table.superseded() == []
    table.compact()
    assert table.superseded() == [f"{tmp_path}/batches/batch_no=1"]
    assert get_parquet_mtimes(tmp_path / "batches")
    assert table.read().count() == 3


def test_warehouse_round_trips_input_with_one_surrogate_key_per_value(
    spark, awkward_dir
):
    result_df = queries.load_pickup_warehouse(spark, awkward_dir)
    sql = f"""
        SELECT 1 AS load_no, * FROM pickup_archive
        UNION ALL SELECT 2, * FROM ({load_expected_sql("standardize_all_feeds")})
    """
    assert_matches_sql(
        result_df.drop("day_key", "address_key", "source_key"), sql, awkward_dir
    )
    rows = result_df.collect()
    for row in rows:
        assert row.day_key == (int(f"{row.datetime:%Y%m%d}") if row.datetime else 0)
    for key_col, value_cols in (
        ("address_key", slice(5, 8)),
        ("source_key", slice(8, 9)),
    ):
        pairs = {(row[key_col], row[value_cols]) for row in rows}
        assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})
        first_load_keys = {row[key_col] for row in rows if row.load_no == 1}
        assert min(dict(pairs).keys() - first_load_keys) > max(first_load_keys)


def test_failed_warehouse_load_is_not_visible_and_surrogate_keys_are_stable(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load(1, records(spark, (JANUARY, "M"), (None, None)))
    mtimes_before = get_parquet_mtimes(tmp_path)
    facts = warehouse.read().collect()
    with monkeypatch.context() as patch:
        patch.setattr(
            Warehouse, "_newcomers", lambda self, dimension, _: self.members(dimension)
        )
        with pytest.raises(ReconciliationError):
            warehouse.load(2, records(spark, (JANUARY, "M")))
    assert_same_rows(warehouse.read(), facts)
    warehouse.load(2, records(spark, (JANUARY, "M"), (MARCH, "A")))
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()
    addresses_df = warehouse.members(DIM_ADDRESS).select(
        "street_address", "address_key"
    )
    assert_same_rows(addresses_df, [(None, 1), ("M", 2), ("A", 3)])
    assert_same_rows(
        warehouse.members(DIM_DAY).select("day_key"), [(0,), (20240105,), (20240305,)]
    )


def test_quarantine_preserves_raw_row(spark, tmp_path):
    load = ValidatedLoad(spark, str(tmp_path))
    load.load(feed(spark, ("A_1.csv", MARCH, "M"), ("A_1.csv", MARCH, " rye ")))
    (accepted_row,) = load.accepted().select(*STANDARD_COLUMNS).collect()
    assert accepted_row == (JANUARY, "1 OAK ST", "MANHATTAN", "NY", "A")
    (quarantined_row,) = load.quarantine().select("raw.city_state", "reasons").collect()
    assert quarantined_row == (" rye ", "bad_state")


def test_replay_drains_quarantine_and_is_idempotent(spark, tmp_path):
    load = ValidatedLoad(spark, str(tmp_path))
    load.load(
        feed(spark, ("A_1.csv", MARCH, "M 10001"), ("A_1.csv", MARCH, "RYE NY USA"))
    )
    assert load.replay(Amendments()) == 1
    mtimes_before = get_parquet_mtimes(tmp_path)
    assert load.replay(Amendments()) == 0
    assert get_parquet_mtimes(tmp_path) == mtimes_before
    assert load.replay(Amendments(locality_ending=" USA")) == 1
    assert load.quarantine().count() == 0
    accepted_df = load.accepted().select("city", "released")
    assert_same_rows(accepted_df, [("MANHATTAN", True), ("RYE", True)])


def test_reconciliation_detects_rules_that_drop_rows(spark, tmp_path):
    lossy_feed = replace(
        CITYSTATE,
        resolve_address=lambda df: CITYSTATE.resolve_address(df).where("state = 'NY'"),
    )
    raw_feeds = {
        lossy_feed: feed(spark, ("A_1.csv", MARCH, "M"), ("A_1.csv", MARCH, "RYE"))[
            CITYSTATE
        ]
    }
    with pytest.raises(ReconciliationError, match="read 2 rows but wrote 1"):
        ValidatedLoad(spark, str(tmp_path)).load(raw_feeds)
    with pytest.raises(Exception, match="A_1.csv has 2 raw rows but 1 records"):
        build_file_report(raw_feeds, standardize_feeds(raw_feeds, FILE_KEY)).count()
