"""Tests for the command-line interface, using synthetic input files."""

import pytest

from curbline.cli import main
from curbline.loads.address_book import AddressBook
from curbline.loads.archive import Archive
from curbline.loads.quarantine import ValidatedLoad
from curbline.loads.redeliveries import LatestDeliveryTable
from curbline.loads.standard_table import standard_table
from curbline.loads.warehouse import Warehouse

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(tmp_path, data_root):
    """Return a CLI runner: {0} is a temp directory containing a feed, {1} a data directory."""
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "Acme_1.csv").write_text(
        "Date,Time,Street_Address,City_State\n" + "1/5/2024,7:15,1 OAK AVENUE,M\n" * 3
    )
    return lambda command: main(command.format(tmp_path, data_root / "sf0.001").split())


def test_csv_commands(run, spark, tmp_path):
    assert run("standardize --layout citystate --single-file {0}/in {0}/one") == 0
    assert run("landing {0}/in {0}/mixed {0}/rejects") == 0
    assert run("redeliver {0}/in {0}/files") == 0
    for output in ("one", "mixed"):
        assert spark.read.csv(str(tmp_path / output), header=True).count() == 3
    assert LatestDeliveryTable(spark, str(tmp_path / "files")).read().count() == 3


def test_load_commands(run, spark, tmp_path, capsys):
    assert run("validate --citystate {0}/in {0}/checked") == 0
    assert ValidatedLoad(spark, str(tmp_path / "checked")).accepted().count() == 3
    assert [run("load --citystate {0}/in {0}/table") for _ in range(2)] == [0, 0]
    assert capsys.readouterr().out.splitlines() == ["3 rows added", "0 rows added"]
    assert run("replay {0}/checked") == 0
    assert capsys.readouterr().out == "0 rows released\n"


def test_incremental_load_commands(run, spark, tmp_path):
    assert [
        run(f"append --citystate {{0}}/in {{0}}/table {batch_id}")
        for batch_id in (1, 2, 1)
    ] == [0, 0, 0]
    assert run("compact {0}/table") == 0
    table_df = standard_table(spark, str(tmp_path / "table")).read()
    assert (table_df.count(), len(table_df.inputFiles())) == (6, 1)
    assert run("stream feeds {0}/live --csv --citystate {0}/in") == 0
    assert run("warehouse {0}/live/records {0}/star 1") == 0
    assert Warehouse(spark, str(tmp_path / "star")).facts().count() == 3


def test_publish_applies_optional_user_rules(run, spark, tmp_path):
    addresses = ["104 Dewrick Rd BX", "at La  Guardia, door 2"]
    lines = "".join(f',,"{address}"\n' for address in addresses)
    (tmp_path / "Bolt_1.csv").write_text(f"Date,Time,Pick up address\n{lines}")
    table_paths = "{1}/place_codes.parquet {1}/rewrite_rules.parquet"
    cities = []
    for option in ("", f"--user-rules {table_paths}"):
        assert run("publish --freetext {0}/Bolt_1.csv {0}/records " + option) == 0
        cities.append(
            {
                row.city
                for row in spark.read.parquet(str(tmp_path / "records")).collect()
            }
        )
    assert cities == [{"NEWARK", None}, {"BRONX", "EAST ELMHURST"}]


def test_commands_on_published_records(run, spark, tmp_path):
    assert run("publish --citystate {0}/in {0}/records") == 0
    assert run("export {0}/records {0}/export") == 0
    assert len(list((tmp_path / "export").glob("company=Acme-*/*.csv"))) == 1
    assert run("merge {0}/records {0}/archive") == 0
    assert run("backfill {1}/rewrite_rules.parquet {0}/archive 2024-01") == 0
    assert run("book {0}/records {0}/book 1") == 0
    assert run("stream bursts {0}/bursts --input {0}/records") == 0
    archive_df = Archive(spark, str(tmp_path / "archive")).read()
    assert archive_df.select("street_address", "changed").collect() == [
        ("1 OAK AVE", True)
    ]
    assert AddressBook(spark, str(tmp_path / "book")).read().first().pickups == 3
    assert spark.read.parquet(str(tmp_path / "bursts" / "runs")).first().pickups == 3


def test_query_with_option_override(run, spark, tmp_path, capsys):
    assert run("list") == 0
    assert "top_addresses_per_city [count=10]" in capsys.readouterr().out
    assert run("query top_addresses_per_city {1} --set count=2 --output {0}/top") == 0
    assert (
        spark.read.parquet(str(tmp_path / "top"))
        .agg({"address_rank": "max"})
        .first()[0]
        == 2
    )


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        (
            "standardize --layout freetext {0}/in {0}/out",
            "lacks the required column(s) PICK_UP",
        ),
        ("standardize --layout citystate {0}/in file://{0}/", "would delete"),
        ("landing {0}/in {0}/out {0}/out/rejects", "would delete"),
        ("publish {0}/out", "give at least one of --fielded"),
        ("stream bursts {0}/out", "needs --input"),
        ("query nonsense {1}", "no query named nonsense"),
        ("query top_addresses_per_city {1} --set size=2", "the query has count"),
        ("query top_addresses_per_city {1} --set count=many", "option count"),
    ],
)
def test_invalid_usage_exits_with_error_message(run, capsys, command, complaint):
    assert run(command) == 2
    assert complaint in capsys.readouterr().err
