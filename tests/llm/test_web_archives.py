"""Tests for web archive round trips and reading zipfile-written packages. Pages are synthetic."""

import gzip
import hashlib
import io
import json
import zipfile
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from curbline.llm import queries
from curbline.llm.archive_reader import read_index, read_records, resolve_revisits
from curbline.llm.archive_writer import write_packages
from curbline.llm.warc_records import format_record, parse_records
from curbline.llm.zip_directory import open_member, read_members
from tests.llm.support import create_df, query_table
from tests.support import assert_same_rows

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)


def build_zip(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, content, method in members:
            package.writestr(name, content, method)
    return buffer.getvalue()


def resource(number):
    fields = {
        "WARC-Type": "resource",
        "WARC-Target-URI": f"http://example.org/{number}",
    }
    return format_record(fields, b"body %d" % number)


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_central_directory_written_by_zipfile(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 40)
    members = [
        ("empty", b"", 0),
        ("é/stored", b"PK\x01\x02" * 99, 0),
        ("packed", b"ab" * 10**6, 8),
    ]
    data = build_zip(
        [*members, ("small", b"x", 0)], comment=b"PK\x05\x06 is in the comment, too" * 9
    )
    assert (b"PK\x06\x06" in data) == zip64
    file = pa.BufferReader(data)
    actual = [
        (member.name, open_member(file, member).read(), member.method)
        for member in read_members(file)
    ]
    assert actual == [*members, ("small", b"x", 0)]


@pytest.mark.parametrize("kept", [slice(0), slice(-3), slice(30, None)])
def test_rejects_truncated_zip(kept):
    with pytest.raises((ValueError, OSError)):
        list(read_members(pa.BufferReader(build_zip([("a", b"content" * 9, 0)])[kept])))


def test_records_are_framed_by_content_length():
    folded_header_record = (
        b"WARC/1.0\r\nA: one\r\n\ttwo\r\ncontent-LENGTH: 0\r\n\r\n\r\n\r\n"
    )
    stream = format_record({}, resource(1)) + folded_header_record
    (_, nested_record), (fields, _) = parse_records(io.BytesIO(stream))
    assert nested_record == resource(1) and fields["a"] == "one two"
    with pytest.raises(ValueError):
        list(parse_records(io.BytesIO(resource(1)[:-6])))


def test_query_matches_reference_sql(spark, sample):
    expected = query_table(queries.ARCHIVED_PAGES_SQL, sample, "pages")
    assert_same_rows(queries.archived_pages(spark, sample), expected)


@pytest.mark.usefixtures("nothing_broadcast")
def test_round_trips_edge_case_pages(spark, tmp_path):
    duplicate_html, small_html = "é" * 50, "x" * 99
    responses = [
        (
            1,
            "http://example.org/a b\r\nWARC-Type: fake {",
            "\r\n\r\nWARC/1.1\r\n\x00😀",
        ),
        (2, None, None),
        (3, "", ""),
        (4, "http://example.org/4", small_html),
        (5, "http://example.org/5", small_html),
        (-6, "http://example.org/6", duplicate_html),
        (7, "http://example.org/7", "long " * 10**6),
        (None, None, None),
    ]
    revisits = [
        (n, f"http://example.org/{n}", duplicate_html) for n in [None, *range(10, 400)]
    ]
    revisits += [
        (-6, "http://example.org/6", duplicate_html),
        (-6, "http://example.org/z", duplicate_html),
    ]
    output_dir = tmp_path / "50% of a+b"
    pages_df = create_df(spark, responses + revisits, PAGES_SCHEMA)
    package_stats = write_packages(
        pages_df, str(output_dir), NOON, package_bytes=10**6
    ).collect()
    assert sum(row.records for row in package_stats) == len(responses + revisits)
    assert max(row.records for row in package_stats) < 120

    records_df = read_records(
        read_index(spark, str(output_dir), split_bytes=1000), split_bytes=5000
    )
    resolved_df = resolve_revisits(records_df, "payload")
    assert_same_rows(
        resolved_df.select("page_id", "payload", "record_type", "refers_to"),
        [
            (page_id, (html or "").encode(), "response", None)
            for page_id, _, html in responses
        ]
        + [(page_id, html.encode(), "revisit", -6) for page_id, _, html in revisits],
    )
    for path in output_dir.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            for entry in json.loads(package.read("datapackage.json"))["resources"]:
                digest = hashlib.sha256(package.read(entry["path"])).hexdigest()
                assert entry["hash"] == f"sha256:{digest}"
    with pytest.raises(FileExistsError):
        write_packages(pages_df, str(output_dir), NOON)


def test_reads_only_requested_byte_ranges_from_third_party_packages(spark, tmp_path):
    def build_indexed_member(number, record, name):
        location = {"offset": "7", "length": str(len(record)), "filename": name}
        index_line = f"org,example)/ 2024 {json.dumps({'url': f'u{number}', **location})}\n".encode()
        return (f"archive/{name}", b"rubbish" + record + b"rubbish", 0), index_line

    archive, index_line = build_indexed_member(1, resource(1), "a.warc")
    (tmp_path / "1.zip").write_bytes(
        build_zip([archive, ("indexes/i.cdxj", b"!meta\n" + index_line, 8)])
    )
    archive, index_line = build_indexed_member(
        2, gzip.compress(resource(2)), "a.warc.gz"
    )
    compressed_index = "indexes/i.cdx.gz", gzip.compress(index_line), 0
    (tmp_path / "2.wacz").write_bytes(build_zip([compressed_index, archive]))
    (tmp_path / "3.wacz").write_bytes(
        build_zip([("archive/a.warc", resource(3) + resource(4), 0)])
    )
    index_df = read_index(spark, str(tmp_path))
    expected_payloads = [(b"body %d" % number,) for number in (1, 2, 3, 4)]
    assert_same_rows(read_records(index_df).select("payload"), expected_payloads)
    assert [
        row.payload for row in read_records(index_df.where("url = 'u2'")).collect()
    ] == [b"body 2"]

    (tmp_path / "torn.wacz").write_bytes(build_zip([archive])[:-9])
    with pytest.raises(PythonException, match="torn.wacz"):
        read_index(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    output_dir = str(tmp_path / "archives")
    assert (
        write_packages(create_df(spark, [], PAGES_SCHEMA), output_dir, NOON).collect()
        == []
    )
    assert resolve_revisits(read_records(read_index(spark, output_dir))).collect() == []
