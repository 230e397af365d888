"""Read WARC records from ZIP packages (WACZ) by byte range, without extracting the packages."""

from __future__ import annotations

import gzip
import json
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbline.llm.batches import Batches
from curbline.llm.storage import resolve_filesystem
from curbline.llm.warc_records import PAGE_FIELD, parse_records, extract_payload
from curbline.llm.zip_directory import (
    STORED,
    ZipMember,
    open_member,
    open_range,
    read_members,
)
from curbline.operators.joins import lookup_join
from curbline.sources.tables import repartition_by_keys
from curbline.sources.workspace import materialize, materialize_with_stats

_INDEX_SUFFIXES = (".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")
_WARC_SUFFIXES = (".warc", ".warc.gz")
_SPLITS_SCHEMA = "path string, member string, start long, stop long"
_LOCATIONS_SCHEMA = "path string, url string, offset long, length long, gzipped boolean"
_RECORDS_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to_id string, "
    "captured_at string, stated_digest string, payload binary"
)
_CORRUPTION_ERRORS = (
    ValueError,
    KeyError,
    EOFError,
    gzip.BadGzipFile,
    struct.error,
    zlib.error,
)
_BATCH_BYTES = 4 * 2**20
_ROW_OVERHEAD_BYTES = 512

Rows = Iterator[dict[str, Any]]


def read_index(
    spark: SparkSession, folder: str, split_bytes: int = 16 * 2**20
) -> DataFrame:
    """Return the location of each record in a directory's ``.wacz`` and ``.zip`` files.

    Returns the package's ``path``, the ``url``, the ``offset`` and ``length`` in the package and
    whether the record is ``gzipped``. Filter the result and pass it to :func:`read_records` to
    fetch only those records. An uncompressed index is read in parallel splits of ``split_bytes``.
    In a package without an index, each WARC member is one range with a null ``url``.

    A directory without packages gives an empty result. A corrupt package fails the job with an
    error that includes its path.
    """
    files_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{wacz,zip}"
    )

    def plan_splits(packages: Rows) -> Iterator[tuple]:
        for path in map(itemgetter("path"), packages):
            with _open_package(path) as file:
                members = list(read_members(file))
            indexes = [
                entry for entry in members if entry.name.endswith(_INDEX_SUFFIXES)
            ]
            for member in indexes or _get_warc_members(members).values():
                step = (
                    split_bytes
                    if _is_uncompressed_index(member)
                    else max(member.length, 1)
                )
                for start in range(0, member.length, step):
                    yield path, member.name, start, start + step

    splits_df = _map_partitions(
        repartition_by_keys(files_df.select("path"), "path"),
        plan_splits,
        _SPLITS_SCHEMA,
    )
    return _map_partitions(
        repartition_by_keys(splits_df, "path", "member", "start"),
        _locate_records,
        _LOCATIONS_SCHEMA,
    )


def read_records(index_df: DataFrame, split_bytes: int = 8 * 2**20) -> DataFrame:
    """Read the records at the locations returned by :func:`read_index`.

    Returns ``page_id``, ``url``, ``record_type``, ``record_id``, ``refers_to_id``, ``captured_at``
    and ``stated_digest``, each null if the record lacks it, and the full ``payload``. Packages are
    read in parallel splits of ``split_bytes``, and contiguous records are fetched in one read.
    Duplicate locations are not deduplicated, extra columns are ignored, and an empty index gives
    an empty result.
    """
    ranges_df = index_df.select("path", "offset", "length", "gzipped").dropna()
    ranges_df = ranges_df.withColumn("split", floor(col("offset") / split_bytes))
    sorted_df = repartition_by_keys(ranges_df, "path", "split").sortWithinPartitions(
        "path", "offset"
    )
    return _map_partitions(sorted_df, _fetch_records, _RECORDS_SCHEMA)


def resolve_revisits(records: DataFrame, *inherited_cols: str) -> DataFrame:
    """Copy ``inherited_cols`` to each revisit from its response, with the page ID as ``refers_to``.

    The response may be in another package. If it is missing, these columns are null.
    """
    records = materialize(records)
    referenced_ids = records.select(col("refers_to_id").alias("record_id")).distinct()
    responses = records.join(referenced_ids, "record_id", "left_semi").dropDuplicates(
        ["record_id"]
    )
    responses = responses.select(
        col("record_id").alias("refers_to_id"),
        F.struct("page_id", *inherited_cols).alias("refers_to"),
    )
    response = col("refers_to")
    is_revisit = col("record_type") == "revisit"
    resolved_cols = {
        name: when(is_revisit, response[name]).otherwise(col(name))
        for name in inherited_cols
    }
    joined_df = lookup_join(
        records.drop("refers_to"), materialize_with_stats(responses), ["refers_to_id"]
    )
    return joined_df.withColumns({**resolved_cols, "refers_to": response["page_id"]})


def _map_partitions(
    df: DataFrame, func: Callable[[Rows], Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, emitting Arrow batches of bounded size."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(batches: Batches) -> Batches:
        total_bytes = 0

        def assign_batch_id(row: tuple) -> int:
            nonlocal total_bytes
            total_bytes += _ROW_OVERHEAD_BYTES + sum(
                len(value) for value in row if isinstance(value, bytes)
            )
            return total_bytes // _BATCH_BYTES

        output_rows = func(row for batch in batches for row in batch.to_pylist())
        for _, batch_rows in groupby(output_rows, assign_batch_id):
            yield pa.record_batch(list(zip(*batch_rows, strict=True)), schema=schema)

    return df.mapInArrow(process_partition, schema_ddl)


@contextmanager
def _open_package(path: str) -> Iterator[pa.NativeFile]:
    filesystem, fs_path = resolve_filesystem(path)
    with filesystem.open_input_file(fs_path) as file:
        try:
            yield file
        except _CORRUPTION_ERRORS as error:
            raise ValueError(f"cannot read {path}: {error!r}") from error


def _is_uncompressed_index(member: ZipMember) -> bool:
    return member.method == STORED and member.name.endswith((".cdxj", ".cdx"))


def _get_warc_members(members: Iterable[ZipMember]) -> dict[str, ZipMember]:
    """Return the WARC members, keyed by the filename used in index entries."""
    members_by_name = {
        member.name.removeprefix("archive/"): member for member in members
    }
    return {
        name: member
        for name, member in members_by_name.items()
        if name.endswith(_WARC_SUFFIXES)
    }


def _locate_records(portions: Rows) -> Iterator[tuple]:
    for split in portions:
        with _open_package(path := split["path"]) as file:
            members = {zip_member.name: zip_member for zip_member in read_members(file)}
            member, warc_members = members[split["member"]], _get_warc_members(
                members.values()
            )
            if any(
                warc_member.method != STORED for warc_member in warc_members.values()
            ):
                raise ValueError(
                    "a WARC member must be stored, not compressed by the ZIP file"
                )
            if member in warc_members.values():
                yield path, None, member.offset, member.length, member.name.endswith(
                    ".gz"
                )
                continue
            for line in _read_index_lines(file, member, split["start"], split["stop"]):
                if line.isspace() or line.startswith(b"!"):
                    continue
                entry = json.loads(line[line.index(b" {") :])
                warc = warc_members[entry["filename"]]
                offset, length = warc.offset + int(entry["offset"]), int(
                    entry["length"]
                )
                yield path, entry.get("url"), offset, length, warc.name.endswith(".gz")


def _read_index_lines(
    file: pa.NativeFile, index: ZipMember, start: int, stop: int
) -> Iterator[bytes]:
    """Yield the index lines that begin in ``[start, stop)``, or all lines if it is compressed."""
    if not _is_uncompressed_index(index):
        content = open_member(file, index)
        yield from gzip.open(content) if index.name.endswith(".gz") else content
        return
    position = max(start - 1, 0)
    for line in open_range(file, index.offset + position, index.length - position):
        if position >= stop:
            return
        if position >= start:
            yield line
        position += len(line)


def _fetch_records(locations: Rows) -> Iterator[tuple]:
    for (path, gzipped), ranges in groupby(locations, itemgetter("path", "gzipped")):
        with _open_package(path) as file:
            for start, stop in _merge_ranges(ranges):
                stream = open_range(file, start, stop - start)
                for fields, block in parse_records(
                    gzip.open(stream) if gzipped else stream
                ):
                    yield _record_to_row(fields, block)


def _merge_ranges(ranges: Rows) -> Iterator[tuple[int, int]]:
    start = stop = None
    for byte_range in ranges:
        if byte_range["offset"] != stop:
            if stop is not None:
                yield start, stop
            start = byte_range["offset"]
        stop = byte_range["offset"] + byte_range["length"]
    yield start, stop


def _record_to_row(fields: dict[str, str], block: bytes) -> tuple:
    page_id = fields.get(PAGE_FIELD.lower(), "")
    field_names = (
        "target-uri",
        "type",
        "record-id",
        "refers-to",
        "date",
        "payload-digest",
    )
    return (
        int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        *(fields.get(f"warc-{name}") for name in field_names),
        extract_payload(fields, block),
    )
