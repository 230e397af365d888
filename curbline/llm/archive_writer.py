"""Write web pages as WACZ packages: ZIP files that contain a WARC file and its CDXJ index."""

from __future__ import annotations

import gzip
import hashlib
import json
import math
import uuid
import zipfile
from collections import Counter
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    encode,
    lit,
    nullif,
    pmod,
    sha2,
    when,
    xxhash64,
)

from curbline.llm.batches import Batches
from curbline.llm.columns import nulls_last_key, text_or_empty
from curbline.llm.storage import resolve_filesystem
from curbline.llm.warc_records import PAGE_FIELD, format_record
from curbline.operators.joins import lookup_join
from curbline.sources import folders
from curbline.sources.workspace import materialize, materialize_with_stats

_WARC_NAME = "data.warc.gz"
_RECORD_OVERHEAD_BYTES = 512
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    package_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory of packages.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` is written
    as a response and the others as revisits of it. Pages are hash-partitioned into packages of
    about ``package_bytes`` before compression. Each package is written to a temporary file and
    renamed when complete, so a retried task cannot leave a partial package. Returns each package's
    ``path`` and number of ``records``.

    Null HTML is written as an empty payload, and payloads are never truncated. A null or empty URL
    becomes ``about:blank``, and unsafe URL characters are percent-encoded. A null ``page_id`` sorts
    last, ties are broken by URL, and a duplicate row is a revisit under the same rules. Extra
    columns are ignored. An empty input produces an empty directory.
    """
    spark = pages.sparkSession
    folder = folders.create_new_folder(spark, folder)
    payload = encode(text_or_empty("html"), "UTF-8")
    url = coalesce(nullif("url", lit("")), lit("about:blank"))
    captures = pages.select(
        nulls_last_key(col("page_id")).withField("url", url).alias("page"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
        F.length(payload).alias("size"),
    )
    digests = materialize_with_stats(
        captures.drop("payload"), bytes=F.sum(col("size") + _RECORD_OVERHEAD_BYTES)
    )
    originals = materialize_with_stats(
        digests.rows.where(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
        .drop("copies")
    )
    num_packages = math.ceil((digests.figures["bytes"] or 1) / package_bytes)
    captured_at_utc = captured_at.astimezone(UTC)

    def write_group(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        path = f"{folder}/part-{key[0].as_py():06d}.wacz"
        rows = (row for batch in batches for row in batch.to_pylist())
        num_records = _write_package(*resolve_filesystem(path), rows, captured_at_utc)
        yield pa.record_batch({"path": [path], "records": [num_records]})

    is_original = col("page") == coalesce("original", "page")
    return materialize(
        lookup_join(captures, originals, ["digest"], keys_from=digests.rows)
        .withColumn("payload", when(is_original, col("payload")))
        .withColumn("package", pmod(xxhash64("page", "digest"), lit(num_packages)))
        .groupBy("package")
        .applyInArrow(write_group, "path string, records long")
    )


def _write_package(
    filesystem: FileSystem,
    path: str,
    rows: Iterable[dict[str, Any]],
    captured_at: datetime,
) -> int:
    index_lines: list[bytes] = []

    def iter_compressed_records() -> Iterator[bytes]:
        offset, occurrences = 0, Counter()
        for row in rows:
            first_id = _make_record_id(row["page"], row["digest"], 0)
            fields, block = _build_record(row, occurrences[first_id], captured_at)
            occurrences[first_id] += 1
            # Compress each record as its own gzip member so that readers can seek to any record.
            record = gzip.compress(
                format_record(fields, block), compresslevel=4, mtime=0
            )
            index_lines.append(
                _format_index_line(fields, captured_at, offset, len(record))
            )
            offset += len(record)
            yield record

    temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, buffer_size=2**20) as stream:
        with zipfile.ZipFile(stream, "w") as package:
            resources = [
                _store(package, f"archive/{_WARC_NAME}", iter_compressed_records())
            ]
            resources.append(_store(package, "indexes/index.cdxj", sorted(index_lines)))
            manifest = {
                "profile": "data-package",
                "wacz_version": "1.1.1",
                "resources": resources,
            }
            _store(package, "datapackage.json", [json.dumps(manifest).encode()])
    filesystem.move(temp_path, path)
    return len(index_lines)


def _store(
    package: zipfile.ZipFile, name: str, chunks: Iterable[bytes]
) -> dict[str, object]:
    """Stream a member into the package without compression and return its manifest entry."""
    info = zipfile.ZipInfo(name)
    digest = hashlib.sha256()
    with package.open(info, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    return {
        "name": name.rpartition("/")[2],
        "path": name,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": info.file_size,
    }


def _make_record_id(page: dict[str, Any], digest: str, occurrence: int) -> str:
    """Return a deterministic record ID, so that revisits in other packages can recompute it."""
    name = f"{page['url']} {page['value']} {digest} {occurrence}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_record(
    row: dict[str, Any], occurrence: int, captured_at: datetime
) -> tuple[dict[str, object], bytes]:
    page = row["page"]
    original = row["original"]
    http_header = _HTTP_HEADER_TEMPLATE % row["size"]
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page, row["digest"], occurrence),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(page["url"], _URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        PAGE_FIELD: page["value"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or (original == page and not occurrence):
        return fields, http_header + row["payload"]
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _make_record_id(original, row["digest"], 0),
        "WARC-Refers-To-Target-URI": quote(original["url"], _URL_SAFE_CHARS),
        "WARC-Refers-To-Date": fields["WARC-Date"],
    }
    return fields | revisit_fields, http_header


def _format_index_line(
    fields: dict[str, Any], captured_at: datetime, offset: int, length: int
) -> bytes:
    url = fields["WARC-Target-URI"]
    host, _, url_path = url.lower().split("://", 1)[-1].partition("/")
    surt_key = f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{url_path}"
    entry = {
        "url": url,
        "mime": "text/html" if fields["WARC-Type"] == "response" else "warc/revisit",
        "status": "200",
        "digest": fields["WARC-Payload-Digest"],
        "offset": offset,
        "length": length,
        "filename": _WARC_NAME,
    }
    return f"{surt_key} {captured_at:%Y%m%d%H%M%S} {json.dumps(entry)}\n".encode()
