"""Write pages as WARC records to ZIP packages, using a WACZ-style layout that supports range reads."""

import json
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    when,
    xxhash64,
)

from fundwatch.llm.corpus import prefilter_by_hash
from fundwatch.llm.groups import group_totals, add_salt
from fundwatch.sources.filesystem import FileSystem
from fundwatch.sources.scratch import materialize
from fundwatch.sources.task_files import create_file

_MANIFEST_SCHEMA = "path string, n_records long"
_ARCHIVE_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = 16 + zlib.MAX_WBITS
_ROWS_PER_STEP = 256


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    digest: str
    revisits: int | None
    size: int
    payload: bytes | None


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    package_bytes: int = 128 << 20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (page_id, url, html) row to a new folder, and return its `read_manifest` result.

    The payload is the UTF-8 html, or empty if null. Payloads of at least `min_revisit_bytes` are deduplicated: rows
    with the smallest non-null page_id are all written as responses, and the rest as revisit records that reference
    them. A null url defaults to about:blank. Other columns are ignored.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    payloads_df = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    )
    annotated_df = with_first_occurrence(payloads_df, min_revisit_bytes)

    original_id = when(~col("first_id").eqNullSafe(col("page_id")), col("first_id"))
    stored_payload = when(original_id.isNull(), col("payload"))
    records = annotated_df.withColumns(
        {
            "revisits": original_id,
            "payload": stored_payload,
            "url": make_valid_utf8("url"),
        }
    )
    packages_uri = FileSystem(pages.sparkSession, folder).qualified(
        f"{folder}/packages"
    )
    write_partition = partial(
        _write_task,
        packages_uri,
        package_bytes,
        (captured_at or datetime.now(UTC)).astimezone(UTC),
    )
    records.select(*_Page._fields).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(pages.sparkSession, folder)


def with_first_occurrence(df: DataFrame, min_bytes: int) -> DataFrame:
    """Add each payload's `digest` and `size` and, for duplicate payloads, the smallest page_id as `first_id`.

    Payloads under `min_bytes` are never treated as duplicates. Only candidate duplicates are shuffled.
    """
    payload_columns = {
        "digest": sha2("payload", 256),
        "hash": xxhash64("payload"),
        "size": F.length("payload"),
    }
    df = add_salt(df.withColumns(payload_columns), "page_id")
    totals = group_totals(
        df.filter(col("size") >= min_bytes), ["digest", "hash"], "page_id"
    )
    duplicates = materialize(totals.filter("group_size > 1"))
    candidates = prefilter_by_hash(df, duplicates).join(
        duplicates.drop("hash"), ["digest", "salt"], "left"
    )
    return candidates.unionByName(
        prefilter_by_hash(df, duplicates, "left_anti"), allowMissingColumns=True
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return (path, n_records) for each package in a folder, excluding orphan files from failed or duplicate tasks."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def _write_task(
    folder: str,
    package_bytes: int,
    captured_at: datetime,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(start, _ROWS_PER_STEP)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_STEP)
    )
    pages = (
        _Page(*values)
        for chunk in chunks
        for values in zip(*chunk.to_pydict().values())
    )
    for first_page in pages:
        path = f"{folder}/{uuid4().hex}.zip"
        with create_file(path) as file, zipfile.ZipFile(file, "w") as package:
            index_lines = _write_records(
                package, chain([first_page], pages), package_bytes, captured_at
            )
            package.writestr(
                "indexes/index.cdxj",
                "".join(sorted(index_lines)),
                zipfile.ZIP_DEFLATED,
                1,
            )
        yield pa.record_batch({"path": [path], "n_records": [len(index_lines)]})


def _write_records(
    package: zipfile.ZipFile,
    pages: Iterator[_Page],
    target_bytes: int,
    captured_at: datetime,
) -> list[str]:
    """Write individually gzipped records until the member reaches `target_bytes`, and return their CDXJ index lines."""
    index_lines, offset = [], 0
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    with package.open(f"archive/{_ARCHIVE_NAME}", "w", force_zip64=True) as member:
        for page in pages:
            url = re.sub(
                r"[\x00-\x20\x7f]",
                lambda match: quote(match[0]),
                page.url or "about:blank",
            )
            length = member.write(
                zlib.compress(_serialize_record(page, url, date), 1, _GZIP)
            )
            entry = {
                "url": url,
                "offset": offset,
                "length": length,
                "filename": _ARCHIVE_NAME,
            }
            index_lines.append(f"{_sort_key(url)} {timestamp} {json.dumps(entry)}\n")
            offset += length
            if offset >= target_bytes:
                break
    return index_lines


def _serialize_record(page: _Page, url: str, date: str) -> bytes:
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page.size}\r\n\r\n"
    block = http_headers.encode() + (page.payload or b"")
    is_revisit = page.revisits is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page.page_id, page.digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": f"sha256:{page.digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page.revisits, page.digest) if is_revisit else None
        ),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block)


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record id, so that a revisit can reference its original without a lookup."""
    return f"<{uuid5(NAMESPACE_URL, f'{page_id} {digest}').urn}>"


def _sort_key(url: str) -> str:
    """Build a SURT-style key with the host labels reversed, so that a site's pages sort together in the index."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"
