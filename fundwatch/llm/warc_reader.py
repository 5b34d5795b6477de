"""Read WARC records directly from ZIP packages, such as WACZ files, without extracting them.

The first stage reads only each package's central directory and CDXJ indexes, producing one row per record with its
byte range. These rows can be filtered like any DataFrame. The second stage repartitions them and fetches the ranges,
so that many tasks can read one large package in parallel.
"""

import json
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor
from pyspark.sql.pandas.types import from_arrow_schema

from fundwatch.llm.tasks import record_batches
from fundwatch.llm.zip_directory import (
    READ_CHUNK_BYTES,
    STORED,
    ArchiveError,
    ZipMember,
    get_data_offset,
    inflate,
    read_central_directory,
    read_range,
    stream_member,
)
from fundwatch.sources.scratch import materialize
from fundwatch.sources.task_files import open_file

_RANGES_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "error": pa.string(),
    }
)
# Maps output columns to WARC header names.
_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_record": "warc-refers-to",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "page_id": "warc-page-id",
    "declared_digest": "warc-payload-digest",
}
_RECORDS_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64(), "error": pa.string()}
    | dict.fromkeys(_HEADERS, pa.string())
    | {"http_status": pa.int32(), "payload": pa.binary()}
)
_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"
_PROBE_BYTES = 1 << 14
# Exceptions raised by corrupt data. Storage errors are not caught, so the task is retried.
_PARSE_ERRORS = (ValueError, KeyError, TypeError, zlib.error)


def locate_records(packages: DataFrame) -> DataFrame:
    """Return (path, offset, length, url, error) for each record in the packages listed in the `path` column.

    Unindexed WARC members are scanned sequentially, and their rows have a null `url`. A package that cannot be
    fully parsed produces a row with `error` set. Null paths are skipped and duplicate paths are read once.
    """
    paths = packages.select("path").dropna().distinct()
    n_partitions = packages.sparkSession.sparkContext.defaultParallelism
    return paths.repartition(n_partitions, "path").mapInArrow(
        _locate_task, from_arrow_schema(_RANGES_SCHEMA)
    )


def read_records(ranges: DataFrame, split_bytes: int = 16 << 20) -> DataFrame:
    """Read the records at the given byte ranges, targeting about `split_bytes` per task.

    `payload` is the HTTP body as captured, or the whole content block for non-HTTP records. It is null for
    revisit records; see `resolve_revisits`. A corrupt record or package produces a row with `error` set.
    """
    ranges = materialize(ranges.select("path", "offset", "length", "error"))
    total_bytes = ranges.agg(F.sum("length")).first()[0] or 0
    parallelism = ranges.sparkSession.sparkContext.defaultParallelism
    n_partitions = (
        max(
            total_bytes // split_bytes,
            min(total_bytes // READ_CHUNK_BYTES, parallelism),
        )
        + 1
    )
    splits = ranges.repartition(
        n_partitions, "path", floor(col("offset") / min(split_bytes, READ_CHUNK_BYTES))
    )
    return splits.sortWithinPartitions("path", "offset").mapInArrow(
        _read_task, from_arrow_schema(_RECORDS_SCHEMA)
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Populate `columns` of each revisit from the record it references, or with nulls if that record is missing.

    `records` is scanned three times, so pass a materialized table. That also lets Spark split skewed join partitions.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit)
    originals = records.filter(~is_revisit)
    referenced_ids = revisits.select(
        col("refers_to_record").alias("record_id")
    ).distinct()
    referenced_df = originals.join(
        referenced_ids, "record_id", "left_semi"
    ).dropDuplicates(["record_id"])
    referenced_df = materialize(
        referenced_df.select(col("record_id").alias("refers_to_record"), *columns)
    )
    return originals.unionByName(
        revisits.drop(*columns).join(referenced_df, "refers_to_record", "left")
    )


def _locate_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_file(path) as file:
                try:
                    yield from ((path, *location, None) for location in _locate(file))
                except _PARSE_ERRORS as exc:
                    yield path, None, None, None, repr(exc)

    return record_batches(iter_rows(), _RANGES_SCHEMA)


def _locate(file: pa.NativeFile) -> Iterator[tuple[int, int, str | None]]:
    members = read_central_directory(file)
    archives = {
        member.name: member
        for member in members
        if member.name.endswith((".warc", ".warc.gz"))
    }
    if compressed_names := [
        name for name, member in archives.items() if member.method != STORED
    ]:
        raise ArchiveError(
            f"{compressed_names[0]} is compressed as a whole, so it cannot be read in ranges"
        )
    data_offsets = {
        name: get_data_offset(file, member) for name, member in archives.items()
    }
    names_by_basename = {name.rpartition("/")[2]: name for name in archives}

    indexed_names = set()
    for index in (
        member
        for member in members
        if member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    ):
        for entry in _index_entries(file, index):
            name = names_by_basename.get(entry["filename"], entry["filename"])
            offset = int(entry["offset"])
            length = int(entry["length"])
            if not 0 <= offset < offset + length <= archives[name].packed_size:
                raise ArchiveError(f"{index.name} points outside {name}")
            indexed_names.add(name)
            yield data_offsets[name] + offset, length, entry.get("url")
    for name in sorted(archives.keys() - indexed_names):
        pos = data_offsets[name]
        end = data_offsets[name] + archives[name].packed_size
        while pos < end:
            length = _record_length(file, pos, end)
            yield pos, length, None
            pos += length


def _index_entries(file: pa.NativeFile, index: ZipMember) -> Iterator[dict]:
    """Yield the JSON object from each CDXJ index line, skipping the leading sort key and timestamp."""
    chunks = stream_member(file, index)
    for line in _iter_lines(
        inflate(chunks, _GZIP) if index.name.endswith(".gz") else chunks
    ):
        entry = line.split(b" ", 2)[-1]
        if entry.startswith(b"{") and not line.startswith(b"!meta "):
            yield json.loads(entry)


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _record_length(file: pa.NativeFile, start: int, end: int) -> int:
    """Return the stored length in bytes of the plain or gzipped record at `start`."""
    probe_size = _PROBE_BYTES
    while True:
        data = read_range(file, start, min(probe_size, end - start))
        if data.startswith(_GZIP_MAGIC):
            decompressor = zlib.decompressobj(_GZIP)
            decompressor.decompress(data)
            if decompressor.eof:
                return len(data) - len(decompressor.unused_data)
        elif (header_end := data.find(_BLANK_LINE)) >= 0:
            return (
                header_end
                + _block_length(_parse_headers(data[:header_end]))
                + 2 * len(_BLANK_LINE)
            )
        if start + probe_size >= end:
            raise ArchiveError(f"the record at byte {start} is cut short")
        probe_size *= 4


def _read_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        input_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for path, ranges in groupby(
            (row for row, _ in groupby(input_rows)), itemgetter(0)
        ):
            with open_file(path) as file:
                for request in _coalesce_ranges(ranges):
                    yield from _fetch(file, request)

    return record_batches(iter_rows(), _RECORDS_SCHEMA)


def _coalesce_ranges(ranges: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group sorted (path, offset, length, error) rows so that contiguous ranges are fetched in a single read."""
    request, end = [], None
    for row in ranges:
        _, offset, length, error = row
        if request and (
            error or offset != end or offset - request[0][1] >= READ_CHUNK_BYTES
        ):
            yield request
            request = []
        request.append(row)
        end = None if error else offset + length
    yield request


def _fetch(file: pa.NativeFile, request: list[tuple]) -> Iterator[tuple]:
    null_fields = [None] * (len(_RECORDS_SCHEMA) - 3)
    path, start, _, error = request[0]
    if error:
        yield path, None, error, *null_fields
        return
    data = file.read_at(sum(length for _, _, length, _ in request), start)
    for _, offset, length, _ in request:
        try:
            yield path, offset, None, *_parse_record(
                data[offset - start : offset - start + length]
            )
        except _PARSE_ERRORS as exc:
            yield path, offset, repr(exc), *null_fields


def _parse_record(record: bytes) -> tuple:
    """Parse a WARC record into its `_HEADERS` values, HTTP status and payload."""
    if record.startswith(_GZIP_MAGIC):
        record = zlib.decompress(record, _GZIP)
    raw_headers, _, body = record.partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    if len(body) < _block_length(headers):
        raise ArchiveError("the record is cut short")
    status = None
    payload = body[: _block_length(headers)]
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = payload.partition(_BLANK_LINE)
        status = (
            int(http_headers.partition(b" ")[2][:3])
            if http_headers.startswith(b"HTTP/")
            else None
        )
    return (
        *map(headers.get, _HEADERS.values()),
        status,
        None if headers.get("warc-type") == "revisit" else payload,
    )


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse WARC headers into a dict, lowercasing names and unfolding continuation lines."""
    if not raw_headers.startswith(b"WARC/"):
        raise ArchiveError("this is no WARC record")
    lines = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _block_length(headers: dict[str, str]) -> int:
    if not headers.get("content-length", "").isdecimal():
        raise ArchiveError("the record has no valid Content-Length")
    return int(headers["content-length"])
