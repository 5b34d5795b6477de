"""ZIP extraction inside tasks, since Spark has no built-in support for ZIP archives.

Members are streamed in bounded batches of raw text fields. Casting, filtering and joining are left to Spark.
"""

import csv
import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark import cloudpickle

from fundwatch.sources.task_files import create_file, open_file

# Pickle this module by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VERDICT = "verdict"
_BLOCK_CHARACTERS = 1 << 14
_MAX_IN_MEMORY_BYTES = 32 << 20
# Errors raised by corrupt, encrypted or unsupported archives. Storage errors propagate, so the task is retried.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_BZIP2_CORRUPTION_ERRORS = (*_CORRUPTION_ERRORS, OSError)


def save(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each `content` value to a file and replace the column with `path`. Each task attempt has its own folder."""
    attempt_folder = f"{folder}/{uuid4().hex}"
    for batch in batches:
        names = [f"{archive_id}.zip" for archive_id in batch["archive_id"].to_pylist()]
        for name, content in zip(names, batch["content"]):
            with create_file(f"{attempt_folder}/{name}") as file:
                file.write(content.as_py())
        paths = pa.array([f"{attempt_folder}/{name}" for name in names], pa.string())
        yield batch.drop_columns("content").append_column("path", paths)


def directory(archive: dict) -> Iterator[tuple]:
    """Yield (archive_id, member_index, file_name, member_name, size_bytes, readable) for each archive entry."""
    try:
        with _open(archive) as file, zipfile.ZipFile(file) as zip_file:
            entries = zip_file.infolist()
    except _CORRUPTION_ERRORS:
        yield archive["archive_id"], 0, archive["file_name"], None, None, False
        return
    for index, entry in enumerate(entries, 1):
        yield archive["archive_id"], index, archive[
            "file_name"
        ], entry.filename, entry.file_size, True


def contents(archive: dict, with_records: bool) -> Iterator[tuple]:
    """Yield (archive_id, place, part, record_number, fields) for one archive `member`, decompressing it only once.

    A verdict row comes last, since the checksum can only be verified at the end. It holds the archive's kind, the
    status, the member's name and any missing columns. Its status determines whether the preceding records are valid.
    """
    member_key = (archive["archive_id"], archive["place"])
    member = archive["member"]
    corruption_errors = _CORRUPTION_ERRORS
    result = ["missing_member", None]
    with _open(archive) as file:
        try:
            zip_file = zipfile.ZipFile(file)
            if entry := _find_member(zip_file, member):
                corruption_errors = (
                    _BZIP2_CORRUPTION_ERRORS
                    if entry.compress_type == zipfile.ZIP_BZIP2
                    else _CORRUPTION_ERRORS
                )
                with io.TextIOWrapper(
                    zip_file.open(entry),
                    "latin-1",
                    newline="" if member["columns"] else "\n",
                ) as stream:
                    missing, records = (
                        _read_csv_records(stream, member)
                        if member["columns"]
                        else ([], _iter_line_blocks(stream))
                    )
                    if with_records:
                        yield from (
                            (*member_key, member["part"], *record) for record in records
                        )
                    while stream.buffer.read(1 << 20):
                        pass
                result = [
                    "missing_columns" if missing else "ok",
                    entry.filename,
                    *missing,
                ]
        except corruption_errors:
            result = ["unreadable", None]
    if archive["place"]:
        result[1] = member["name"]
    yield *member_key, VERDICT, 0, [archive["kind"], *result]


def _open(archive: dict) -> io.BytesIO | pa.NativeFile:
    if "content" in archive:
        return io.BytesIO(archive["content"])
    file = open_file(archive["path"])
    if file.size() > _MAX_IN_MEMORY_BYTES:
        return file
    with file:
        return io.BytesIO(file.read())


def _find_member(zip_file: zipfile.ZipFile, member: dict) -> zipfile.ZipInfo | None:
    for entry in zip_file.infolist():
        if entry.filename == member["name"] or entry.filename.upper().endswith(
            member["suffix"] or ()
        ):
            return entry
    return None


def _read_csv_records(
    stream: io.TextIOWrapper, member: dict
) -> tuple[list[str], Iterator[tuple[int, list[str | None]]]]:
    """Return a CSV member's missing required columns, and its numbered records projected to the requested `columns`."""
    csv.field_size_limit(sys.maxsize)
    rows = filter(None, csv.reader(stream, delimiter=";"))
    header = [name.lower() for name in next(rows, [])]
    column_indices = [
        header.index(name) if name in header else sys.maxsize
        for name in member["columns"]
    ]
    records = (
        [(row[index] or None) if index < len(row) else None for index in column_indices]
        for row in rows
    )
    return sorted(set(member["required"]) - set(header)), enumerate(records, 1)


def _iter_line_blocks(stream: io.TextIOWrapper) -> Iterator[tuple[int, list[str]]]:
    """Yield blocks of whole lines for Spark to split, each as (first line number, [block])."""
    line_number = 1
    while block := stream.read(_BLOCK_CHARACTERS) + stream.readline():
        yield line_number, [block.replace("\r\n", "\n").removesuffix("\n")]
        line_number += block.count("\n")
