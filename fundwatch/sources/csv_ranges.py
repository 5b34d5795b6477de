"""Read byte ranges of CSV files on the executors. Each line or record belongs to the range in which it starts."""

import codecs
import csv
import io
import re
import sys
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle

from fundwatch.sources.task_files import open_file

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Dialect(NamedTuple):
    """CSV format options. Fields may be double-quoted, with embedded quotes escaped by doubling."""

    delimiter: str
    encoding: str


def scan_quotes(dialect: Dialect, part: dict) -> Iterator[tuple]:
    """Yield the range, whether its last line ends inside quotes given an unquoted or a quoted start, and the header.

    Only a file's first range includes the header. The last range is not scanned, since nothing depends on its end state.
    """
    with open_file(part["path"]) as file:
        header = _read_header(file, dialect)[1] if part["start"] == 0 else None
        text = (
            "".join(_LineReader(file, part["start"], dialect).before(part["end"]))
            if part["end"] < file.size()
            else ""
        )
    # A quote opens a quoted field only at the start of the field. Elsewhere in unquoted text it is a literal character.
    field_char = rf"[^{re.escape(dialect.delimiter)}\r\n]"
    ends_unquoted = re.compile(
        rf'(?:[^"]++|(?<={field_char})"|"(?:[^"]++|"")*+")*+'
    ).fullmatch
    yield part["path"], part["start"], part["end"], not ends_unquoted(
        text
    ), not ends_unquoted(f'"{text}'), header


def records(dialect: Dialect, columns: Sequence[str], part: dict) -> Iterator[tuple]:
    """Yield (path, offset, *columns) for each record in a range, skipping the header. Empty or missing fields are null."""
    with open_file(part["path"]) as file:
        header_offset, header = _read_header(file, dialect)
        column_indices = [
            header.index(name) if name in (header or ()) else sys.maxsize
            for name in columns
        ]
        lines = _LineReader(file, part["start"], dialect)
        if part["starts_quoted"]:
            # Skip the rest of this record, which is read by the range in which it started.
            next(
                csv.reader(
                    chain('"', lines.before(part["end"])), delimiter=dialect.delimiter
                )
            )
        for offset, fields in _iter_records(lines, part["end"], dialect):
            if offset > header_offset:
                yield part["path"], offset, *(
                    (fields[i] or None) if i < len(fields) else None
                    for i in column_indices
                )


class _LineReader:
    """Reads lines starting at or after `start`, keeping line endings. `offset` is the next line's byte position."""

    def __init__(self, file: pa.NativeFile, start: int, dialect: Dialect):
        has_bom = (
            start == 0
            and dialect.encoding == "utf-8"
            and file.read_at(3, 0) == codecs.BOM_UTF8
        )
        self.offset = file.seek(len(codecs.BOM_UTF8) if has_bom else max(start - 1, 0))
        # Latin-1 has one character per byte, which keeps the byte offset accurate.
        self._text = io.TextIOWrapper(_NonClosingReader(file), "latin-1", newline="")
        self._encoding = dialect.encoding
        if start:
            self.offset += len(self._text.readline())

    def before(self, end: int) -> Iterator[str]:
        """Yield the remaining lines that start before byte offset `end`."""
        while self.offset < end and (line := self._text.readline()):
            self.offset += len(line)
            yield line.encode("latin-1").decode(self._encoding, "replace")


class _NonClosingReader(io.BufferedReader):
    """Reads a file with a large buffer and leaves it open for the next reader."""

    def __init__(self, file: pa.NativeFile):
        super().__init__(file, 1 << 20)

    def close(self) -> None:
        pass


def _iter_records(
    lines: _LineReader, end: int, dialect: Dialect
) -> Iterator[tuple[int, list[str]]]:
    """Yield (offset, fields) for each record that starts before `end`. The last record may extend past it."""
    reader = csv.reader(lines.before(sys.maxsize), delimiter=dialect.delimiter)
    while (offset := lines.offset) < end and (fields := next(reader, None)) is not None:
        if fields:
            yield offset, fields


def _read_header(file: pa.NativeFile, dialect: Dialect) -> tuple[int, list[str] | None]:
    """Return the offset of a file's first record, and its fields as lowercase column names."""
    csv.field_size_limit(sys.maxsize)
    offset, names = next(
        _iter_records(_LineReader(file, 0, dialect), sys.maxsize, dialect), (0, None)
    )
    return offset, names and [name.strip().lower() for name in names]
