"""Fault injection helpers that simulate job crashes and corrupt files."""

from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from fundwatch.schemas import TableSpec
from fundwatch.sources.filesystem import FileSystem


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def crash_before_publishing(spec: TableSpec):
    """Simulate a crash after the table's data files are written but before its new version is published."""
    original_create_text = FileSystem.create_text

    def create_text_or_crash(fs, path, text):
        if f"/{spec.name}/versions/" in path:
            raise SimulatedCrash(f"crashed before publishing {spec.name}")
        original_create_text(fs, path, text)

    with patch.object(FileSystem, "create_text", create_text_or_crash):
        yield


@contextmanager
def unreadable(uris: Iterable[str]):
    """Temporarily corrupt the given files so that any job that reads one of them fails."""
    original_contents = {
        path: path.read_bytes()
        for path in (Path(uri.removeprefix("file:")) for uri in uris)
    }
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)
