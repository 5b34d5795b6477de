"""Direct file I/O inside Spark tasks, using the URIs provided by Spark's file systems."""

import sys
from collections.abc import Callable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_ROWS = 1_000


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent folder if needed."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 16)


def list_entries(skip_hidden: bool, place: dict) -> Iterator[tuple]:
    """Yield (path, is_folder, size_bytes, modified_at) for each direct child of a folder, or for a single file."""
    filesystem, path = _resolve_filesystem(place["path"])
    if (info := filesystem.get_file_info(path)).is_file:
        yield place["path"], False, info.size, info.mtime
        return
    for entry in filesystem.get_file_info(fs.FileSelector(path)):
        if not (skip_hidden and entry.base_name.startswith((".", "_"))):
            yield f"{place['path']}/{entry.base_name}", entry.type == fs.FileType.Directory, entry.size, entry.mtime


def expand_rows(
    df: DataFrame, expand_fn: Callable[[dict], Iterator[tuple]], schema: str
) -> DataFrame:
    """Flat-map `expand_fn` over rows that each identify a source to open, emitting its tuples in bounded batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for source in batch.to_pylist()
            for row in expand_fn(source)
        )
        while chunk := list(islice(rows, _BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return df.mapInArrow(expand_partition, schema)


def write_lines(
    lines_df: DataFrame, parent: str, suffix: str, header: str, lines_per_file: int
) -> None:
    """Write each (folder, line) row to a UTF-8 file in that subfolder of `parent`. Every file starts with `header`.

    Files stay hidden until fully written. They are named by partition ID, so a retried task overwrites its own output.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        (filesystem, root), partition_id = (
            _resolve_filesystem(parent),
            TaskContext.get().partitionId(),
        )
        for folder, group in groupby(rows, itemgetter(0)):
            lines = map(itemgetter(1), group)
            for file_index, first_line in enumerate(lines):
                temp_path = f"{folder}/.draft-{uuid4().hex}"
                content = chain(
                    [header.encode(), first_line], islice(lines, lines_per_file - 1)
                )
                with create_file(f"{parent}/{temp_path}") as file:
                    while chunk := list(islice(content, _BATCH_ROWS)):
                        file.write(b"\n".join(chunk) + b"\n")
                filesystem.move(
                    f"{root}/{temp_path}",
                    f"{root}/{folder}/part-{partition_id:05}-{file_index:03}{suffix}",
                )
        yield from ()

    sorted_df = lines_df.select(
        "folder", lines_df["line"].cast("binary")
    ).sortWithinPartitions("folder")
    sorted_df.mapInArrow(write_partition, "folder string").collect()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
