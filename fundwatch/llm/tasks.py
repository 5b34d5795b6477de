"""Helpers for running vectorised text operations inside Spark tasks, in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Intermediate arrays use tens of times as much memory as the input text.
SLICE_BYTES = 1 << 20


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the n + 1 offsets that delimit them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_strings(texts: pa.Array) -> list[bytes | None]:
    """Convert each text to Python bytes."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert n segment lengths to the n + 1 offsets that delimit the segments."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flag_changed_rows(batch: pa.RecordBatch, *columns: str) -> np.ndarray:
    """Flag rows that differ from the previous row in any of these integer columns. The first row is always flagged."""
    changed = np.zeros(len(batch) - 1, bool)
    for column in batch.select(columns).columns:
        values = column.fill_null(0).to_numpy()
        is_null = column.is_null().to_numpy(zero_copy_only=False)
        changed |= (values[1:] != values[:-1]) | (is_null[1:] != is_null[:-1])
    return np.append(True, changed)


def bounded_ranges(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Split the rows delimited by `offsets` into consecutive slices, each at most `limit` in size plus one row."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // limit, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(offsets) - 1]))


def text_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `target_bytes` of `text` each."""
    for batch in batches:
        for row_slice in bounded_ranges(flatten_bytes(batch["text"])[1], target_bytes):
            yield batch[row_slice]


def text_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a UDF. Inputs are sliced by the size of the first, which must be text."""

    def apply(*columns: pa.Array) -> pa.Array:
        row_slices = bounded_ranges(flatten_bytes(columns[0])[1], SLICE_BYTES)
        return pa.concat_arrays(
            [
                function(*(column[row_slice] for column in columns))
                for row_slice in row_slices
            ]
        )

    return arrow_udf(apply, return_type)


def record_batches(
    rows: Iterable[tuple], schema: pa.Schema, target_bytes: int = 4 * SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Group tuples into record batches of about `target_bytes`. Only a tuple's last value may be large."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 64 * len(row) + (
            len(row[-1]) if isinstance(row[-1], bytes) else 0
        )
        if buffered_bytes >= target_bytes:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS. Their allocators otherwise retain it for the worker's lifetime."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class PerWorker:
    """An object built lazily from broadcast data, once per Python worker, and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[Any], Any], data: Any):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(cache["data"])
        return cache["built"]
