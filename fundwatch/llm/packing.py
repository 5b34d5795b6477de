"""Streaming, bounded-memory packing of tokenized documents into training sequences.

Each task runs best-fit bin packing over a fixed number of open windows. If a document fits in none of them, the
fullest window is emitted. Windows still open when the tasks finish are merged in a small second pass.
"""

from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import count
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    floor,
    lit,
    rpad,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from fundwatch.llm.corpus import doc_id, text_or_empty
from fundwatch.llm.tasks import (
    PerWorker,
    byte_strings,
    lengths_to_offsets,
    record_batches,
    release_memory,
    text_slices,
)
from fundwatch.llm.token_cache import TOKEN_IDS, TokenCache
from fundwatch.sources.scratch import materialize

ID_BYTES = 4
_PACKED_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("sequence_id", "offset", "length", "doc_id", "doc_tokens", "start")
    ]
    + [("ids", pa.binary())]
)
_SLICE_BYTES = 2 << 20
_WORDS_PER_CALL = 256
# Sample text for detecting tokenizers that use context across whitespace or punctuation.
_PROBE_TEXT = "It's a test:  two\twords,\n\nthen 12 more; of the U.S. etc. Yes? no! "


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and settings that trade off memory, padding and document splits.

    A window is never emitted with more than `max_padding` free tokens: the document that did not fit is split to
    fill it. Set `max_padding` to `capacity` to split only documents longer than a sequence. Each merge task repacks
    the leftovers of `merged_tasks` tasks, and only its last sequence may exceed the padding limit.
    """

    capacity: int = 4096
    open_windows: int = 32
    max_padding: int = 32
    merged_tasks: int = 16

    def __post_init__(self):
        if min(self.capacity, self.open_windows, self.merged_tasks) < 1:
            raise ValueError("capacity, open_windows and merged_tasks must be positive")


class Piece(NamedTuple):
    """A slice of one document's token ids beginning at `start`, stored as little-endian uint32."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: memoryview

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // ID_BYTES

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first `length` tokens and the remainder."""
        head = self.ids[: length * ID_BYTES]
        tail = self.ids[length * ID_BYTES :]
        return self._replace(ids=head), self._replace(
            start=self.start + length, ids=tail
        )


@dataclass
class _Window:
    free: int
    pieces: list[Piece] = field(default_factory=list)


class OpenWindows:
    """Best-fit packing with a bounded number of open windows."""

    def __init__(self, packing: PackingConfig):
        self._packing = packing
        self._fullest_first: list[_Window] = []

    def fill(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack the pieces, yielding the contents of each window as it closes."""
        for piece in pieces:
            while piece.length > self._packing.capacity:
                head, piece = piece.split(self._packing.capacity)
                yield [head]
            yield from self._place(piece)

    def leftovers(self) -> list[Piece]:
        """Return the pieces in the windows that are still open."""
        return [piece for window in self._fullest_first for piece in window.pieces]

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        windows = self._fullest_first
        free_space = attrgetter("free")
        if (
            len(windows) == self._packing.open_windows
            and windows[-1].free < piece.length < self._packing.capacity
        ):
            fullest = windows.pop(0)
            if fullest.free > self._packing.max_padding:
                head, piece = piece.split(fullest.free)
                fullest.pieces.append(head)
            yield fullest.pieces
        best_fit_idx = bisect_left(windows, piece.length, key=free_space)
        window = (
            windows.pop(best_fit_idx)
            if best_fit_idx < len(windows)
            else _Window(self._packing.capacity)
        )
        # Copy the slice so that the tail of a long document does not keep the whole buffer in memory.
        window.pieces.append(piece._replace(ids=memoryview(bytes(piece.ids))))
        window.free -= piece.length
        if window.free:
            insort(windows, window, key=free_space)
        else:
            yield window.pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    packing: PackingConfig = PackingConfig(),
    payload: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Returns one (doc_id, start, length, payload, doc_tokens, sequence_id, offset) row per document piece.

    Each text is encoded with the `tokenizers` file, without adding special tokens, and terminated with `end_id`.
    Every token belongs to exactly one piece, and the pieces of a sequence are contiguous from offset 0. Sequence
    ids are unique but not consecutive. `payload` maps a piece's token ids (little-endian uint32) to the output
    payload column and defaults to the identity.

    A null or empty text yields only `end_id`. Every row is a separate document, even if its id is null or duplicated.
    """
    encoder = PerWorker(
        docs.sparkSession, _build_text_encoder, Path(tokenizer_path).read_text("utf-8")
    )
    schema = from_arrow_schema(_PACKED_SCHEMA)
    packed = docs.select(doc_id(), text_or_empty()).mapInArrow(
        partial(_pack_task, encoder, end_id, packing), schema
    )

    is_leftover = col("sequence_id").isNull()
    first_pass = materialize(
        packed.withColumns(
            {
                "payload": when(~is_leftover, payload(col("ids"))),
                "ids": when(is_leftover, col("ids")),
                "merger": floor(spark_partition_id() / packing.merged_tasks),
            }
        )
    )
    leftovers = (
        first_pass.filter(is_leftover)
        .repartition("merger")
        .select(_PACKED_SCHEMA.names)
    )
    sorted_leftovers = leftovers.sortWithinPartitions(
        desc("length"), "doc_id", "start", "ids"
    )
    merged = sorted_leftovers.mapInArrow(partial(_merge_task, packing), schema)

    columns = [
        "doc_id",
        "start",
        "length",
        "payload",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    second_pass = merged.withColumn("payload", payload(col("ids")))
    return (
        first_pass.filter(~is_leftover)
        .select(columns)
        .union(second_pass.select(columns))
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Concatenate pieces into (sequence_id, n_tokens, offsets, ids) rows.

    Each piece's payload must be its token ids. `offsets` holds the start position of each piece. A sequence is
    padded to capacity unless its length is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "payload")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate("pieces.payload", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(packing.capacity)
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        rpad(
            ids, padded_length * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
        ).alias("ids"),
    )


def _pack_task(
    encoder: PerWorker,
    end_id: int,
    packing: PackingConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    windows = OpenWindows(packing)
    closed_windows = windows.fill(_tokenize_batches(encoder.get(), end_id, batches))
    yield from _to_packed_batches(zip(_sequence_ids(merging=False), closed_windows))
    yield from _to_packed_batches([(None, windows.leftovers())])


def _merge_task(
    packing: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def repack_leftovers() -> Iterator[list[Piece]]:
        rows = (row for batch in batches for row in batch.to_pylist())
        pieces = (
            Piece(
                row["doc_id"], row["doc_tokens"], row["start"], memoryview(row["ids"])
            )
            for row in rows
        )
        # Halve the number of open windows each round so that at most one ends up partially filled.
        for shift in range(packing.open_windows.bit_length()):
            windows = OpenWindows(
                replace(packing, open_windows=packing.open_windows >> shift)
            )
            yield from windows.fill(pieces)
            pieces = windows.leftovers()
        yield pieces

    return _to_packed_batches(zip(_sequence_ids(merging=True), repack_leftovers()))


def _sequence_ids(merging: bool) -> Iterator[int]:
    return count((2 * TaskContext.get().partitionId() + merging) << 32)


def _to_packed_batches(
    sequences: Iterable[tuple[int | None, list[Piece]]],
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for sequence_id, pieces in sequences:
            offset = 0
            for piece in pieces:
                yield sequence_id, offset, piece.length, piece.doc_id, piece.doc_tokens, piece.start, bytes(
                    piece.ids
                )
                offset += piece.length

    return record_batches(iter_rows(), _PACKED_SCHEMA)


def _tokenize_batches(
    encode: Callable, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Piece]:
    end_bytes = end_id.to_bytes(ID_BYTES, "little")
    for batch in text_slices(batches, _SLICE_BYTES):
        release_memory()
        encoded = encode(batch["text"])
        ids = encoded.values.to_numpy().astype("<u4")
        offsets = encoded.offsets.to_pylist()
        for document_id, start, stop in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            yield Piece(
                document_id,
                stop - start + 1,
                0,
                memoryview(ids[start:stop].tobytes() + end_bytes),
            )


def _build_text_encoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    """Build a function that encodes texts to token ids, with a per-word cache if words tokenize independently."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = partial(tokenizer.encode, add_special_tokens=False)

    def decode_utf8(strings: pa.Array) -> list[str]:
        return [string.decode(errors="replace") for string in byte_strings(strings)]

    def encode_texts(texts: pa.Array) -> pa.Array:
        return pa.array((encode(text).ids for text in decode_utf8(texts)), TOKEN_IDS)

    def encode_words(distinct_words: pa.Array) -> pa.Array:
        words = decode_utf8(distinct_words)
        ids = []
        lengths = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words[start : start + _WORDS_PER_CALL]
            encoding = encode(chunk, is_pretokenized=True)
            ids.append(np.array(encoding.ids, np.int32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(chunk))
            )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.concatenate(lengths)), np.concatenate(ids)
        )

    memoized = TokenCache(encode_words).encode_texts
    probe = pa.array([_PROBE_TEXT])
    return (
        memoized
        if tokenizer.pre_tokenizer is not None
        and memoized(probe) == encode_texts(probe)
        else encode_texts
    )
