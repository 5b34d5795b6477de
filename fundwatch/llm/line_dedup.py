"""Cross-document line deduplication that sorts line hashes and produces per-document keep bitmaps.

Occurrences are range-partitioned and sorted by hash, document and position, so a task reads the retained occurrence
first, followed by its duplicates. A frequent line can span several partitions, which avoids skew.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    desc_nulls_last,
    lit,
    size,
    split,
    when,
)
from xxhash import xxh3_128_digest

from fundwatch.llm.corpus import (
    doc_id,
    version,
    text_or_empty,
    join_annotations,
    with_result_columns,
)
from fundwatch.llm.tasks import byte_strings, flag_changed_rows, text_slices, text_udf
from fundwatch.sources.scratch import materialize

_OCCURRENCE_SCHEMA = "doc_id long, version long, line int, high long, low long"
_RAW_DEFLATE = -9


def build_keep_bitmaps(
    docs_df: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return (doc_id, version, n_dropped, keep_bitmap) for each document with lines to drop, without shuffling text.

    Text is split on line feeds. The dedup key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key
    has at least `min_length` code points and occurs in at least `min_documents` documents, it is kept only in the
    document with the largest doc_id, including any repeats within that document.

    Bitmaps are compressed with raw DEFLATE and hold one bit per line, least significant bit first, where 1 means
    keep. Lines past the end of the bitmap are also kept. Rows with the same doc_id count as one document, as do all
    rows with a null doc_id, which sort last.
    """
    texts_df = docs_df.select(doc_id(), version(), text_or_empty())
    occurrences_df = materialize(
        texts_df.mapInArrow(partial(_hash_lines, min_length), _OCCURRENCE_SCHEMA)
    )
    sort_keys = ["high", "low", desc_nulls_last("doc_id")]

    def find_duplicates(partitioned_df: DataFrame, whole_runs: bool) -> DataFrame:
        scan_partition = partial(_find_duplicate_occurrences, min_documents, whole_runs)
        return partitioned_df.sortWithinPartitions(*sort_keys, "line").mapInArrow(
            scan_partition, f"{_OCCURRENCE_SCHEMA}, settled boolean"
        )

    first_pass_df = materialize(
        find_duplicates(occurrences_df.repartitionByRange(*sort_keys), whole_runs=False)
    )
    boundary_duplicates_df = find_duplicates(
        first_pass_df.filter("NOT settled").drop("settled").repartition("high", "low"),
        whole_runs=True,
    )
    duplicates_by_doc = (
        first_pass_df.filter("settled")
        .union(boundary_duplicates_df)
        .groupBy("doc_id", "version")
    )
    return duplicates_by_doc.agg(collect_set("line").alias("lines")).select(
        "doc_id",
        "version",
        size("lines").cast("long").alias("n_dropped"),
        arrow_udf(_compress_bitmaps, "binary")("lines").alias("keep_bitmap"),
    )


def apply_bitmaps(docs_df: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove duplicate lines from each row's `text`, adding `n_lines` (the original line count) and `n_dropped`.

    Null or empty text counts as one empty line. Existing columns with these names are replaced; others pass through.
    """
    text = coalesce(col("row.text").cast("string"), lit(""))
    filtered_text = text_udf(_filter_lines, "binary")(
        when(col("keep_bitmap").isNotNull(), text), "keep_bitmap"
    )
    result_columns = {
        "text": coalesce(filtered_text.cast("string"), text),
        "n_lines": size(split(text, "\n")).cast("long"),
        "n_dropped": coalesce("n_dropped", lit(0)),
    }
    return with_result_columns(join_annotations(docs_df, bitmaps), result_columns)


def read_bitmap(bitmap: bytes) -> Iterator[int]:
    """Decode a bitmap into an infinite iterator of per-line flags (1 = keep, 0 = drop), padded with 1s."""
    bits = np.unpackbits(
        np.frombuffer(zlib.decompress(bitmap, _RAW_DEFLATE), np.uint8),
        bitorder="little",
    )
    return chain(bits.tolist(), repeat(1))


def _hash_lines(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        occurrences = [
            (row_idx, line_idx, xxh3_128_digest(key))
            for row_idx, text in enumerate(byte_strings(batch["text"]))
            for line_idx, key in enumerate(map(bytes.strip, text.lower().split(b"\n")))
            if len(key) >= 4 * min_length
            or len(key.decode(errors="replace")) >= min_length
        ]
        if occurrences:
            row_indices, line_indices, digests = zip(*occurrences)
            high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            doc_keys = batch.select(["doc_id", "version"]).take(pa.array(row_indices))
            columns = [*doc_keys.columns, pa.array(line_indices, pa.int32()), high, low]
            yield pa.record_batch(
                columns, [*doc_keys.schema.names, "line", "high", "low"]
            )


def _find_duplicate_occurrences(
    min_documents: int, whole_runs: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream sorted occurrences and yield confirmed duplicates with `settled` set to true.

    The first `min_documents` documents in a run of equal hashes determine whether it is deduplicated, so only those
    are buffered. Unless `whole_runs` is set, the first and last runs may cross a partition boundary. Their leading
    documents are then yielded with `settled` set to false, to be repartitioned by hash for a second pass.
    """
    buffered, in_first_run = None, not whole_runs
    for input_batch in batches:
        batch = (
            input_batch
            if buffered is None
            else pa.concat_batches([buffered, input_batch])
        )
        is_new_run = flag_changed_rows(batch, "high", "low")
        is_new_doc = is_new_run | flag_changed_rows(batch, "doc_id")
        run_idx = np.cumsum(is_new_run) - 1
        doc_idx = np.cumsum(is_new_doc)
        rank = doc_idx - doc_idx[is_new_run][run_idx]
        is_duplicate = (rank > 0) & (
            np.bincount(run_idx[is_new_doc])[run_idx] >= min_documents
        )

        should_buffer = (rank < min_documents) & (run_idx == run_idx[-1])
        needs_rescan = (rank < min_documents) & (run_idx == 0) & in_first_run
        yield batch.append_column("settled", pa.array(~needs_rescan)).filter(
            (is_duplicate | needs_rescan) & ~should_buffer
        )
        buffered = batch.filter(should_buffer)
        in_first_run = in_first_run and run_idx[-1] == 0
        buffered_is_duplicate = is_duplicate[should_buffer]
    if buffered is not None:
        buffered = buffered.append_column(
            "settled", pa.repeat(whole_runs, len(buffered))
        )
        yield buffered.filter(buffered_is_duplicate) if whole_runs else buffered


def _compress_bitmaps(dropped_lines: pa.Array) -> pa.Array:
    bitmaps = []
    for line_indices in dropped_lines.to_pylist():
        bits = bytearray(b"\xff" * (max(line_indices) // 8 + 1))
        for line_idx in line_indices:
            bits[line_idx // 8] &= ~(1 << line_idx % 8)
        bitmaps.append(zlib.compress(bits, wbits=_RAW_DEFLATE))
    return pa.array(bitmaps, pa.binary())


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    filtered_texts = [
        (
            None
            if bitmap is None
            else b"\n".join(compress(text.split(b"\n"), read_bitmap(bitmap)))
        )
        for text, bitmap in zip(byte_strings(texts), byte_strings(bitmaps))
    ]
    return pa.array(filtered_texts, pa.binary())
