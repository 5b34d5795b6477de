"""Substring deduplication: hash normalised units, group by digest across the corpus, and keep each first occurrence.

The basic units are lines or paragraphs. Line matching misses a passage pasted into the middle of a line, so
content-defined word windows are also selected by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) and
extended with their surrounding words. Both kinds of unit are grouped, ranked and removed in the same way.

Identical windows with different context mark the boundary of a duplicate passage. A second pass compares every
minimum-length run of words in those regions to find the exact word at which the passage ends.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    lit,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from fundwatch.llm.corpus import (
    doc_id,
    prefilter_by_hash,
    version,
    text_or_empty,
    join_annotations,
    with_result_columns,
)
from fundwatch.llm.tasks import (
    byte_strings,
    flag_changed_rows,
    lengths_to_offsets,
    text_slices,
    text_udf,
)
from fundwatch.llm.words import TokenSpans, tokenize, mix64
from fundwatch.sources.scratch import materialize

# `span` is packed as start << 32 | end, and `high` and `low` are the two halves of the digest. For a widened window,
# `high` is computed from the window alone, so units that share a window are adjacent after sorting.
_OCCURRENCE_SCHEMA = (
    "rank long, doc_id long, version long, span long, high long, low long"
)
# Occurrence states: has an earlier copy, shares its window with a different unit, or needs a cross-partition check.
_REPEATED, _PARTLY_SHARED, _UNSETTLED = range(3)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_REMOVAL_TYPE = pa.struct(
    [
        ("text", pa.binary()),
        ("removed_spans", _SPANS_TYPE),
        ("removed_words", pa.int64()),
    ]
)


@dataclass(frozen=True)
class UnitConfig:
    """Settings for splitting texts into units. Words are split on ASCII whitespace and compared with A-Z lowercased.

    `min_words` is the minimum length of a removed span. With `inside_lines`, a word is removed if and only if it
    belongs to a run of that many words that also occurs earlier, regardless of line boundaries.

    `min_line_words` sets a lower minimum for spans of whole lines or paragraphs; 1 removes every later copy. A
    line with no letters or digits, such as a closing bracket or a horizontal rule, does not count as a unit.
    """

    paragraphs: bool = False
    min_words: int = 50
    inside_lines: bool = True
    min_line_words: int | None = None

    def __post_init__(self):
        if (
            not 1
            <= (self.min_words if self.min_line_words is None else self.min_line_words)
            <= self.min_words
        ):
            raise ValueError(
                "min_words must be positive, and min_line_words lie between 1 and min_words"
            )

    @property
    def window_words(self) -> int:
        """Length of the minimizer window selected from each run of `min_words` words. Does not affect the output."""
        return self.min_words - self.min_words // 5


def remove_repeats(
    docs: DataFrame, units: UnitConfig = UnitConfig(), rank: Column | None = None
) -> DataFrame:
    """Return all rows with duplicate passages removed from `text`, adding `removed_spans` and `removed_words`.

    A unit is a duplicate if it has an earlier occurrence. Occurrences are ordered by `rank` (an integer, the same for
    all rows by default), then by doc_id, both with nulls last, then by offset. Rows with the same id, text and rank
    are treated as one document and are not duplicates of each other.

    Adjacent or overlapping duplicate units are merged into a span, which is removed with its trailing whitespace if it
    meets the minimum word count in `units`. Spans are half-open code point ranges in the original text. Texts with no
    such span, including nulls, are unchanged; a full duplicate becomes empty. Other columns pass through unless
    their names collide with the output columns. A task needs memory of roughly 50 times its longest text.
    """
    result_columns = {
        name: col(f"cut.{name}") for name in ("removed_spans", "removed_words")
    }
    return with_result_columns(
        _with_removals(docs, units, rank), {"text": col("text"), **result_columns}
    )


def deduplicate_substrings(
    docs: DataFrame, units: UnitConfig = UnitConfig(), length_column: str | None = None
) -> DataFrame:
    """Like `remove_repeats`, but return only the input columns. Update `length_column`, if present, for changed texts."""
    result_columns = {"text": col("text")}
    if length_column in docs.columns:
        length = F.length("text").try_cast(docs.schema[length_column].dataType)
        result_columns[length_column] = when(
            col("cut.removed_words") > 0, length
        ).otherwise(col("row")[length_column])
    return with_result_columns(_with_removals(docs, units, None), result_columns)


def _with_removals(
    docs: DataFrame, units: UnitConfig, rank: Column | None
) -> DataFrame:
    """Return each `row` with its removal result `cut` and new `text`. Only texts with duplicates are sent to the UDF."""
    rank = lit(rank).cast("long").alias("rank")
    duplicates = _find_duplicate_units(
        docs.select(rank, doc_id(), version(rank), text_or_empty()), units
    )
    joined = join_annotations(
        docs,
        duplicates.groupBy("doc_id", "version").agg(collect_set("span").alias("spans")),
        rank,
    )
    text = col("row.text").cast("string")
    removal_schema = "text binary, removed_spans array<struct<start: int, end: int>>, removed_words long"
    # A span shorter than a window can only consist of whole lines.
    min_span_words = units.min_line_words or units.min_words
    removal = text_udf(partial(_remove_spans_batch, min_span_words), removal_schema)(
        when(col("spans").isNotNull(), text), "spans"
    )
    return joined.withColumn("cut", removal).withColumn(
        "text", coalesce(col("cut.text").cast("string"), text)
    )


def _find_duplicate_units(texts: DataFrame, units: UnitConfig) -> DataFrame:
    """Return the occurrences of units, and of word runs at passage boundaries, that have an earlier copy."""
    matches = _compare_occurrences(
        texts.mapInArrow(partial(_hash_units, units), _OCCURRENCE_SCHEMA)
    )
    if units.inside_lines:
        boundary_texts = _texts_with_spans(
            texts, matches.filter(col("state") == _PARTLY_SHARED)
        )
        matches = matches.union(
            _compare_occurrences(
                boundary_texts.mapInArrow(
                    partial(_hash_every_run, units.min_words), _OCCURRENCE_SCHEMA
                )
            )
        )
    return matches.filter(col("state") == _REPEATED)


def _compare_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return the occurrences that may fully or partly match another, labelled with a `state`.

    Range partitioning by digest and rank avoids skew: a very common passage is spread over many tasks, and only its
    first copy in each needs a cross-partition comparison. Partition assignment is independent of row order, so
    tasks are safe to retry. Spark hashes the texts twice, once to sample the range boundaries.
    """
    digest_columns = ["high", "low"]
    ordering = [asc_nulls_last("rank"), asc_nulls_last("doc_id"), "version", "span"]
    sorted_occurrences = occurrences.repartitionByRange(
        *digest_columns, *ordering
    ).sortWithinPartitions(*digest_columns, *ordering)
    candidates = materialize(
        sorted_occurrences.mapInArrow(
            _compare_sorted, f"{_OCCURRENCE_SCHEMA}, state long"
        )
    )
    is_duplicate = (
        F.rank().over(Window.partitionBy(digest_columns).orderBy(*ordering)) > 1
    )
    context_differs = F.min("low").over(Window.partitionBy("high")) != F.max(
        "low"
    ).over(Window.partitionBy("high"))
    state = when(is_duplicate, _REPEATED).when(context_differs, _PARTLY_SHARED)
    return candidates.union(
        candidates.filter(col("state") == _UNSETTLED).withColumn("state", state)
    )


def _texts_with_spans(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return the texts containing the occurrences, with their `spans`. A prefilter keeps most others out of the shuffle."""
    spans = materialize(
        occurrences.groupBy("doc_id", "version").agg(collect_set("span").alias("spans"))
    )
    candidates = prefilter_by_hash(
        *(df.withColumn("hash", xxhash64("doc_id", "version")) for df in (texts, spans))
    )
    return (
        join_annotations(candidates, spans.hint("merge"), col("rank"))
        .dropna(subset="spans")
        .select("row.*", "spans")
    )


def _hash_units(
    units: UnitConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words = tokenize(batch["text"])
        if not len(words.starts):
            continue
        lines = _line_ranges(words, units)
        windows = _select_minimizer_windows(words, units)
        ranges = np.hstack([lines, _widen_windows(words, windows, units)])
        (high, low), (window_high, _) = np.hsplit(
            _hash_word_ranges(words, *np.hstack([ranges, windows])), [ranges.shape[1]]
        )
        yield _build_occurrence_batch(
            batch, words, ranges, np.append(high[: lines.shape[1]], window_high), low
        )


def _hash_every_run(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield an occurrence for every run of `min_words` words contained in one of its text's `spans`."""
    for batch in text_slices(batches):
        words = tokenize(batch["text"])
        text_starts = np.repeat(
            words.text_starts, batch["spans"].value_lengths().to_numpy()
        )
        span_bounds = np.divmod(batch["spans"].flatten().to_numpy(), 1 << 32)
        starts, ends = (
            np.searchsorted(words.starts, text_starts + offsets)
            for offsets in span_bounds
        )
        first_words = np.unique(
            np.concatenate([*map(np.arange, starts, ends - min_words + 1)])
        )
        ranges = np.stack([first_words, first_words + min_words - 1])
        yield _build_occurrence_batch(
            batch, words, ranges, *_hash_word_ranges(words, *ranges)
        )


def _build_occurrence_batch(
    batch: pa.RecordBatch,
    words: TokenSpans,
    ranges: np.ndarray,
    high: np.ndarray,
    low: np.ndarray,
) -> pa.RecordBatch:
    first_words, last_words = ranges
    rows = words.rows[first_words]
    starts, ends = (
        offsets - words.text_starts[rows]
        for offsets in (words.starts[first_words], words.ends[last_words])
    )
    doc_keys = batch.select(["rank", "doc_id", "version"])
    unit_columns = {"span": starts << 32 | ends, "high": high, "low": low}
    return pa.record_batch(
        [*doc_keys.take(rows).columns, *unit_columns.values()],
        [*doc_keys.schema.names, *unit_columns],
    )


def _line_ranges(words: TokenSpans, units: UnitConfig) -> np.ndarray:
    """Return the first and last word index of each line, or of each blank-line-delimited paragraph if configured."""
    newline_counts = np.diff(
        np.searchsorted(np.flatnonzero(words.data == ord("\n")), words.starts)
    )
    first_words = np.flatnonzero(
        np.append(True, (newline_counts > units.paragraphs) | (np.diff(words.rows) > 0))
    )
    offsets = pa.py_buffer(np.append(words.starts[first_words], len(words.data)))
    lines = pa.Array.from_buffers(
        pa.large_string(), len(first_words), [None, offsets, pa.py_buffer(words.data)]
    )
    has_content = pc.match_substring_regex(lines, r"[\pL\pN]").to_numpy(
        zero_copy_only=False
    )
    return np.stack([first_words, np.append(first_words[1:], len(words.starts)) - 1])[
        :, has_content
    ]


def _select_minimizer_windows(words: TokenSpans, units: UnitConfig) -> np.ndarray:
    """Return the first and last word index of each window with the minimum hash in some run of `min_words` words."""
    if not units.inside_lines or len(words.starts) < units.min_words:
        return np.empty((2, 0), np.int64)
    prefix_sums = np.cumsum(np.append(np.uint64(0), words.hashes()))
    hashes = mix64(
        prefix_sums[units.window_words :] - prefix_sums[: -units.window_words]
    )
    # Pack the position into the low 32 bits so the sliding minimum also gives the argmin.
    minima = (hashes << 32) | np.arange(len(hashes), dtype=np.uint64)
    for _ in range(units.min_words - units.window_words):
        minima = np.minimum(minima[:-1], minima[1:])
    in_same_text = words.rows[: len(minima)] == words.rows[units.min_words - 1 :]
    positions = minima[in_same_text].astype(np.uint32).astype(np.int64)
    first_words = positions[np.diff(positions, prepend=-1) > 0]
    return np.stack([first_words, first_words + units.window_words - 1])


def _widen_windows(
    words: TokenSpans, windows: np.ndarray, units: UnitConfig
) -> np.ndarray:
    """Widen each window, within its text, to cover every run of `min_words` words that could have selected it."""
    (first_words, last_words), padding = windows, units.min_words - units.window_words
    rows = words.rows[first_words]
    word_offsets = np.searchsorted(words.rows, np.arange(len(words.text_starts) + 1))
    return np.stack(
        [
            np.maximum(first_words - padding, word_offsets[rows]),
            np.minimum(last_words + padding, word_offsets[rows + 1] - 1),
        ]
    )


def _hash_word_ranges(
    words: TokenSpans, first_words: np.ndarray, last_words: np.ndarray
) -> np.ndarray:
    """Return both halves of each word range's 128-bit digest, computed with a single space after every word."""
    lengths = words.ends - words.starts + 1
    offsets = lengths_to_offsets(lengths)
    source_indices = np.repeat(
        (words.starts - offsets[:-1]).astype(np.int32), lengths
    ) + np.arange(offsets[-1], dtype=np.int32)
    buffer = words.data.take(source_indices, mode="clip")
    buffer[offsets[1:] - 1] = ord(" ")
    normalised = buffer.tobytes()
    ranges = zip(offsets[first_words].tolist(), offsets[last_words + 1].tolist())
    digests = b"".join(
        [xxh3_128_digest(normalised[start:end]) for start, end in ranges]
    )
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T


def _compare_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan sorted occurrences, yielding duplicates and the first rows of digest groups that share `high`.

    A digest group may continue in another partition, or share `high` with a group there. The first rows of the
    partition's first two and last two groups are therefore also yielded as `_UNSETTLED`.
    """

    def with_state(rows: pa.RecordBatch, state: int) -> pa.RecordBatch:
        return rows.append_column("state", pa.repeat(state, len(rows)))

    first_heads = last_heads = None
    for input_batch in batches:
        if last_heads is None:
            first_heads = last_heads = input_batch[:1]
        batch = pa.concat_batches([last_heads[-1:], input_batch])
        is_group_start = flag_changed_rows(batch, "high", "low")
        dense_rank = np.cumsum(
            is_group_start | flag_changed_rows(batch, "doc_id", "version", "span")
        )
        yield with_state(
            batch.filter(
                dense_rank > dense_rank[is_group_start][np.cumsum(is_group_start) - 1]
            ),
            _REPEATED,
        )
        group_heads = batch.filter(is_group_start)
        matches_previous = ~flag_changed_rows(group_heads, "high")
        yield with_state(
            group_heads.filter(matches_previous | np.roll(matches_previous, -1)),
            _PARTLY_SHARED,
        )
        first_heads = pa.concat_batches([first_heads, group_heads[1:2]])[:2]
        last_heads = pa.concat_batches([last_heads, group_heads[1:]])[-2:]
    if last_heads is not None:
        yield with_state(pa.concat_batches([first_heads, last_heads]), _UNSETTLED)


def _remove_spans_batch(min_words: int, texts: pa.Array, spans: pa.Array) -> pa.Array:
    removals = [
        (
            (None, [], 0)
            if text is None
            else _remove_text_spans(text, packed_spans.values.to_numpy(), min_words)
        )
        for text, packed_spans in zip(byte_strings(texts), spans)
    ]
    return pa.array(removals, _REMOVAL_TYPE)


def _remove_text_spans(
    text: bytes, packed_spans: np.ndarray, min_words: int
) -> tuple[bytes, list[tuple[int, int]], int]:
    retained_segments = []
    removed_spans = []
    removed_words = 0
    byte_offset = char_offset = 0
    for start, end in _merge_spans(text, packed_spans):
        if (n_words := len(text[start:end].split())) >= min_words:
            retained_segments.append(text[byte_offset:start])
            char_start = char_offset + len(
                retained_segments[-1].decode(errors="replace")
            )
            byte_offset = end
            char_offset = char_start + len(text[start:end].decode(errors="replace"))
            removed_spans.append((char_start, char_offset))
            removed_words += n_words
    return (
        b"".join([*retained_segments, text[byte_offset:]]),
        removed_spans,
        removed_words,
    )


def _merge_spans(text: bytes, packed_spans: np.ndarray) -> list[list[int]]:
    """Extend each span over its trailing whitespace, then merge adjacent and overlapping spans."""
    merged = []
    for start, end in (divmod(span, 1 << 32) for span in sorted(packed_spans.tolist())):
        while text[end : end + 1].isspace():
            end += 1
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
