"""Exact per-text statistics, vectorised over a batch of texts. Words are compared without normalisation."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundwatch.llm.tasks import flatten_bytes, lengths_to_offsets
from fundwatch.llm.words import TokenSpans, tokenize

SYMBOLS = "#*$%&|<>"
# The byte classes to count. The first class holds the UTF-8 continuation bytes.
_COUNTED_BYTES = (
    bytes(range(0x80, 0xC0)),
    *(
        members.encode()
        for members in (SYMBOLS, string.ascii_uppercase, string.digits, "!?", ".,;:")
    ),
)
_BYTE_CLASSES = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_COUNTED_BYTES, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)


class TextStatistics(NamedTuple):
    """Counts for a batch of texts. Each field is an array with one element per text.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. `n_lines` counts non-blank
    lines, and `n_dup_lines` counts those that duplicate an earlier line. `n_repeat_words` counts the words covered
    by a trigram that occurs more than once in the text, including its first occurrence. `n_top_word` is the count
    of the most frequent word.
    """

    n_words: np.ndarray
    word_chars: np.ndarray
    n_distinct_words: np.ndarray
    n_top_word: np.ndarray
    n_repeat_words: np.ndarray
    n_lines: np.ndarray
    n_dup_lines: np.ndarray
    n_symbols: np.ndarray
    n_capitals: np.ndarray
    n_digits: np.ndarray
    n_exclamations: np.ndarray
    n_stops: np.ndarray


def compute_statistics(texts: pa.Array) -> TextStatistics:
    """Compute the statistics of each text. All counts are zero for a null or empty text."""
    (data, offsets), words, n_texts = flatten_bytes(texts), tokenize(texts), len(texts)
    continuation_counts, *char_counts = _byte_counts(data, offsets)
    word_bytes = np.bincount(words.rows, words.ends - words.starts, n_texts).astype(
        np.int64
    )

    word_ids = _encode_pairs(
        words.rows, _numbered(_substrings(data, words.starts, words.ends))
    )
    frequencies = np.bincount(word_ids)
    row_by_word_id = np.zeros_like(frequencies)
    top_word_counts = np.zeros(n_texts, np.int64)
    row_by_word_id[word_ids] = words.rows
    np.maximum.at(top_word_counts, row_by_word_id, frequencies)
    return TextStatistics(
        np.bincount(words.rows, minlength=n_texts),
        word_bytes - continuation_counts,
        np.bincount(row_by_word_id, minlength=n_texts),
        top_word_counts,
        np.bincount(words.rows[_in_repeated_window(word_ids)], minlength=n_texts),
        *_line_counts(texts, words),
        *char_counts,
    )


def _byte_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the bytes of each class in each text. The result is indexed by [class, text]."""
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    n_texts = len(offsets) - 1
    positions = np.flatnonzero(byte_classes != 0)
    rows = np.repeat(np.arange(n_texts), np.diff(np.searchsorted(positions, offsets)))
    counts = np.bincount(
        rows * len(_COUNTED_BYTES) + byte_classes[positions] - 1,
        minlength=n_texts * len(_COUNTED_BYTES),
    )
    return counts.reshape(n_texts, len(_COUNTED_BYTES)).T


def _substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract byte ranges as binary strings. The ranges must be sorted and non-overlapping."""
    offsets = np.append(np.column_stack([starts, ends]), len(data))
    segments = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    return segments.take(np.arange(0, len(segments), 2))


def _numbered(values: pa.Array) -> np.ndarray:
    """Dictionary-encode the values as dense integer ids starting at 0."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _numbered(pa.array(left * (right.max(initial=0) + 1) + right))


def _in_repeated_window(word_ids: np.ndarray) -> np.ndarray:
    """Flag words in repeated trigrams. Texts never share word ids, so a trigram spanning two texts matches no other."""
    trigram_ids = _encode_pairs(
        _encode_pairs(word_ids[:-2], word_ids[1:-1]), word_ids[2:]
    )
    repeat_starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    covered = np.zeros(len(word_ids), bool)
    covered[repeat_starts[:, None] + np.arange(3)] = True
    return covered


def _line_counts(texts: pa.Array, words: TokenSpans) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    lines_by_text = pc.split_pattern(texts.cast(pa.large_binary()).fill_null(b""), "\n")
    lines = lines_by_text.flatten()
    rows = lines_by_text.value_parent_indices().to_numpy()
    # A text's last line has no trailing newline, so the cumulative sum overcounts by one byte per preceding text.
    line_starts = lengths_to_offsets(pc.binary_length(lines).to_numpy() + 1)[:-1] - rows
    has_word = (
        np.diff(np.searchsorted(words.starts, line_starts), append=len(words.starts))
        > 0
    )
    rows = rows[has_word]
    _, first_indices = np.unique(
        _encode_pairs(rows, _numbered(lines.filter(has_word))), return_index=True
    )
    n_lines = np.bincount(rows, minlength=len(texts))
    return n_lines, n_lines - np.bincount(rows[first_indices], minlength=len(texts))
