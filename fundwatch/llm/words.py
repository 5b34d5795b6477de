"""Vectorised tokenization and token hashing for batches of text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fundwatch.llm.tasks import flatten_bytes, lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to uint64 values, so that each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


class TokenSpans(NamedTuple):
    """Token byte ranges within `data`, which holds the concatenated texts with ASCII letters lowercased."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    text_starts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        block_counts = (self.ends - self.starts + 7) // 8
        offsets = lengths_to_offsets(block_counts)
        block_indexes = np.arange(offsets[-1]) - np.repeat(offsets[:-1], block_counts)
        block_starts = np.repeat(self.starts, block_counts) + 8 * block_indexes
        blocks = self._load(
            block_starts,
            np.minimum(np.repeat(self.ends, block_counts) - block_starts, 8),
        )
        prefix_sums = np.cumsum(
            mix64(blocks + (block_indexes + 1).astype(np.uint64) * GOLDEN_GAMMA)
        )[offsets[1:] - 1]
        return np.diff(prefix_sums, prepend=np.uint64(0))

    def stems(self, length: int) -> np.ndarray:
        """Pack the first `length` bytes of each token into an integer. `length` must be at most 8."""
        return self._load(self.starts, np.minimum(self.ends - self.starts, length))

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        unaligned = np.ndarray(len(self.data), "<u8", padded, strides=1)
        return unaligned[starts] << (64 - 8 * lengths).astype(np.uint64)


def tokenize(texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenSpans:
    """Split each text into tokens, defined as maximal runs of bytes not in `separators`."""
    data, offsets = flatten_bytes(texts)
    lowercased = data.tobytes().lower()
    in_token = np.frombuffer(
        lowercased.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_token = np.zeros(len(data) + 1, bool)
    continues_token[1:-1] = in_token[1:] & in_token[:-1]
    continues_token[offsets] = False
    starts = np.flatnonzero(in_token & ~continues_token[:-1])
    ends = np.flatnonzero(in_token & ~continues_token[1:]) + 1
    row_indexes = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    return TokenSpans(
        np.frombuffer(lowercased, np.uint8), starts, ends, row_indexes, offsets[:-1]
    )
