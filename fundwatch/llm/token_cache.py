"""Cache token ids per distinct word. Most words in a corpus repeat, and a lookup is far cheaper than tokenizing."""

import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundwatch.llm.tasks import flatten_bytes
from fundwatch.llm.words import WHITE_SPACE

TOKEN_IDS = pa.list_(pa.int32())
# Every lookup scans the whole cache, so use larger slices than other operators to amortise the cost.
LOOKUP_BYTES = 4 << 20
_CACHE_BYTES = 48 << 20
# Byte classes that determine where a text is split. All non-ASCII whitespace starts with an `_UNCLEAR` lead byte.
_OTHER, _LETTER, _STOP, _SPACE, _UNCLEAR = range(5)
_BYTES_BY_CLASS = {
    _LETTER: string.ascii_letters.encode(),
    _STOP: b".,;:!?",
    _SPACE: WHITE_SPACE,
    _UNCLEAR: b"\xc2\xe1\xe2\xe3",
}
_BYTE_CLASSES = bytes(
    next(
        (class_id for class_id, members in _BYTES_BY_CLASS.items() if byte in members),
        _OTHER,
    )
    for byte in range(256)
)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TokenCache:
    """A size-bounded cache of the token ids that `encode` returns for byte strings."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], max_bytes: int = _CACHE_BYTES
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._strings = pa.array([], pa.large_binary())
        self._ids = pa.array([], TOKEN_IDS)
        self._reused = np.zeros(0, bool)

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, looking up each word in the cache.

        A word includes one leading whitespace character. A punctuation mark between a letter and whitespace is split off.
        """
        data, offsets = flatten_bytes(texts)
        byte_classes = np.frombuffer(
            (b" %b  " % data.data).translate(_BYTE_CLASSES), np.uint8
        )
        previous = byte_classes[:-2]
        current = byte_classes[1:-1]
        following = byte_classes[2:].copy()
        following[offsets - 1] = _UNCLEAR
        is_boundary = (current == _SPACE) & (following < _SPACE) | (
            previous == _LETTER
        ) & (current == _STOP) & (following == _SPACE)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        return self.encode_runs(words, np.searchsorted(boundaries, offsets))

    def encode_runs(self, strings: pa.Array, offsets: np.ndarray) -> pa.Array:
        """Return the concatenated token ids of each run of strings delimited by `offsets`."""
        dict_encoded = strings.dictionary_encode()
        ids = self._lookup(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def _lookup(self, distinct_strings: pa.Array) -> pa.Array:
        query_indices = (
            pc.index_in(self._strings, value_set=distinct_strings)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(query_indices >= 0)
        cache_indices = np.full(len(distinct_strings), -1)
        cache_indices[query_indices[hits]] = hits
        self._reused[hits] = True
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._strings) + np.arange(len(misses))
            new_strings = distinct_strings.take(misses)
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(new_strings).cast(TOKEN_IDS)]
            )
            self._strings = pa.concat_arrays([self._strings, new_strings])
            self._reused = np.append(self._reused, np.zeros(len(new_strings), bool))
        ids = self._ids.take(cache_indices)
        if self._strings.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget_unused()
        return ids

    def _forget_unused(self) -> None:
        """Evict entries that have had no cache hit since the last eviction."""
        self._strings, self._ids = self._strings.filter(self._reused), self._ids.filter(
            self._reused
        )
        self._reused = np.zeros(len(self._strings), bool)
