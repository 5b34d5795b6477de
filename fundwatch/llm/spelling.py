"""Spelling variant detection using reduced-alphabet neighbourhood generation (Boytsov, ACM JEA 2011).

Letters are hashed to a few symbols so that all one-edit neighbours of a reduced word can be enumerated regardless of
alphabet size. Neighbours are joined to the reduced vocabulary, and each candidate is verified on the original strings.

A single edit leaves one half of a word unchanged, so the join key includes that half in the original alphabet.
Otherwise, collisions on a reduced form would grow linearly with vocabulary size, and candidate pairs quadratically.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    length,
    levenshtein,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    split,
    struct,
    translate,
    when,
    xxhash64,
    zip_with,
)

from fundwatch.llm.corpus import doc_id, text_or_empty
from fundwatch.llm.tasks import bounded_ranges, flatten_bytes, lengths_to_offsets
from fundwatch.llm.words import GOLDEN_GAMMA, mix64
from fundwatch.sources.scratch import materialize, materialize_with_metrics

LATIN_LETTERS = "A-Za-zÀ-ÿ"
_INVERSE_BASE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
_SLICE_BYTES = 1 << 17
_SHORT_WORD = 64
# Log2 of the number of 64-bit blocks (16 MB) in the Bloom filter that prunes unknown neighbours before the shuffle.
_FILTER_BITS = 21


@dataclass(frozen=True)
class SpellingConfig:
    """Word length and count thresholds, and the minimum frequency ratio of a canonical form to its variant.

    `symbols` is the size of the reduced alphabet. It trades off neighbours to enumerate against candidates to
    verify, and does not affect the results.
    """

    min_length: int = 7
    min_count: int = 2
    dominance: float = 10
    symbols: int = 8

    def __post_init__(self):
        if self.min_length < 1 or self.symbols < 1 or self.dominance <= 1:
            raise ValueError(
                "min_length and symbols must be positive, and dominance greater than 1"
            )


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return (doc_id, word) for each maximal run of `letters` at least `min_length` long, with A-Z lowercased.

    Null and empty texts produce no rows. Duplicate input rows produce duplicate output rows.
    """
    runs = regexp_extract_all(text_or_empty(), lit(f"[{letters}]{{{min_length},}}+"), 0)
    run = col("run")
    # For ASCII input, `lower` is equivalent to `translate` and much faster.
    is_ascii = octet_length(run) == length(run)
    word = when(is_ascii, lower(run)).otherwise(
        translate(run, string.ascii_uppercase, string.ascii_lowercase)
    )
    return docs.select(doc_id(), explode(runs).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_variants(
    occurrences: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return (word, form, root, n, n_near, form_n) for each distinct word meeting the length and count thresholds.

    `n` is the word's row count and `n_near` its number of one-edit neighbours. `form` is the most frequent neighbour,
    with ties broken by code-point order, if it is at least `dominance` times as frequent as the word; otherwise `form`
    and `form_n` are null. `root` is the end of the chain of forms, or the word itself if it has no form.

    Null and empty words are ignored, only the `word` column is read, and empty input gives empty output. Words may
    be of any length; the cost per word is linear in its length.
    """
    words = occurrences.select(
        make_valid_utf8(col("word").cast("string")).alias("word")
    )
    eligible_count = count_if(length("word") >= config.min_length).alias("n")
    vocabulary = materialize(
        words.groupBy("word")
        .agg(eligible_count)
        .filter(col("n") >= max(config.min_count, 1))
    )

    top_neighbour = F.min(
        when(
            isnotnull("near"), struct((-col("near_n")).alias("rank"), "near", "near_n")
        )
    )
    canonical = when(
        col("likeliest.near_n") >= config.dominance * col("n"), col("likeliest")
    )
    forms = materialize(
        find_near_words(vocabulary, config.symbols)
        .groupBy("word_hash", "word", "n")
        .agg(count("near").alias("n_near"), top_neighbour.alias("likeliest"))
        .select(
            "word",
            canonical["near"].alias("form"),
            "n",
            "n_near",
            canonical["near_n"].alias("form_n"),
        )
    )
    with_roots = forms.join(_find_roots(forms), "word", "left")
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_near_words(
    vocabulary: DataFrame, symbols: int = SpellingConfig.symbols
) -> DataFrame:
    """Return (word_hash, word, n, near, near_n) for word pairs at Levenshtein distance 1, measured in code points.

    `vocabulary` must have (word, n) rows with distinct, non-empty words. A word with no neighbours gets a single
    row in which `near` is null.
    """
    words = vocabulary.select(xxhash64("word").alias("word_hash"), "word", "n")
    hash_words = partial(_hash_vocabulary, symbols)
    index = materialize(
        vocabulary.select("word", "n").mapInArrow(
            hash_words, "near string, near_n long, key long"
        )
    )
    probes = words.mapInArrow(
        partial(_generate_neighbour_keys, symbols, _build_bloom_filter(index)),
        "asked_by long, key long",
    )
    candidates = probes.join(index, "key").drop("key")
    is_match = (col("word_hash") == col("asked_by")) & _one_edit_apart(
        col("word"), col("near")
    )
    return words.join(candidates, is_match, "left").drop("asked_by").distinct()


def _one_edit_apart(left: Column, right: Column) -> Column:
    """Check whether two words are exactly one edit apart.

    The built-in `levenshtein` takes quadratic time, so for long words compare the suffixes after the first mismatch.
    """
    max_length = greatest(length(left), length(right))
    diff_pos = array_position(
        zip_with(split(left, ""), split(right, ""), lambda a, b: a.eqNullSafe(b)), False
    )
    suffixes_match = F.right(left, max_length - diff_pos) == F.right(
        right, max_length - diff_pos
    )
    is_one_edit = (
        (left != right)
        & (max_length - least(length(left), length(right)) <= 1)
        & suffixes_match
    )
    return when(max_length <= _SHORT_WORD, levenshtein(left, right, 1) == 1).otherwise(
        is_one_edit
    )


def _find_roots(forms: DataFrame) -> DataFrame:
    """Return (word, root) for each word that has a form, using pointer jumping.

    Chains are short because word counts grow geometrically along them.
    """
    pointers = forms.dropna(subset="form").select("word", col("form").alias("root"))
    while True:
        jumps = pointers.join(pointers.toDF("root", "further"), "root", "left")
        jumps, metrics = materialize_with_metrics(jumps, moved=count("further"))
        pointers = jumps.select("word", coalesce("further", "root").alias("root"))
        if not metrics["moved"]:
            return pointers


class _ReducedWords:
    """Polynomial hashes of a batch of reduced-alphabet words, from which any neighbour's hash is derived in O(1).

    The arrays have one element per edit position: each letter and the end of each word.
    """

    def __init__(self, words: pa.Array, symbols: int):
        texts = words.to_pylist()
        code_points = np.frombuffer(
            " ".join([*texts, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        self._alphabet = np.arange(1, symbols + 1, dtype=np.uint64)
        self._lengths = np.fromiter(map(len, texts), np.int64)
        self._starts = lengths_to_offsets(self._lengths + 1)[:-1]
        self._rows = np.repeat(np.arange(len(texts)), self._lengths + 1)
        self._places = np.arange(len(code_points)) - self._starts[self._rows]
        self._weights = _powers(GOLDEN_GAMMA, self._places)
        self._terms = self._alphabet[code_points % symbols] * self._weights
        self._before = self._sums_before(self._terms)
        self._letters_before = self._sums_before(code_points * self._weights)
        self._hashes = self._before[self._starts + self._lengths]

    def own_keys(self) -> list[np.ndarray]:
        """Return two join keys per word, one for each half that an edit could leave unchanged."""
        return [mix64(self._hashes + half) for half in self._halves(self._lengths)]

    def neighbour_keys(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and join keys for all deletions, insertions and substitutions, including same-symbol ones."""
        suffix = self._hashes[self._rows] - self._before
        next_suffix = suffix - self._terms
        is_letter = self._places < self._lengths[self._rows]
        letter_rows = self._rows[is_letter]
        yield letter_rows, mix64(
            self._before + next_suffix * _INVERSE_BASE + self._intact_half(-1)
        )[is_letter]
        substitution_base = self._before + next_suffix + self._intact_half(0)
        insertion_base = self._before + suffix * GOLDEN_GAMMA + self._intact_half(1)
        for symbol in self._alphabet:
            yield letter_rows, mix64(substitution_base + symbol * self._weights)[
                is_letter
            ]
            yield self._rows, mix64(insertion_base + symbol * self._weights)

    def _intact_half(self, length_delta: int) -> np.ndarray:
        """Hash the edited word's unchanged half for an edit at each position that adds `length_delta` letters."""
        lengths = self._lengths + length_delta
        head, tail = (half[self._rows] for half in self._halves(lengths))
        return np.where(self._places >= lengths[self._rows] // 2, head, tail)

    def _halves(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash each word's prefix and suffix, sized as the two halves of a word of the given length."""
        sums = self._letters_before
        tail_pos = self._lengths - (lengths + 1) // 2
        tail = (
            sums[self._starts + self._lengths] - sums[self._starts + tail_pos]
        ) * _powers(_INVERSE_BASE, tail_pos)
        return mix64(sums[self._starts + lengths // 2]), mix64(~tail)

    def _sums_before(self, terms: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(terms) - terms
        return prefix_sums - prefix_sums[self._starts][self._rows]


def _powers(base: np.uint64, exponents: np.ndarray) -> np.ndarray:
    return (base ** np.arange(exponents.max() + 1, dtype=np.uint64))[exponents]


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in bounded_ranges(flatten_bytes(batch["word"])[1], _SLICE_BYTES)
    )


def _hash_vocabulary(
    symbols: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        for keys in _ReducedWords(batch["word"], symbols).own_keys():
            yield pa.record_batch(
                {
                    "near": batch["word"],
                    "near_n": batch["n"],
                    "key": keys.view(np.int64),
                }
            )


def _generate_neighbour_keys(
    symbols: int, known: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each word's distinct neighbour keys that pass the `known` Bloom filter."""
    for batch in _slice_batches(batches):
        probes = []
        for rows, keys in _ReducedWords(batch["word"], symbols).neighbour_keys():
            blocks, bits = _bloom_positions(keys)
            in_filter = known.value[blocks] & bits == bits
            word_hashes = batch["word_hash"].take(rows[in_filter])
            probes.append(
                pa.table(
                    {"asked_by": word_hashes, "key": keys[in_filter].view(np.int64)}
                )
            )
        yield from pa.concat_tables(probes).group_by(
            ["asked_by", "key"], use_threads=False
        ).aggregate([]).to_batches()


def _bloom_positions(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's Bloom filter block index and the mask of its three bits within that block."""
    bits = 1 << (keys & 63) | 1 << (keys >> 6 & 63) | 1 << (keys >> 12 & 63)
    return (keys >> (64 - _FILTER_BITS)).astype(np.int32), bits


def _build_bloom_filter(index: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of the index keys.

    The filter has a fixed size, so a larger vocabulary only increases the false positive rate.
    """

    def to_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, bits = _bloom_positions(batch["key"].to_numpy().view(np.uint64))
            yield pa.record_batch({"block": blocks, "bits": bits.view(np.int64)})

    sparse = (
        index.select("key")
        .mapInArrow(to_positions, "block int, bits long")
        .groupBy("block")
        .agg(bit_or("bits"))
    )
    blocks, bits = (column.to_numpy() for column in sparse.toArrow().columns)
    dense = np.zeros(1 << _FILTER_BITS, np.uint64)
    dense[blocks] = bits.view(np.uint64)
    return index.sparkSession.sparkContext.broadcast(dense)
