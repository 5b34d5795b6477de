"""Byte-level BPE implemented as SQL queries that run in an embedded DuckDB inside each task.

A word starts as one row per byte. A recursive query joins the rows to the merge table and merges the word's
leftmost lowest-rank pair until none remains. Decoding is a join and an ordered aggregate. No shuffle is needed.

The recursion takes one iteration per merge, so its cost is quadratic in word length. Words are therefore encoded
in chunks, and the chunk boundaries are then re-encoded. The result is exact, because a token sequence is the
encoding of its bytes whenever each pair of adjacent tokens is the encoding of that pair's bytes.
"""

import base64
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from fundwatch.llm.corpus import doc_id, text_or_empty
from fundwatch.llm.tasks import (
    PerWorker,
    bounded_ranges,
    byte_strings,
    flatten_bytes,
    lengths_to_offsets,
    text_slices,
)
from fundwatch.llm.token_cache import LOOKUP_BYTES, TOKEN_IDS, TokenCache

# Pre-tokenization pattern for the GPT-2 family of vocabularies. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters, then numbers, assigned after Unicode 16, the version that tiktoken uses for splitting.
_NEWER_CHARACTERS = re.compile(
    r"[՘֋֌࢏౜೜₏₝-₟꟎꟏꟒꟔꟝꟢꟱꭬꭭"
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DF1\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2\U00016FF3"
    r"\U000187F8-\U000187FF\U00018CD6-\U00018CDA\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191"
    r"\U000191A0-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81"
    r"\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4\U0001E6E5"
    r"\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E"
    r"\U0002CEA2-\U0002CEAD\U000323B0-\U00033479\U0003D000-\U0003FC3F"
    r"\U00011DE0-\U00011DE9\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016FF4-\U00016FF6]"
)
_SPLIT = regex.compile(SPLIT_PATTERN)
PIECE_BYTES = 64
_SEAM_TOKENS = 4
_ROWS_PER_QUERY = 200_000
_CACHE_BYTES = 24 << 20

_MERGE_TABLE = """
CREATE TABLE merges AS
SELECT head.token, tail.token AS following, cuts.token AS merged
FROM (SELECT token, hex, unnest(range(2, length(hex), 2)) AS cut FROM vocabulary) cuts
JOIN vocabulary head ON head.hex = left(cuts.hex, cut)
JOIN vocabulary tail ON tail.hex = substr(cuts.hex, cut + 1)
"""

# Each row stores the next token to avoid a sort in every iteration. A token's id is its rank.
_CONTRACT_PAIRS = """
WITH RECURSIVE tokens(word, position, token, following, final) AS (
    SELECT word, position, token, following, false FROM symbols
    UNION ALL (
        WITH best AS (
            SELECT word, min((merged::BIGINT << 32) + position) AS choice,
                (choice >> 32)::INT AS new_token, (choice & 4294967295)::INT AS place
            FROM tokens JOIN merges USING (token, following)
            GROUP BY word
        )
        SELECT word,
            CASE WHEN position > place THEN position - 1 ELSE position END,
            CASE WHEN position = place + 1 THEN new_token ELSE token END,
            CASE WHEN position = place - 1 THEN new_token ELSE following END,
            place IS NULL
        FROM tokens LEFT JOIN best USING (word)
        WHERE NOT final AND position IS DISTINCT FROM place
    )
)
SELECT word, token FROM tokens WHERE final ORDER BY word, position
"""

_JOIN_BYTES = """
SELECT row, count(hex) = count(*) AS known, unhex(string_agg(hex, '' ORDER BY position))
FROM sequence LEFT JOIN vocabulary USING (token)
GROUP BY row
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a .tiktoken file, in which each line holds a Base64-encoded token and its rank."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is no byte-level vocabulary: some single bytes have no rank"
        )
    return ranks


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Return (doc_id, ids) for every row, even if its doc_id is null or duplicated. Null or empty text has no tokens.

    Special tokens are encoded as ordinary text. Invalid UTF-8 bytes are treated as punctuation.
    """
    texts = docs.select(doc_id(), text_or_empty())
    return _map_with_codec(
        texts, ranks_path, partial(_encode_task, False), "doc_id long, ids array<int>"
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode (doc_id, ids) to (doc_id, decoded) as bytes. Null `ids` count as empty; an unknown token id gives null."""
    ids = coalesce(col("ids").cast("array<int>"), array()).alias("ids")
    return _map_with_codec(
        encoded.select(doc_id(), ids),
        ranks_path,
        _decode_task,
        "doc_id long, decoded binary",
    )


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and then decode each document in a single pass, returning (doc_id, ids, decoded)."""
    texts = docs.select(doc_id(), text_or_empty())
    return _map_with_codec(
        texts,
        ranks_path,
        partial(_encode_task, True),
        "doc_id long, ids array<int>, decoded binary",
    )


def split(text: str) -> list[str]:
    """Pre-tokenize text with the split pattern. Characters newer than tiktoken's tables count as punctuation."""
    if text.isascii() or not _NEWER_CHARACTERS.search(text):
        return _SPLIT.findall(text)
    return [
        text[match.start() : match.end()]
        for match in _SPLIT.finditer(_NEWER_CHARACTERS.sub("?", text))
    ]


class Codec:
    """Per-worker BPE codec. Holds the vocabulary and merge table in an in-memory database and writes no files."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._spellings = {rank: token for token, rank in ranks.items()}
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._phrases = TokenCache(self._encode_phrases, _CACHE_BYTES)
        self._words = TokenCache(self._encode_words, _CACHE_BYTES)
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        entries = pa.table(
            {
                "token": pa.array(ranks.values(), pa.int32()),
                "hex": [token.hex() for token in ranks],
            }
        )
        self._database.from_arrow(entries).create("vocabulary")
        self._database.execute(_MERGE_TABLE)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        return self._phrases.encode_texts(texts)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = ids.flatten()
        rows = np.repeat(
            np.arange(len(ids), dtype=np.int32), ids.value_lengths().to_numpy()
        )
        sequence = pa.table(
            {
                "row": rows,
                "position": np.arange(len(tokens), dtype=np.int32),
                "token": tokens,
            }
        )
        parts_by_row = [[] for _ in range(len(ids))]
        for start in range(0, len(tokens), _ROWS_PER_QUERY):
            self._database.register("sequence", sequence.slice(start, _ROWS_PER_QUERY))
            for row, all_known, part in self._database.execute(_JOIN_BYTES).fetchall():
                parts_by_row[row].append(part if all_known else None)
        return pa.array(
            [None if None in parts else b"".join(parts) for parts in parts_by_row],
            pa.binary(),
        )

    def _encode_phrases(self, phrases: pa.Array) -> pa.Array:
        """Encode whitespace-delimited spans, each consisting of one or more matches of the split pattern."""
        matches = [
            split(phrase.decode(errors="surrogateescape"))
            for phrase in byte_strings(phrases)
        ]
        words = [
            word.encode(errors="surrogateescape")
            for word in chain.from_iterable(matches)
        ]
        return self._words.encode_runs(
            pa.array(words, pa.large_binary()),
            lengths_to_offsets(list(map(len, matches))),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word, skipping the merge step for words that are already in the vocabulary."""
        word_bytes = byte_strings(words)
        chunks = {
            word: _split_word(word) for word in word_bytes if word not in self._ranks
        }
        encoded = self._merged(chain.from_iterable(chunks.values()))
        chunk_pairs = (
            (encoded[left], encoded[right])
            for parts in chunks.values()
            for left, right in pairwise(parts)
        )
        boundaries = (
            left[-_SEAM_TOKENS:] + right[:_SEAM_TOKENS] for left, right in chunk_pairs
        )
        encoded |= self._merged(map(self._spelling, boundaries))
        ids = [
            (
                self._stitched(chunks[word], encoded)
                if word in chunks
                else [self._ranks[word]]
            )
            for word in word_bytes
        ]
        return pa.array(ids, TOKEN_IDS)

    def _stitched(
        self, chunks: list[bytes], encoded: dict[bytes, list[int]]
    ) -> list[int]:
        """Concatenate chunk tokens, re-encoding a growing window at each boundary until its outer tokens are stable."""
        ids = list(encoded[chunks[0]])
        for next_ids in (encoded[chunk] for chunk in chunks[1:]):
            window = _SEAM_TOKENS
            while True:
                left, right = ids[-window:], next_ids[:window]
                if (boundary_bytes := self._spelling(left + right)) not in encoded:
                    encoded.update(self._merged([boundary_bytes]))
                merged = encoded[boundary_bytes]
                if (len(ids) <= window or merged[0] == left[0]) and (
                    len(next_ids) <= window or merged[-1] == right[-1]
                ):
                    break
                window *= 2
            ids[-window:] = merged + next_ids[window:]
        return ids

    def _spelling(self, ids: list[int]) -> bytes:
        return b"".join(self._spellings[token] for token in ids)

    def _merged(self, strings: Iterable[bytes]) -> dict[bytes, list[int]]:
        """Map each distinct byte string to its token ids using the recursive merge query."""
        distinct = pa.array(list(dict.fromkeys(strings)), pa.large_binary())
        parts = (
            self._contract(distinct[span])
            for span in bounded_ranges(flatten_bytes(distinct)[1], _ROWS_PER_QUERY)
        )
        return dict(zip(byte_strings(distinct), chain.from_iterable(parts)))

    def _contract(self, words: pa.Array) -> list[list[int]]:
        data, offsets = flatten_bytes(words)
        word = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))
        position = (np.arange(len(data)) - offsets[word]).astype(np.int32)
        token = self._byte_tokens[data]
        next_token = np.roll(token, -1)
        next_token[offsets[1:] - 1] = -1
        symbols = pa.table(
            {
                "word": word,
                "position": position,
                "token": token,
                "following": next_token,
            }
        )
        result = (
            self._database.register("symbols", symbols)
            .execute(_CONTRACT_PAIRS)
            .fetchnumpy()
        )
        tokens = result["token"].tolist()
        return [
            tokens[start:end]
            for start, end in pairwise(
                lengths_to_offsets(np.bincount(result["word"])).tolist()
            )
        ]


def _split_word(word: bytes) -> list[bytes]:
    return [
        word[start : start + PIECE_BYTES] for start in range(0, len(word), PIECE_BYTES)
    ]


def _map_with_codec(
    rows: DataFrame, ranks_path: str, task: Callable, schema: str
) -> DataFrame:
    return rows.mapInArrow(
        partial(task, PerWorker(rows.sparkSession, Codec, read_ranks(ranks_path))),
        schema,
    )


def _encode_task(
    and_decode: bool, codec: PerWorker, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, LOOKUP_BYTES):
        encoded = pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": codec.get().encode(batch["text"])}
        )
        yield (
            encoded.append_column("decoded", codec.get().decode(encoded["ids"]))
            if and_decode
            else encoded
        )


def _decode_task(
    codec: PerWorker, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in bounded_ranges(batch["ids"].offsets.to_numpy(), _ROWS_PER_QUERY):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "decoded": codec.get().decode(batch["ids"][rows]),
                }
            )
