from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fundwatch.llm import byte_bpe
from fundwatch.llm.byte_bpe import SPLIT_PATTERN, Codec, read_ranks
from fundwatch.llm.token_cache import TOKEN_IDS, TokenCache, tokenizer_file
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support.compare import collect_tuples

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　aAeé'12.,«“日😀́",
    "'s",
    "'ll",
    "the",
    "aaaa",
    "  ",
    "ab" * 40,
]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_file(RANKS_FILE))


@pytest.fixture(scope="module")
def codec(ranks):
    return Codec(ranks)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=12,
    )
)
def test_token_ids_match_tiktoken_and_round_trip(codec, library, texts):
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("length", [5, 63, 65, 1_001])
def test_merges_leftmost_lowest_rank_pair_first(length):
    codec = Codec(
        {bytes([byte]): byte for byte in range(256)}
        | {b"bc": 256, b"aa": 257, b"ab": 258}
    )
    assert codec.encode(pa.array(["a" * length, "abc"])).to_pylist() == [
        [257] * (length // 2) + [97],
        [97, 256],
    ]


@pytest.mark.parametrize("piece_bytes", [1, 5, 64])
def test_long_pretokens_match_tiktoken_for_any_chunk_size(
    ranks, library, monkeypatch, piece_bytes
):
    monkeypatch.setattr(byte_bpe, "PIECE_BYTES", piece_bytes)
    rng = Random(piece_bytes)
    length = 20 * piece_bytes
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ("日本語のテキスト空白", "etaoinsh", "01", "=-")
    ]
    texts += [f" {char * length}" for char in "a=0"]
    assert Codec(ranks).encode(pa.array(texts)).to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]


def test_full_cache_evicts_entries_without_corrupting_results():
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([list(word) for word in words.to_pylist()], TOKEN_IDS)

    cache = TokenCache(encode_words, max_bytes=3_000)
    for text in [generate_text(seed % 5, 40) for seed in range(10)] + [
        "zz yy yy yy"
    ] * 2:
        assert cache.encode_texts(pa.array([text, ""])).to_pylist() == [
            list(text.encode()),
            [],
        ]
    assert cache_misses.count(b" yy") == 1 and len(cache_misses) > len(
        set(cache_misses)
    )


def test_edge_case_texts_round_trip(spark, library):
    rows = [*make_edge_case_rows(), (7, "twice"), (7, "twice"), (8, "x" * 50_000)]
    result_df = byte_bpe.round_trip(
        with_colliding_columns(make_corpus_df(spark, rows)), tokenizer_file(RANKS_FILE)
    )
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert collect_tuples(result_df) == sorted(expected)


def test_invalid_utf8_bytes_round_trip(spark):
    # The text is deliberately invalid UTF-8.
    docs = spark.sql("SELECT NULL AS doc_id, CAST(X'61FF20C362' AS STRING) AS text")
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(docs, tokenizer_file(RANKS_FILE)), tokenizer_file(RANKS_FILE)
    )
    assert collect_tuples(decoded_df) == [(None, b"a\xff \xc3b")]


def test_unknown_ids_decode_to_null(spark, ranks):
    rows = [(1, None), (2, [ranks[b"a"], 99_999]), (3, [None]), (4, [ranks[b"a"]])]
    decoded_df = byte_bpe.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"),
        tokenizer_file(RANKS_FILE),
    )
    assert collect_tuples(decoded_df) == [(1, b""), (2, None), (3, None), (4, b"a")]


def test_empty_input_returns_no_rows(spark):
    assert (
        byte_bpe.round_trip(
            make_corpus_df(spark, []), tokenizer_file(RANKS_FILE)
        ).collect()
        == []
    )


@pytest.mark.parametrize(("kind", "member"), [(r"\p{L}", "a"), (r"\p{N}", "1")])
def test_unicode_letter_and_number_classes_match_tiktoken(kind, member):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=byte_ranks, special_tokens={}
    )
    expected = bytes(reference_encoding.encode_ordinary(all_chars)).decode()
    matches = byte_bpe.split("".join(f"\n{member}{char}" for char in all_chars))
    assert "".join(match[1:] for match in matches if match[0] == member) == expected


def test_recent_unicode_characters_match_tiktoken(codec, library):
    texts = ["࢏'s", "x\U000323b0\U000323b1y '౜'re", "1\U00011de02."]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]
