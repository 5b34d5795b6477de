import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from fundwatch.llm.packing import (
    OpenWindows,
    PackingConfig,
    Piece,
    assemble_sequences,
    pack_documents,
)
from fundwatch.llm.token_cache import tokenizer_file
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support.compare import collect_tuples

WORD_BPE = "word_bpe_49k.json"


def make_pieces(*lengths):
    return [
        Piece(doc_id, length, 0, memoryview(bytes(4 * length)))
        for doc_id, length in enumerate(lengths)
    ]


def get_piece_lengths(sequences):
    return [[piece.length for piece in sequence] for sequence in sequences]


def test_uses_best_fit_and_emits_fullest_window():
    windows = OpenWindows(PackingConfig(capacity=10, open_windows=2, max_padding=10))
    assert get_piece_lengths(windows.fill(make_pieces(5, 7, 2, 6, 5, 23))) == [
        [7, 2],
        [5, 5],
        [10],
        [10],
    ]
    assert get_piece_lengths([windows.leftovers()]) == [[6, 3]]


def test_splits_document_to_avoid_exceeding_max_padding():
    windows = OpenWindows(PackingConfig(capacity=10, open_windows=1, max_padding=1))
    assert get_piece_lengths(windows.fill(make_pieces(6, 6, 7, 6))) == [[6, 4], [2, 7]]


def test_cached_word_token_ids_match_full_text_encoding(spark):
    rng = random.Random(5)
    fragments = [
        *" \n\t\x1c\x85\xa0\u3000aAJΣé'1.,!?«日\u0301\u030c\u0338=",
        "'s",
        "the",
        "<|endoftext|>",
        ". ",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 20)))
        for doc_id in range(5_000)
    ]
    no_split_config = PackingConfig(capacity=100, max_padding=100)
    pieces = pack_documents(
        make_corpus_df(spark, rows), tokenizer_file(WORD_BPE), 2, no_split_config
    )
    encode = Tokenizer.from_file(tokenizer_file(WORD_BPE)).encode
    expected = [
        (doc_id, np.array([*encode(text).ids, 2], "<u4").tobytes())
        for doc_id, text in rows
    ]
    assert collect_tuples(pieces, "doc_id", "payload") == expected


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_packs_each_token_once_into_full_contiguous_sequences(spark, name):
    rng = random.Random(3)
    rows = [
        (doc_id, generate_text(doc_id, rng.randint(1, 200), 30))
        for doc_id in range(300)
    ] + make_edge_case_rows()
    config = PackingConfig(capacity=256, open_windows=4, max_padding=4, merged_tasks=3)
    pieces = pack_documents(
        make_corpus_df(spark, rows, 5), tokenizer_file(name), 2, config
    ).collect()

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokens_by_doc = defaultdict(list)
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(tokens_by_doc[piece.doc_id])
            and 4 * piece.length == len(piece.payload) > 0
        )
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.payload, "<u4").tolist()
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    expected = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in rows
    }
    assert tokens_by_doc == expected
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)

    sizes = []
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1]))
        sizes.append(sum(lengths))
    assert max(sizes) == 256 and sum(size < 252 for size in sizes) <= 2


@pytest.mark.parametrize(
    ("rows", "expected"), [(3, [2, 2, 2, 9, 9, 9, 9, 9]), (4, [2, 2, 2, 2])]
)
def test_pads_sequences_unless_length_is_power_of_two(spark, rows, expected):
    docs = with_colliding_columns(
        make_corpus_df(spark, [(1, None), (1, None), (None, ""), (2, " ")][:rows])
    )
    config = PackingConfig(capacity=8)
    sequences = assemble_sequences(
        pack_documents(docs, tokenizer_file(WORD_BPE), 2, config), 9, config
    )
    ids = np.array(expected, "<u4").tobytes()
    assert collect_tuples(sequences, "n_tokens", "offsets", "ids") == [
        (rows, [*range(rows)], ids)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(make_corpus_df(spark, []), tokenizer_file(WORD_BPE), 2).collect()
        == []
    )
