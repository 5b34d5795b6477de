from collections import Counter
from itertools import product
from random import Random

import pytest

from fundwatch.llm import queries
from fundwatch.llm.spelling import SpellingConfig, group_variants, extract_words
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    with_colliding_columns,
)
from tests.support.compare import collect_tuples


def is_near(word: str, other: str) -> bool:
    shorter, longer = sorted([word, other], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    mismatch_pos = next(
        (pos for pos, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return longer[:mismatch_pos] + longer[mismatch_pos + 1 :] == shorter


def brute_force_variant_groups(words, config: SpellingConfig) -> list[tuple]:
    counts = Counter(word for word in words if word and len(word) >= config.min_length)
    counts = {word: n for word, n in counts.items() if n >= config.min_count}
    neighbours = {
        word: [other for other in counts if is_near(word, other)] for word in counts
    }
    top_neighbours = {
        word: min(neighbours[word], key=lambda other: (-counts[other], other))
        for word in neighbours
        if neighbours[word]
    }
    corrections = {
        word: candidate
        for word, candidate in top_neighbours.items()
        if counts[candidate] >= config.dominance * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    )


def run_group_variants(spark, words, config=SpellingConfig()):
    words_df = make_corpus_df(spark, list(enumerate(words))).withColumnRenamed(
        "text", "word"
    )
    return collect_tuples(
        group_variants(
            with_colliding_columns(words_df).selectExpr("*", "1 AS n", "2 AS near"),
            config,
        )
    )


@pytest.mark.parametrize("symbols", [1, 3, 8])
def test_matches_brute_force_for_any_reduced_alphabet_size(spark, symbols):
    rng = Random(symbols)
    short_words = [
        "".join(letters)
        for length in (1, 2, 3)
        for letters in product("aié", repeat=length)
    ]
    random_words = [
        "".join(rng.choices("aaaiiqé😀 ", k=rng.randint(4, 8))) for _ in range(700)
    ]
    words = [
        word
        for word in short_words + random_words
        for _ in range(rng.choice([1, 1, 2, 3, 7, 25]))
    ]
    config = SpellingConfig(min_length=1, min_count=1, dominance=3, symbols=symbols)
    expected = brute_force_variant_groups(words, config)
    assert any(
        correction and correction != root for _, correction, root, *_ in expected
    )
    assert run_group_variants(spark, words, config) == expected


def test_corrections_rank_by_frequency_break_ties_and_resolve_chains(spark):
    counts = {
        "stationary": 2_000,
        "stationery": 200,
        "statonery": 20,
        "statonry": 2,
        "statonrx": 1,
        "tatonry": 3,
    }
    counts |= {
        "bonjourà": 20,
        "bonjourz": 20,
        "bonjour": 2,
        "bonjou": 900,
        "unrelated": 2,
        "swapped": 50,
        "swappde": 2,
    }
    assert run_group_variants(
        spark, [*Counter(counts).elements(), None, None, "", ""]
    ) == [
        ("bonjour", "bonjourz", "bonjourz", 2, 2, 20),
        ("bonjourz", None, "bonjourz", 20, 2, None),
        ("bonjourà", None, "bonjourà", 20, 2, None),
        ("stationary", None, "stationary", 2_000, 1, None),
        ("stationery", "stationary", "stationary", 200, 2, 2_000),
        ("statonery", "stationery", "stationary", 20, 2, 200),
        ("statonry", "statonery", "stationary", 2, 2, 20),
        ("swappde", None, "swappde", 2, 0, None),
        ("swapped", None, "swapped", 50, 0, None),
        ("tatonry", None, "tatonry", 3, 1, None),
        ("unrelated", None, "unrelated", 2, 0, None),
    ]


def test_compares_very_long_words_without_truncation(spark):
    long_word = "".join(Random(1).choices("abcdefgh", k=60_000))
    words = [long_word] * 20 + [
        long_word[:-1],
        long_word[1:],
        f"{long_word[:30_000]}é{long_word[30_000:]}",
        f"x{long_word[1:-1]}x",
    ] * 2
    assert run_group_variants(spark, words) == brute_force_variant_groups(
        words, SpellingConfig()
    )


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    rows = [
        (1, "ÉCOLE's Straße×Two ĀB 12ab"),
        (None, "No id"),
        (2, None),
        (3, ""),
        *[(4, "Again")] * 2,
    ]
    expected = [
        (1, "ab"),
        (1, "straße×two"),
        (1, "École"),
        (4, "again"),
        (4, "again"),
        (None, "id"),
        (None, "no"),
    ]
    assert (
        collect_tuples(
            extract_words(
                with_colliding_columns(make_corpus_df(spark, rows)), min_length=2
            )
        )
        == expected
    )


def test_handles_edge_case_and_empty_corpora(spark, tmp_path):
    typo_rows = [(1, "Tomorrow " * 20 + "tomorow tomorow")]
    make_corpus_df(spark, make_edge_case_rows() + typo_rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = queries.word_forms(spark, str(tmp_path)).filter("word LIKE 'tomor%'")
    assert collect_tuples(result, "word", "root") == [
        ("tomorow", "tomorrow"),
        ("tomorrow", "tomorrow"),
    ]
    assert run_group_variants(spark, []) == []


def test_dominance_must_exceed_one_to_prevent_cycles():
    with pytest.raises(ValueError, match="dominance"):
        SpellingConfig(dominance=1)
