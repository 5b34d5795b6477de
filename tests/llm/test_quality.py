import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundwatch.llm import quality, queries
from fundwatch.llm.boosted_trees import BoostingConfig, Forest, fit_forest
from fundwatch.llm.corpus import read_table
from fundwatch.llm.text_statistics import TextStatistics, compute_statistics
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support.compare import collect_tuples

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    char_counts = [
        len(re.findall(pattern, text or ""))
        for pattern in ("[#*$%&|<>]", "[A-Z]", "[0-9]", "[!?]", "[.,;:]")
    ]
    vocab_stats = len(set(words)), max(Counter(words).values(), default=0)
    line_counts = len(lines), len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        *vocab_stats,
        len(repeated_positions),
        *line_counts,
        *char_counts,
    )


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, label int")


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text("aaA é😀#1!.   \n\n\r\t\xa0", max_size=40),
        min_size=1,
        max_size=6,
    )
)
def test_batched_statistics_match_brute_force(texts):
    assert list(zip(*compute_statistics(pa.array(texts, pa.string())))) == list(
        map(brute_force, texts)
    )


def test_computes_statistics_for_edge_cases_and_preserves_other_columns(spark):
    rows = [*make_edge_case_rows(), *[(5, "a b c a b c")] * 2, (None, "no id")]
    docs = with_colliding_columns(make_corpus_df(spark, rows))
    scored_df = quality.assess_quality(
        docs, quality.fit(docs, make_labels_df(spark, []))
    )
    assert Counter(
        collect_tuples(scored_df, "doc_id", *TextStatistics._fields)
    ) == Counter((n, *brute_force(t)) for n, t in rows)
    assert set(
        collect_tuples(scored_df.selectExpr("score", "kept != base_failed", "label"))
    ) == {(0.5, True, "label")}


def test_rules_reject_text_only_beyond_thresholds(spark):
    def make_repetitive_text(n_unique_words):
        passage = generate_text(1, 15)
        return f"{passage} {' '.join(f'w{i}' for i in range(n_unique_words))} {passage}"

    docs = make_corpus_df(
        spark,
        [
            (1, generate_text(2, 49)),
            (2, generate_text(2, 50)),
            (3, make_repetitive_text(29)),
            (4, make_repetitive_text(30)),
        ],
    )
    forest = quality.fit(docs, make_labels_df(spark, []))
    assert collect_tuples(quality.drop_low_quality(docs, forest), "doc_id") == [
        (2,),
        (4,),
    ]
    assert quality.assess_quality(make_corpus_df(spark, []), forest).collect() == []


def test_forest_detects_low_quality_text_missed_by_rules(spark):
    # The low-quality text is synthetic: prose with a run of symbols after each word.
    rows = [
        (n, generate_text(n, 80, 12).replace(" ", "### " if n % 4 == 0 else " "))
        for n in range(160)
    ]
    docs = with_colliding_columns(make_corpus_df(spark, rows))
    labels = [(n, int(n % 4 > 0)) for n in range(100)] + [
        (0, 1),
        (None, 0),
        (101, None),
        (102, 7),
        (999, 0),
    ]
    forest = quality.fit(docs, make_labels_df(spark, labels))
    filtered_df = quality.drop_low_quality(docs, forest)
    assert filtered_df.columns == docs.columns and collect_tuples(
        filtered_df, "doc_id"
    ) == [(n,) for n in range(160) if n % 4]

    refit_forest = quality.fit(
        make_corpus_df(spark, rows[::-1] + rows[:30], partitions=7),
        make_labels_df(spark, labels * 2),
    )
    assert np.array_equal(refit_forest.value, forest.value)
    one_row_forest = quality.fit(
        docs, make_labels_df(spark, labels), quality.TrainingConfig(max_rows=1)
    )
    assert abs(one_row_forest.bias) <= np.log(2) + 1e-9


@pytest.fixture(scope="module")
def wavy():
    """Return features, non-monotonic labels and a forest with monotonic constraints on the first two features."""
    rng = np.random.default_rng(0)
    features = rng.random((3_000, 3))
    signal = features[:, 0] - features[:, 1] + np.sin(14 * features).sum(axis=1) / 3
    labels = (signal > 0).astype(float)
    return (
        features,
        labels,
        fit_forest(features, labels, [1, -1, 0], BoostingConfig(trees=30)),
    )


def test_scores_are_monotonic_only_in_constrained_features(wavy):
    features, labels, forest = wavy

    def compute_score_deltas(model, column):
        grid = np.repeat(features[:100], 60, axis=0)
        grid[:, column] = np.tile(np.linspace(-1, 2, 60), 100)
        return np.diff(model.probabilities(grid).reshape(100, 60))

    assert (
        compute_score_deltas(forest, 0).min() >= -1e-12
        and compute_score_deltas(forest, 1).max() <= 1e-12
    )
    assert (
        compute_score_deltas(forest, 2).min()
        < -0.05
        < 0.05
        < compute_score_deltas(forest, 2).max()
    )
    assert (
        compute_score_deltas(
            fit_forest(features, labels, [0, 0, 0], BoostingConfig(trees=30)), 0
        ).min()
        < -0.05
    )
    assert np.mean((forest.probabilities(features) > 0.5) == labels) > 0.8


def test_vectorised_scoring_matches_tree_traversal(wavy):
    features, _, forest = wavy
    tree_size = 2 ** (forest.depth + 1) - 1

    def predict_tree(row, root, node=0):
        if node >= tree_size // 2:
            return forest.value[root + node]
        return predict_tree(
            row,
            root,
            2 * node
            + 1
            + (row[forest.feature[root + node]] > forest.threshold[root + node]),
        )

    margins = [
        forest.bias
        + sum(predict_tree(row, root) for root in range(0, 30 * tree_size, tree_size))
        for row in features[:50]
    ]
    assert forest.probabilities(features[:50]) == pytest.approx(
        1 / (1 + np.exp(-np.array(margins)))
    )


def test_feature_attributions_match_tree_traversal_and_reconstruct_score(wavy):
    features, _, forest = wavy
    tree_size = 2 ** (forest.depth + 1) - 1
    expected = np.zeros((20, 3))

    def get_max_leaf_value(root, node):
        if node >= tree_size // 2:
            return forest.value[root + node]
        return max(
            get_max_leaf_value(root, 2 * node + branch)
            for branch in ((1, 2) if forest.threshold[root + node] < np.inf else (1,))
        )

    for row, attributions in zip(features, expected):
        for root in range(0, 30 * tree_size, tree_size):
            node = 0
            while node < tree_size // 2:
                feature = forest.feature[root + node]
                child = 2 * node + 1 + (row[feature] > forest.threshold[root + node])
                attributions[feature] += get_max_leaf_value(
                    root, node
                ) - get_max_leaf_value(root, child)
                node = child
    assert forest.shortfalls(features[:20]) == pytest.approx(expected)
    margins = (
        forest.bias
        + sum(
            get_max_leaf_value(root, 0) for root in range(0, 30 * tree_size, tree_size)
        )
        - expected.sum(axis=1)
    )
    assert forest.probabilities(features[:20]) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )


def test_drop_reason_is_failed_rule_or_feature_with_largest_penalty(spark):
    digits_idx, capitals_idx = (
        list(quality.FEATURES).index(name) for name in ("digits", "capitals")
    )
    nodes = (
        [digits_idx, 0, 0, capitals_idx, 0, 0],
        [0.2, 0, 0, 0.2, 0, 0],
        [0.0, 1, -3, 0, 1, -5],
    )
    clean_text = generate_text(1, 80)
    numeric_text = " ".join(map(str, range(10_000, 10_080)))
    texts = [
        clean_text,
        None,
        "the same again " * 40,
        numeric_text,
        clean_text.upper(),
        f"{clean_text.upper()} {numeric_text}",
    ]
    docs = make_corpus_df(spark, list(enumerate(texts))).selectExpr(
        "*", "'own' AS reason"
    )
    scored_df = quality.assess_quality(docs, Forest(0.0, 1, *map(np.array, nodes)))
    reasons = [None, "too_short", "too_repetitive", "digits", "capitals", "capitals"]
    assert collect_tuples(scored_df, "doc_id", "reason", "kept") == [
        (n, reason, reason is None) for n, reason in enumerate(reasons)
    ]


def test_classifies_held_out_documents_accurately(spark, folders):
    scored_df = queries.quality_verdicts(spark, folders["large"])
    assert "Exchange" not in scored_df._jdf.queryExecution().executedPlan().toString()
    held_out_rows = (
        scored_df.join(read_table(spark, folders["large"], "labels"), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert (
        np.mean(
            [row.kept for row in held_out_rows if row.quality and not row.base_failed]
        )
        >= 0.99
    )
    assert np.mean([row.kept for row in held_out_rows if not row.quality]) <= 0.05


def test_config_rejects_unknown_features():
    with pytest.raises(ValueError, match="unknown features: length"):
        quality.TrainingConfig(directions={"length": 1})
