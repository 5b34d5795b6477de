import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from fundwatch.llm import toxicity
from fundwatch.llm.toxicity import FeatureConfig, FtrlLearner, Model, TrainingConfig
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)

# Synthetic insults for testing. "grub" followed by "snark" is toxic only with exactly one word between them.
INSULTS = ["blorp", "Fnord!", "grub {} snark"]
HARMLESS = ["grub {}", "{} snark", "snark {} grub"]


def example(doc_id):
    words = generate_text(doc_id, 30).split()
    phrase = (INSULTS if doc_id % 4 == 0 else HARMLESS)[doc_id % 3].format(words.pop())
    words.insert(random.Random(doc_id).randrange(30), phrase)
    return doc_id, " ".join(words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(1_200)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 0),
    ]
    docs = with_colliding_columns(
        make_corpus_df(spark, [example(doc_id) for doc_id in range(1_200)])
    )
    return toxicity.fit(
        docs,
        make_labels_df(spark, labels),
        training=TrainingConfig(max_rows=1_000, shard_bytes=30_000),
    )


def test_two_ftrl_steps_match_hand_computed_weights():
    first_step_weights = np.array([0.25, 0.5]) / 1.5
    gradient = 1 / (1 + math.exp(-first_step_weights.sum())) - 1
    gradient_norm = math.sqrt(0.25 + gradient**2)
    weight, intercept = (
        0.5 - gradient + (gradient_norm - 0.5) * first_step_weights - [0.25, 0]
    ) / (1 + gradient_norm)
    learner = FtrlLearner(
        np.zeros((2, 3), np.float32), TrainingConfig(alpha=1, beta=1, l1=0.25, l2=0)
    )
    for _ in range(2):
        learner.step(np.array([0, 2]), np.array([1, 1]), 1.0)
    assert learner.weights == pytest.approx([weight, 0, intercept], rel=1e-5)


@pytest.mark.parametrize(("bar", "weight"), [(0.5, -0.25), (math.inf, 0)])
def test_weight_becomes_negative_only_beyond_l1_negative_threshold(bar, weight):
    learner = FtrlLearner(
        np.zeros((2, 2), np.float32), TrainingConfig(l1_negative=bar, l2=0)
    )
    learner.step(np.array([0, 1]), np.array([4, 1]), 0.0)
    assert learner.weights[0] == weight


def reference_features(text: str) -> list[list[tuple | None]]:
    """Return each word's 4- and 6-byte prefixes, its unigram, and its skip-grams with each of the next three words."""
    words = re.findall(r"[^\W_]+", text.lower())
    return [
        [(4, word.encode()[:4]), (6, word.encode()[:6]), (0, word)]
        + [
            (gap, word, words[pos + gap]) if pos + gap < len(words) else None
            for gap in (1, 2, 3)
        ]
        for pos, word in enumerate(words)
    ]


def test_features_and_scores_match_reference(spark):
    config = FeatureConfig(hash_bits=24, window_words=8)
    rng = random.Random(0)
    vocabulary = ["Blorp,", "blorping", "blorpings", "é", "ÉCOLE", "x1", "a_b", "“so”"]
    texts = [
        " ".join(rng.choices(vocabulary, k=length))
        for length in (0, 1, 3, 7, 8, 9, 13, 40)
    ]
    raw_features = [
        feature
        for text in texts
        for word_features in reference_features(text)
        for feature in word_features
    ]
    pairs = set(
        zip(
            raw_features,
            toxicity.hash_features(config, pa.array(texts))[0].ravel().tolist(),
        )
    )
    feature_index = dict(pairs)
    assert (
        len(pairs) == len(feature_index) == len(set(feature_index.values()))
        and feature_index.pop(None) == 0
    )

    weights = {
        feature: rng.uniform(-0.5, 0.5)
        for feature in sorted(feature_index, key=feature_index.get)
    }
    model = Model(
        config,
        -1.0,
        np.array([*map(feature_index.get, weights)]),
        np.array([*weights.values()]),
    )
    for row in toxicity.with_scores(
        make_corpus_df(spark, list(enumerate(texts))), model
    ).collect():
        doc_features = reference_features(row.text)
        windows = [
            Counter(filter(None, sum(doc_features[start : start + 8], [])))
            for start in range(0, max(len(doc_features) - 4, 1), 4)
        ]
        margin = max(
            sum(weights[feature] * math.sqrt(n) for feature, n in window.items())
            for window in windows
        )
        assert row.score == pytest.approx(
            1 / (1 + math.exp(1 - margin) * math.sqrt(len(windows))), rel=1e-5
        )


def test_deduplicates_training_rows(spark):
    rows = [example(doc_id) for doc_id in range(40)]
    labels = make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(40)])
    config = TrainingConfig(epochs=1)
    baseline_model, duplicates_model = (
        toxicity.fit(make_corpus_df(spark, train_rows), labels, training=config)
        for train_rows in (rows, rows + rows[:9])
    )
    assert baseline_model.intercept == duplicates_model.intercept


def test_sparse_model_classifies_held_out_documents_accurately(spark, model):
    scored = toxicity.with_scores(
        make_corpus_df(spark, [example(doc_id) for doc_id in range(2_000, 2_400)]),
        model,
    ).collect()
    assert sum((row.score >= 0.5) == (row.doc_id % 4 == 0) for row in scored) >= 396
    assert len(model.weights) < 200


def test_score_uses_full_text_and_ignores_ids_and_adjacent_rows(spark, model):
    trailing_insult_text = "x y z " * 300_000 + "“BLORP”"
    rows = [
        *make_edge_case_rows()[:-1],
        (1, trailing_insult_text),
        (2, "grub"),
        (3, "ka snark"),
        (None, "blorp"),
        (4, "blorp"),
        (4, "blorp"),
    ]
    docs = with_colliding_columns(make_corpus_df(spark, rows, 1).orderBy("doc_id"))
    scores = {
        row.doc_id: row.score for row in toxicity.with_scores(docs, model).collect()
    }
    assert scores[1] == scores[4] == scores[None] > 0.5
    assert (
        scores[1_000]
        == scores[1_001]
        == pytest.approx(1 / (1 + math.exp(-model.intercept)))
    )
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes and {
        row.doc_id for row in filtered_df.collect()
    } == scores.keys() - {1, 4, None}


def test_score_increases_with_term_frequency(spark, model):
    scaled_model = replace(model, weights=model.weights / 20)
    docs = make_corpus_df(spark, [(count, "blorp " * count) for count in (20, 40, 300)])
    low_score, mid_score, high_score = (
        row.score
        for row in toxicity.with_scores(docs, scaled_model).orderBy("doc_id").collect()
    )
    assert low_score < mid_score < high_score


def test_detects_insult_across_window_boundaries(spark, model):
    positions = [
        boundary + offset
        for boundary in (256, 512, 768, 1_024)
        for offset in range(-3, 1)
    ]
    docs = make_corpus_df(
        spark,
        [
            (pos, f"{'x ' * pos}grub x snark{' x' * (1_024 - pos)}")
            for pos in [0, *positions]
        ],
    )
    assert toxicity.drop_toxic(docs, model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_keeps_all_rows_when_trained_without_toxic_examples(spark, labels):
    docs = make_corpus_df(spark, [(1, "blorp"), (2, None)])
    assert (
        toxicity.drop_toxic(
            docs, toxicity.fit(docs, make_labels_df(spark, labels))
        ).count()
        == 2
    )


def test_empty_input_returns_no_rows(spark, model):
    assert toxicity.with_scores(make_corpus_df(spark, []), model).collect() == []
