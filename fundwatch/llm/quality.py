"""Quality filtering with two heuristic rules and gradient-boosted trees over document-level text statistics.

Low-quality signals have monotonic constraints: more symbols, capitals or repetition can never raise a score, even in
combinations absent from the training data. The model is a few small arrays, so scoring is one scan with no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)

from fundwatch.llm.boosted_trees import BoostingConfig, Forest, fit_forest
from fundwatch.llm.corpus import doc_id, text_or_empty
from fundwatch.llm.tasks import text_udf
from fundwatch.llm.text_statistics import TextStatistics, compute_statistics

# Feature name -> (numerator, denominator). Ratios rather than raw counts keep text length from driving the score.
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "top_word": ("n_top_word", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "exclamations": ("n_exclamations", "n_words"),
    "stops": ("n_stops", "n_words"),
}
LOW_QUALITY_FEATURES = (
    "top_word",
    "repeated_words",
    "repeated_lines",
    "symbols",
    "capitals",
    "digits",
    "exclamations",
)
MAX_SAMPLE_ROWS = 1_000_000
_COUNTS_SCHEMA = ", ".join(f"{name} long" for name in TextStatistics._fields)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet: minimum word count, maximum percentage of repeated words and minimum score."""

    min_words: int = 50
    max_repeated_pct: int = 50
    min_score: float = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limit, monotonic constraints and boosting hyperparameters.

    Above `max_rows` labelled documents, those with the smallest id hashes are sampled. `directions` maps names in
    `FEATURES` to a monotonic constraint on the score: -1 for non-increasing and 1 for non-decreasing.
    """

    max_rows: int = 50_000
    directions: Mapping[str, int] = field(
        default_factory=lambda: dict.fromkeys(LOW_QUALITY_FEATURES, -1)
    )
    boosting: BoostingConfig = BoostingConfig()

    def __post_init__(self):
        if not 0 <= self.max_rows <= MAX_SAMPLE_ROWS:
            raise ValueError(
                f"max_rows must be at most {MAX_SAMPLE_ROWS}, since the sample's ids are broadcast"
            )
        if unknown := sorted(set(self.directions) - set(FEATURES)):
            raise ValueError(f"unknown features: {', '.join(unknown)}")


def fit(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> Forest:
    """Train the quality model. `labels` has (doc_id, label) rows, where 1 is high quality and 0 is low quality.

    Executors compute statistics for the sampled texts, and only those are collected to the driver. Other label
    values and null ids are ignored, conflicting labels resolve to 0, and duplicate rows count once. With no labels,
    every score is 0.5, so only the rules decide what is kept.
    """
    label = col("label").try_cast("double")
    sample_order = [xxhash64("doc_id"), "doc_id"]
    labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(doc_id())
        .agg(F.min(label).alias("label"))
        .dropna()
    )
    sampled_labels = broadcast(labels.orderBy(*sample_order).limit(training.max_rows))
    counts = text_udf(_counts, _COUNTS_SCHEMA)(make_valid_utf8("text")).alias("counts")
    doc_stats = (
        docs.select(doc_id(), text_or_empty())
        .join(sampled_labels, "doc_id")
        .select("doc_id", "label", counts)
    )
    distinct_stats = doc_stats.select("doc_id", "label", "counts.*").distinct()
    sample = (
        distinct_stats.orderBy(*sample_order, *TextStatistics._fields)
        .limit(training.max_rows)
        .toArrow()
    )

    statistics = TextStatistics(
        *(sample[name].to_numpy() for name in TextStatistics._fields)
    )
    constraints = [training.directions.get(name, 0) for name in FEATURES]
    forest = fit_forest(
        compute_features(statistics),
        sample["label"].to_numpy(),
        constraints,
        training.boosting,
    )
    return replace(forest, feature_names=tuple(FEATURES))


def assess_quality(
    docs: DataFrame, forest: Forest, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the `TextStatistics` columns, the model `score`, `base_failed` (failed a rule), `kept` and `reason`.

    For a rejected row, `reason` is "too_short" or "too_repetitive" if a rule failed. Otherwise it names the feature
    in `FEATURES` that lowered the score the most, or is "low_score" if none lowered it.

    A null or empty text has no words, so it fails. Rows are scored independently, including duplicates. Input columns
    pass through unless an added column has the same name. A task needs about 30 times its longest text in memory.
    """
    return docs.withColumns(_build_quality_columns(forest, rules))


def drop_low_quality(
    docs: DataFrame, forest: Forest, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `assess_quality` marks as kept, with their original columns unchanged."""
    return docs.filter(_build_quality_columns(forest, rules)["kept"])


def compute_features(statistics: TextStatistics) -> np.ndarray:
    """Compute the `FEATURES` matrix with one row per text. A ratio with a zero denominator is zero."""
    counts = statistics._asdict()
    return np.column_stack(
        [
            counts[numer] / np.maximum(counts[denom], 1)
            for numer, denom in FEATURES.values()
        ]
    )


def _build_quality_columns(forest: Forest, rules: QualityRules) -> dict[str, Column]:
    if forest.feature_names not in ((), tuple(FEATURES)):
        raise ValueError(
            f"the forest was grown on other features: {', '.join(forest.feature_names)}"
        )
    score_udf = text_udf(
        partial(_score_texts, forest, rules.min_score),
        f"{_COUNTS_SCHEMA}, score double, weakest string",
    )
    metrics = score_udf(make_valid_utf8(text_or_empty()))
    n_words = metrics["n_words"]
    n_repeated = metrics["n_repeat_words"]
    is_short = n_words < rules.min_words
    is_repetitive = 100 * n_repeated > rules.max_repeated_pct * n_words
    reason = (
        when(is_short, "too_short")
        .when(is_repetitive, "too_repetitive")
        .when(
            metrics["score"] < rules.min_score,
            coalesce(metrics["weakest"], lit("low_score")),
        )
    )
    status_columns = {
        "base_failed": is_short | is_repetitive,
        "kept": reason.isNull(),
        "reason": reason,
    }
    return {
        name: metrics[name] for name in (*TextStatistics._fields, "score")
    } | status_columns


def _counts(texts: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(compute_statistics(texts), TextStatistics._fields)


def _score_texts(forest: Forest, min_score: float, texts: pa.Array) -> pa.Array:
    statistics = compute_statistics(texts)
    features = compute_features(statistics)
    scores = forest.probabilities(features)
    penalties = np.zeros(features.shape)
    penalties[scores < min_score] = forest.shortfalls(features[scores < min_score])
    weakest = pa.array(list(FEATURES)).take(
        pa.array(penalties.argmax(axis=1), mask=~penalties.any(axis=1))
    )
    return pa.StructArray.from_arrays(
        [*statistics, scores, weakest], [*TextStatistics._fields, "score", "weakest"]
    )
