"""Toxicity scoring with logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-Proximal (McMahan et al., KDD 2013), which uses per-coordinate learning rates. The L1
penalty keeps most weights at exactly zero, so the model is small enough to broadcast and scoring needs no shuffle.

Training and scoring both use a text's highest-scoring word window, so surrounding benign text barely dilutes the score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)

from fundwatch.llm.corpus import doc_id, text_or_empty
from fundwatch.llm.tasks import (
    PerWorker,
    bounded_ranges,
    lengths_to_offsets,
    release_memory,
    text_udf,
)
from fundwatch.llm.words import GOLDEN_GAMMA, tokenize, mix64
from fundwatch.sources.scratch import scratch_scope, materialize_with_metrics

_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pN\pM]+"
_MAX_BROADCAST_LABELS = 1_000_000
_HASHED_BYTES = 1 << 18


@dataclass(frozen=True)
class FeatureConfig:
    """Settings for hashing features into 2 ** `hash_bits` coordinates. A feature's value is the square root of its count.

    Words are lowercased runs of letters and digits. Features include n-grams of up to `longest_ngram` words and
    skip-grams of two words with up to `longest_skip` words between them. Each word also contributes stems, its
    prefixes of `stem_bytes` bytes, so the model generalises to inflections that are missing from the labelled data.
    Every occurrence is counted. A text is scored in windows of `window_words`, which overlap by half and cover all of it.

    More windows make a high score by chance more likely. To compensate, the top window's odds are divided by
    n ** `length_discount`, where n is the number of windows containing a feature with a nonzero weight.
    """

    hash_bits: int = 22
    longest_ngram: int = 2
    longest_skip: int = 2
    stem_bytes: tuple[int, ...] = (4, 6)
    window_words: int = 128
    length_discount: float = 0.5

    def __post_init__(self):
        if not 1 <= self.hash_bits <= 24:
            raise ValueError(
                "hash_bits must lie between 1 and 24, so that the weights can be broadcast"
            )
        if self.window_words < 2 or self.window_words % 2:
            raise ValueError(
                "window_words must be even and positive, so that windows can overlap by half"
            )

    @property
    def size(self) -> int:
        """Number of coordinates. The first is reserved for padding (no feature), and the last is the intercept."""
        return (1 << self.hash_bits) + 2


@dataclass(frozen=True)
class TrainingConfig:
    """FTRL hyperparameters and training data limits.

    More than `max_rows` labelled rows are downsampled to about that many by a hash of their id. The sample is
    partitioned into shards of about `shard_bytes` of text. In each epoch, every shard starts from the same accumulators
    and the resulting deltas are summed, so the L1 threshold applies to the combined gradients of all shards.

    `l1_negative` is the L1 threshold for negative weights; at infinity, benign words cannot offset toxic
    ones. Examples with a prediction error below `tolerance` trigger no update, which keeps the deltas sparse.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 9.0
    l1_negative: float = math.inf
    l2: float = 0.1
    tolerance: float = 0.02
    epochs: int = 8
    max_rows: int = 40_000
    shard_bytes: int = 16 << 20


class FtrlLearner:
    """FTRL-Proximal optimiser. `sums` holds the per-coordinate accumulators z and n, from which `weights` are derived.

    When training on one of several shards, each update is scaled by `pace` to account for the other shards. Otherwise
    every shard would correct the same error in full, and the sum of their deltas would overshoot.
    """

    def __init__(
        self, accumulators: np.ndarray, training: TrainingConfig, pace: int = 1
    ):
        self.sums = accumulators
        self._training = training
        self._pace = pace
        self.weights = np.zeros(accumulators.shape[1], np.float32)
        self._weigh(
            np.append(
                np.flatnonzero(accumulators[1, :-1] > 0), accumulators.shape[1] - 1
            )
        )

    def step(
        self,
        coordinates: np.ndarray,
        counts: np.ndarray,
        label: float,
        discount: float = 0.0,
    ) -> None:
        """Train on one example, subtracting `discount` from its margin. `coordinates` must be distinct, intercept last."""
        values = np.sqrt(counts, dtype=np.float32)
        weights = self.weights[coordinates]
        error = float(_sigmoid((weights * values).sum() - discount)) - label
        if abs(error) >= self._training.tolerance:
            z, n = self.sums[:, coordinates]
            new_n = n + self._pace * (error * values) ** 2
            sigma = (np.sqrt(new_n) - np.sqrt(n)) / self._training.alpha
            self.sums[:, coordinates] = (
                z + self._pace * error * values - sigma * weights,
                new_n,
            )
            self._weigh(coordinates)

    def _weigh(self, coordinates: np.ndarray) -> None:
        """Recompute the weights at `coordinates`. The last is the intercept, which is exempt from the L1 penalty."""
        (z, n), training = self.sums[:, coordinates], self._training
        thresholded = z.clip(-training.l1, training.l1_negative) - z
        thresholded[-1] = -z[-1]
        self.weights[coordinates] = thresholded / (
            (training.beta + np.sqrt(n)) / training.alpha + training.l2
        )


@dataclass(frozen=True)
class Model:
    """A sparse logistic regression model: the intercept, and the nonzero weights with their coordinates."""

    features: FeatureConfig
    intercept: float
    coordinates: np.ndarray
    weights: np.ndarray

    def probability(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that a text is toxic. Null and empty texts are scored from the intercept alone.

        The result is based on the highest-scoring window. A task needs memory of roughly 50 times its longest text.
        """
        table = PerWorker(
            spark, partial(_to_dense, self.features), (self.coordinates, self.weights)
        )
        return text_udf(
            partial(_predict_probabilities, self.features, self.intercept, table),
            "double",
        )(_to_valid_utf8(text))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    features: FeatureConfig = FeatureConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> Model:
    """Train a model on the documents that have a (doc_id, label) row in `labels`, where 1 is toxic and 0 is not.

    Other labels and null ids are skipped, a document with both labels counts as toxic, and duplicate rows count
    once. If there are no toxic examples, the model classifies every text as non-toxic.
    """
    label = col("label").try_cast("double")
    labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(doc_id())
        .agg(F.max(label).alias("label"))
    )
    sampled_labels = labels.filter(
        pmod(xxhash64("doc_id"), max(labels.count(), 1)) < training.max_rows
    )
    sampled_labels = (
        broadcast(sampled_labels)
        if training.max_rows <= _MAX_BROADCAST_LABELS
        else sampled_labels
    )
    with scratch_scope():
        sample, metrics = materialize_with_metrics(
            docs.select(doc_id(), _to_valid_utf8(col("text")).alias("text"))
            .join(sampled_labels, "doc_id")
            .distinct(),
            rows=count("*"),
            toxic=F.sum("label"),
            size=F.sum(octet_length("text")),
        )
        if not metrics["toxic"]:
            return Model(
                features,
                -math.log(metrics["rows"] + 2),
                np.empty(0, np.int64),
                np.empty(0),
            )
        weights = _train_weights(
            sample, metrics["size"] // training.shard_bytes + 1, features, training
        )
    nonzero = np.flatnonzero(weights[:-1])
    return Model(features, float(weights[-1]), nonzero, weights[nonzero])


def with_scores(docs: DataFrame, model: Model) -> DataFrame:
    """Add a toxicity `score` computed from each row's text alone, replacing any existing column of that name."""
    return docs.withColumn(
        "score", model.probability(docs.sparkSession, text_or_empty())
    )


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """Return the rows that score below the threshold, with all columns unchanged."""
    return docs.filter(
        model.probability(docs.sparkSession, text_or_empty()) < threshold
    )


def hash_features(
    features: FeatureConfig, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed coordinates of the features starting at each word, and the word count of each text."""
    words = tokenize(
        pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATORS, " "),
        _ASCII_SEPARATORS,
    )
    word_hashes = words.hashes()
    feature_hashes = [*map(words.stems, features.stem_bytes), word_hashes]
    for offset in range(1, features.longest_ngram):
        feature_hashes.append(
            feature_hashes[-1][:-1] * GOLDEN_GAMMA + word_hashes[offset:]
        )
    feature_hashes += [
        word_hashes[:-distance] * GOLDEN_GAMMA + word_hashes[distance:]
        for distance in range(2, features.longest_skip + 2)
    ]

    coordinates = np.zeros((len(word_hashes), len(feature_hashes)), np.int32)
    for feature_type, hashes in enumerate(feature_hashes):
        in_same_text = (
            words.rows[: len(hashes)] == words.rows[len(word_hashes) - len(hashes) :]
        )
        coordinates[: len(hashes), feature_type] = (
            (mix64(hashes + feature_type) >> (64 - features.hash_bits)) + 1
        ) * in_same_text
    return coordinates, np.bincount(words.rows, minlength=len(texts))


def _train_weights(
    sample: DataFrame, n_shards: int, features: FeatureConfig, training: TrainingConfig
) -> np.ndarray:
    """Run all epochs and return the weights. Each shard is materialised as one file, so no epoch shuffles any text."""
    partitioned = sample.repartition(n_shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    shards, metrics = materialize_with_metrics(
        partitioned.withColumn("shard", spark_partition_id()),
        used=F.size(collect_set("shard")),
    )
    accumulators = np.zeros((2, features.size), np.float32)
    for epoch in range(training.epochs):
        active_coordinates = np.flatnonzero(accumulators[1] > 0).astype(np.int32)
        initial_state = sample.sparkSession.sparkContext.broadcast(
            (active_coordinates, accumulators[:, active_coordinates])
        )
        train_partition = partial(
            _train_epoch, features, training, initial_state, metrics["used"], epoch
        )
        grouped_deltas = shards.mapInArrow(
            train_partition, "coordinate int, adjusted float, squared float"
        ).groupBy("coordinate")
        summed_deltas = grouped_deltas.agg(
            F.sum("adjusted").cast("float"), F.sum("squared").cast("float")
        ).toArrow()
        initial_state.unpersist()
        coordinates, *deltas = (column.to_numpy() for column in summed_deltas.columns)
        accumulators[:, coordinates] += deltas
    return FtrlLearner(accumulators, training).weights


def _train_epoch(
    features: FeatureConfig,
    training: TrainingConfig,
    start: Broadcast,
    pace: int,
    epoch: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    split_batches = (
        batch.filter(pc.equal(batch["shard"], shard_id))
        for batch in batches
        for shard_id in batch["shard"].unique()
    )
    for _, shard_batches in groupby(
        split_batches, lambda batch: batch["shard"][0].as_py()
    ):
        yield _compute_shard_deltas(
            features,
            training,
            start,
            pace,
            _iter_examples(features, pa.Table.from_batches(shard_batches), epoch),
        )
        release_memory()


def _compute_shard_deltas(
    features: FeatureConfig,
    training: TrainingConfig,
    start: Broadcast,
    pace: int,
    examples: Iterator[tuple[np.ndarray, float]],
) -> pa.RecordBatch:
    """Return the accumulator deltas from one pass over a shard, training on each text's highest-scoring window."""
    stride, (active_coordinates, initial_values) = (
        features.window_words // 2,
        start.value,
    )
    accumulators = np.zeros((2, features.size), np.float32)
    accumulators[:, active_coordinates] = initial_values
    learner = FtrlLearner(accumulators, training, pace)
    for coordinates, label in examples:
        margins, window_offsets = _window_margins(
            coordinates, np.array([len(coordinates)]), learner.weights, stride
        )
        top_window = coordinates[margins.argmax() * stride :][: features.window_words]
        feature_counts = np.unique(
            np.append(top_window[top_window > 0], features.size - 1), return_counts=True
        )
        learner.step(
            *feature_counts,
            label,
            *_length_discounts(features, margins, window_offsets),
        )
    accumulators[:, active_coordinates] -= initial_values
    changed = np.flatnonzero(accumulators.any(axis=0)).astype(np.int32)
    return pa.record_batch(
        [changed, *accumulators[:, changed] / pace],
        ["coordinate", "adjusted", "squared"],
    )


def _iter_examples(
    features: FeatureConfig, shard: pa.Table, epoch: int
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield (features, label) in a per-epoch random order. Hash in small chunks, as features use more memory than text."""
    order = np.random.default_rng(epoch).permutation(len(shard))
    for chunk in bounded_ranges(
        lengths_to_offsets(pc.binary_length(shard["text"]).to_numpy()[order]),
        _HASHED_BYTES,
    ):
        rows = pa.concat_tables(shard.slice(row, 1) for row in order[chunk])
        coordinates, word_counts = hash_features(
            features, rows["text"].combine_chunks()
        )
        yield from zip(
            np.split(coordinates, word_counts.cumsum()), rows["label"].to_pylist()
        )


def _to_valid_utf8(text: Column) -> Column:
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _to_dense(
    features: FeatureConfig, sparse: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    dense = np.zeros(features.size, np.float32)
    dense[sparse[0]] = sparse[1]
    return dense


def _predict_probabilities(
    features: FeatureConfig, intercept: float, table: PerWorker, texts: pa.Array
) -> pa.Array:
    margins, window_offsets = _window_margins(
        *hash_features(features, texts), table.get(), features.window_words // 2
    )
    max_margins = np.maximum.reduceat(margins, window_offsets[:-1])
    return pa.array(
        _sigmoid(
            intercept
            + max_margins
            - _length_discounts(features, margins, window_offsets)
        )
    )


def _length_discounts(
    features: FeatureConfig, margins: np.ndarray, window_offsets: np.ndarray
) -> np.ndarray:
    n_nonzero_windows = np.add.reduceat(
        margins != 0, window_offsets[:-1], dtype=np.int64
    )
    return features.length_discount * np.log(np.maximum(n_nonzero_windows, 1))


def _window_margins(
    coordinates: np.ndarray, word_counts: np.ndarray, weights: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted feature sum of each window of 2 * `stride` words, and the offsets delimiting each text's windows."""
    window_offsets = lengths_to_offsets(np.maximum((word_counts - 1) // stride, 1))
    word_offsets = lengths_to_offsets(word_counts)
    nonzero = np.flatnonzero(weights.take(coordinates) != 0)
    word_indices = nonzero // coordinates.shape[1]
    feature_ids = coordinates.take(nonzero)
    rows = np.searchsorted(word_offsets, word_indices, "right") - 1
    window_ids = window_offsets[rows] + (word_indices - word_offsets[rows]) // stride
    # Each word belongs to two overlapping windows, which are clamped to the same one at the start and end of a text.
    left = np.maximum(window_ids - 1, window_offsets[rows])
    right = np.minimum(window_ids, window_offsets[rows + 1] - 1)
    packed_keys, counts = np.unique(
        np.append(left << 32 | feature_ids, (right << 32 | feature_ids)[right != left]),
        return_counts=True,
    )
    return (
        np.bincount(
            packed_keys >> 32,
            weights[packed_keys.astype(np.int32)] * np.sqrt(counts),
            window_offsets[-1],
        ),
        window_offsets,
    )
