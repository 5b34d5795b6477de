"""Find highly correlated series using random-hyperplane LSH (Charikar, STOC 2002) with exact verification."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sqrt,
    transform,
    xxhash64,
)

from fundwatch.functions.numbers import at_least
from fundwatch.operators.joins import join_lookup
from fundwatch.sources.scratch import materialize

MAX_BLOCK_ROWS = 2_000
_SKETCH_WORDS = 3
_SKETCH_WORD_BITS = 62


def find_correlated_pairs(
    series: DataFrame,
    length: int,
    threshold: float,
    miss_rate: float = 0.005,
    block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Return (id_a, id_b, correlation), with id_a < id_b, for pairs whose Pearson correlation is at least `threshold`.

    `series` must have a unique `id` and `values`, a non-constant array of `length` doubles. There are no false
    positives. The false negative rate is about `miss_rate` at the threshold, and lower for higher correlations.

    Two series are candidates only if they match on a full band of sign bits. Band width grows with the number of
    series to keep random collisions rare, and a short bit sketch filters out most of those collisions
    before the full vectors are joined in.
    """
    vectors = materialize(
        series.select("id", _unit_vector(col("values")).alias("vector"))
    )
    mismatch_prob = math.acos(threshold) / math.pi
    band_bits = max(12, vectors.count().bit_length())
    n_bands = math.ceil(
        math.log(miss_rate) / math.log1p(-((1 - mismatch_prob) ** band_bits))
    )
    signatures = vectors.select(
        "id",
        _simhash_signature(length, n_bands, band_bits, seed=1).alias("bands"),
        _simhash_signature(length, _SKETCH_WORDS, _SKETCH_WORD_BITS, seed=2).alias(
            "sketch"
        ),
    )
    bucketed_df = materialize(signatures).select(
        "id", "sketch", posexplode("bands").alias("band", "bucket")
    )
    candidates = _candidate_pairs(bucketed_df, block_rows).filter(
        _sketches_within_tolerance(mismatch_prob)
    )
    dot_product = expr(
        " + ".join(f"vector_a[{index}] * vector_b[{index}]" for index in range(length))
    )
    return (
        candidates.select("id_a", "id_b")
        .distinct()
        .join(vectors.toDF("id_a", "vector_a"), "id_a")
        .join(vectors.toDF("id_b", "vector_b"), "id_b")
        .select("id_a", "id_b", least(dot_product, lit(1.0)).alias("correlation"))
        .filter(at_least("correlation", threshold))
    )


def _unit_vector(values: Column) -> Column:
    """Mean-centre and L2-normalise the values, so that a dot product equals the Pearson correlation."""
    centred = aggregate(
        values,
        lit(0.0),
        lambda total, value: total + value,
        lambda total: transform(values, lambda value: value - total / size(values)),
    )
    return aggregate(
        centred,
        lit(0.0),
        lambda sum_squares, value: sum_squares + value * value,
        lambda sum_squares: transform(centred, lambda value: value / sqrt(sum_squares)),
    )


def _simhash_signature(length: int, n_words: int, word_bits: int, seed: int) -> Column:
    """Compute the SimHash of the `vector` column as `n_words` integers, with one sign bit per random hyperplane."""

    @arrow_udf("array<bigint>")
    def compute_signatures(vectors: pa.Array) -> pa.Array:
        matrix = vectors.flatten().to_numpy().reshape(-1, length)
        hyperplanes = np.random.default_rng(seed).standard_normal(
            (n_words, length, word_bits)
        )
        packed = np.stack(
            [
                (matrix @ normals > 0) @ (1 << np.arange(word_bits))
                for normals in hyperplanes
            ],
            axis=1,
        )
        return pa.ListArray.from_arrays(
            np.arange(0, packed.size + 1, n_words, dtype=np.int32), packed.ravel()
        )

    return compute_signatures("vector")


def _candidate_pairs(bucketed_df: DataFrame, block_rows: int) -> DataFrame:
    """Self-join series within each LSH bucket, splitting large buckets into blocks to spread the work across tasks."""
    bucket_keys = ["band", "bucket"]
    block_counts = (
        bucketed_df.groupBy(*bucket_keys)
        .count()
        .filter("count > 1")
        .select(*bucket_keys, ceil(col("count") / block_rows).alias("blocks"))
    )
    blocked_df = join_lookup(bucketed_df, block_counts, bucket_keys, "inner")
    block_id = pmod(xxhash64("id"), col("blocks"))
    all_block_ids = explode(sequence(lit(0), col("blocks") - 1))

    def build_join_input(suffix: str, other_suffix: str) -> DataFrame:
        return blocked_df.select(
            *bucket_keys,
            col("id").alias(f"id_{suffix}"),
            col("sketch").alias(f"sketch_{suffix}"),
            block_id.alias(f"block_{suffix}"),
            all_block_ids.alias(f"block_{other_suffix}"),
        )

    # The join has a high fan-out, so repartition explicitly to stop AQE from coalescing its small input partitions.
    join_keys = [*bucket_keys, "block_a", "block_b"]
    n_partitions = int(
        bucketed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        build_join_input("a", "b")
        .repartition(n_partitions, *join_keys)
        .join(build_join_input("b", "a").hint("merge"), join_keys)
        .filter("id_a < id_b")
    )


def _sketches_within_tolerance(mismatch_prob: float) -> Column:
    """Check that the sketches' Hamming distance is at most four standard deviations above its mean at the threshold."""
    n_bits = _SKETCH_WORDS * _SKETCH_WORD_BITS
    max_distance = n_bits * mismatch_prob + 4 * math.sqrt(
        n_bits * mismatch_prob * (1 - mismatch_prob)
    )
    hamming_distance = " + ".join(
        f"bit_count(sketch_a[{word}] ^ sketch_b[{word}])"
        for word in range(_SKETCH_WORDS)
    )
    return expr(hamming_distance) <= math.ceil(max_distance)
