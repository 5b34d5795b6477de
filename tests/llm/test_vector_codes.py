import math
from collections import Counter
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pytest

from fundwatch.llm import queries
from fundwatch.llm.vector_codes import QuantisationConfig, decode, encode, fit
from tests.llm.corpora import with_colliding_columns
from tests.support.compare import collect_tuples

SMALL_SETTINGS = QuantisationConfig(parts=2, entries=5, rounds=3, fraction_bits=2)
INVALID_VECTORS = [
    None,
    [1.0, None, 0.0, 0.0],
    [math.nan] * 4,
    [0.0, 0.0, 0.0, -math.inf],
]


def make_vectors_df(spark, rows):
    return with_colliding_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(
            3
        )
    )


def brute_force_quantise(
    vectors: list[list[float]], config: QuantisationConfig
) -> tuple[list, list[tuple[bytes, int]]]:
    """Return the codebooks and each vector's code and error, using exact integers. Vectors must be sorted by id."""
    subvector_dim = len(vectors[0]) // config.parts
    fixed_point = [
        [math.floor(Fraction(x) * 2**config.fraction_bits) for x in vector]
        for vector in vectors
    ]
    codebooks, assignments = [], []
    for start in range(0, len(vectors[0]), subvector_dim):
        subvectors = [vector[start : start + subvector_dim] for vector in fixed_point]
        codebook = subvectors[: config.entries]
        for rounds_left in range(config.rounds, -1, -1):
            distances = [
                [sum((a - b) ** 2 for a, b in zip(vec, entry)) for entry in codebook]
                for vec in subvectors
            ]
            nearest = [(row.index(min(row)), min(row)) for row in distances]
            for index in {index for index, _ in nearest} if rounds_left else ():
                members = [
                    vec
                    for vec, (cluster, _) in zip(subvectors, nearest)
                    if cluster == index
                ]
                codebook[index] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        codebooks.append(codebook)
        assignments.append(nearest)
    return codebooks, [
        (bytes(index for index, _ in row), sum(error for _, error in row))
        for row in zip(*assignments)
    ]


def assert_matches_brute_force(spark, vectors, config=SMALL_SETTINGS, others=()):
    vectors_df = make_vectors_df(
        spark, [*enumerate(vectors), *((-1, other) for other in others)]
    )
    expected_codebooks, expected = brute_force_quantise(vectors, config)
    codebooks = fit(vectors_df, config)
    assert codebooks.entries.tolist() == expected_codebooks
    encoded_df = encode(vectors_df, codebooks)
    expected = [
        (vec_id, code, error if error < 2**63 else None)
        for vec_id, (code, error) in enumerate(expected)
    ]
    assert (
        collect_tuples(encoded_df.filter("vec_id >= 0"), "vec_id", "code", "error")
        == expected
    )
    return encoded_df


def test_ties_duplicates_and_negative_means_match_brute_force(spark):
    coarse_vectors = np.random.default_rng(0).integers(-5, 4, (200, 4)) / 3
    assert_matches_brute_force(
        spark, [[0.0] * 4] * 3 + coarse_vectors.tolist(), others=INVALID_VECTORS
    )


@pytest.mark.parametrize("size", [1e4, 1e8, 1e12, 3e38, 1e308])
def test_quantisation_is_exact_for_large_components(spark, size):
    normal_vectors = np.random.default_rng(1).normal(size=(30, 4))
    assert_matches_brute_force(
        spark,
        [
            [size, -size, 0.0, 1.0],
            *normal_vectors.tolist(),
            [-size, -size, size / 2, 0.0],
        ],
    )


def test_error_is_zero_with_fewer_rows_than_codebook_entries(spark):
    assert collect_tuples(
        assert_matches_brute_force(spark, [[1.0, 2.0, 3.0, 4.0], [0.0] * 4]), "error"
    ) == [(0,), (0,)]


def test_encode_returns_null_for_wrong_dimensions_and_drops_invalid_vectors(spark):
    encoded_df = assert_matches_brute_force(
        spark,
        [[1.0, 2.0, 3.0, 4.0]] * 2,
        others=[[], [1.0] * 3, [1.0] * 6, *INVALID_VECTORS],
    )
    assert (
        collect_tuples(encoded_df.filter("vec_id < 0"), "code", "error", "label")
        == [(None, None, "label")] * 3
    )


def test_fit_sorts_null_ids_last_and_keeps_duplicate_ids(spark):
    vectors_df = make_vectors_df(
        spark, [(None, [0.0, 0.0]), (7, [2.0, 2.0]), (7, [1.0, 1.0])]
    )
    assert fit(vectors_df, QuantisationConfig(1, 256, 0, 0)).entries.tolist() == [
        [[1, 1], [2, 2], [0, 0]]
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])]])
def test_fit_returns_empty_codebooks_without_training_data(spark, rows):
    codebooks = fit(make_vectors_df(spark, rows))
    decoded_df = decode(encode(make_vectors_df(spark, rows), codebooks), codebooks)
    assert codebooks.dimensions == 0 and collect_tuples(
        decoded_df, "code", "decoded"
    ) == [(None, None)] * rows.count((1, []))


def test_error_equals_squared_distance_to_decoded_vector(spark):
    df = make_vectors_df(
        spark,
        list(
            enumerate(
                (np.random.default_rng(2).integers(-40, 40, (20_000, 4)) / 4).tolist()
            )
        ),
    )
    codebooks = fit(df.coalesce(1), SMALL_SETTINGS)
    for row in (
        decode(encode(df.coalesce(1), codebooks), codebooks)
        .select("embedding", "decoded", "error")
        .collect()
    ):
        assert row.error == sum(
            (4 * (a - b)) ** 2 for a, b in zip(row.embedding, row.decoded)
        )


def test_compressed_vectors_returns_hex_codes_label_totals_and_digest(spark, tmp_path):
    vectors = np.random.default_rng(3).normal(size=(330, 8)).astype(np.float32).tolist()
    labels = [None if vec_id % 7 == 0 else vec_id % 3 for vec_id in range(len(vectors))]
    rows = [
        *zip(range(len(vectors)), vectors, labels),
        (-1, None, 1),
        (-2, [math.nan] * 8, None),
    ]
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, label int"
    )
    embeddings_df.selectExpr("*", "1 AS code", "2 AS key").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )

    codebooks, encoded = brute_force_quantise(vectors, QuantisationConfig())
    digest = sha256(
        ",".join(
            str(x) for codebook in codebooks for entry in codebook for x in entry
        ).encode()
    ).hexdigest()
    label_totals = Counter()
    for label, (_, error) in zip(labels, encoded):
        label_totals[label] += error
    expected = [
        (i, code.hex(), error, label_totals[labels[i]], digest)
        for i, (code, error) in enumerate(encoded)
    ]
    assert collect_tuples(queries.compressed_vectors(spark, str(tmp_path))) == expected
