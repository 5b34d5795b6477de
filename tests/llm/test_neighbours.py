import math

import numpy as np
import pyarrow as pa
import pytest

from fundwatch.llm.kd_tree import KdTree
from fundwatch.llm.neighbours import (
    SearchConfig,
    chi_square_quantile,
    find_nearest_neighbours,
)
from tests.llm.corpora import with_colliding_columns
from tests.support.compare import collect_tuples

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def table(spark, rows):
    return spark.createDataFrame(
        pa.table([[row[0] for row in rows], [row[1] for row in rows]], schema=SCHEMA)
    )


def compute_recall(spark, vectors, config, k=10):
    vectors = vectors.astype(np.float32)
    candidates = table(spark, list(enumerate(vectors.tolist())))
    neighbours = collect_tuples(
        find_nearest_neighbours(
            candidates.filter("vec_id % 20 = 0"), candidates, k, config
        )
    )
    vectors_f64, hits = vectors.astype(float), 0
    assert len(neighbours) == k * len(vectors_f64[::20])
    for query_id in range(0, len(vectors_f64), 20):
        scores = (vectors_f64 * vectors_f64[query_id]).sum(axis=1)
        true_top_k = sorted(
            (vec_id for vec_id in range(len(vectors_f64)) if vec_id != query_id),
            key=lambda vec_id: -scores[vec_id],
        )[:k]
        retrieved = [
            (-score, vec_id)
            for row_query_id, _, vec_id, score in neighbours
            if row_query_id == query_id
        ]
        assert retrieved == sorted(retrieved) and all(
            -neg_score == scores[vec_id] for neg_score, vec_id in retrieved
        )
        hits += len({vec_id for _, vec_id in retrieved} & set(true_top_k))
    return hits / len(neighbours)


@pytest.mark.parametrize(
    ("share", "degrees", "expected"),
    [(0.95, 1, 3.841), (0.95, 10, 18.307), (0.5, 6, 5.348)],
)
def test_chi_square_quantiles_match_published_values(share, degrees, expected):
    assert chi_square_quantile(share, degrees) == pytest.approx(expected, abs=1e-3)


@pytest.mark.parametrize("tight", [False, True])
def test_bounding_box_distance_is_lower_bound_on_point_distance(tight):
    points, queries = np.split(np.random.default_rng(0).normal(size=(330, 4)), [300])
    tree = KdTree(points, 4, tight)
    assert sorted(np.concatenate(tree.members)) == list(range(300))
    for leaf, members in enumerate(tree.members):
        assert (tree.leaf_of(points[members]) == leaf).all()
        distances = ((queries[:, None] - points[members]) ** 2).sum(axis=2)
        assert (
            tree.squared_gaps(queries)[:, leaf] <= distances.min(axis=1) + 1e-12
        ).all()


def test_recall_on_random_vectors_with_widely_varying_norms(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2_000, 48)) * rng.lognormal(size=(2_000, 1))
    assert (
        compute_recall(spark, vectors, SearchConfig(shard_rows=128, leaf_rows=4))
        >= 0.95
    )


def test_confidence_controls_early_termination(spark):
    vectors = np.random.default_rng(2).normal(size=(1_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    low_conf_recall, high_conf_recall = (
        compute_recall(spark, vectors, SearchConfig(confidence=level, leaf_rows=1))
        for level in (0.2, 0.95)
    )
    assert 0.2 <= low_conf_recall < 0.7 and high_conf_recall >= 0.9


def test_handles_many_duplicate_vectors_and_breaks_ties_by_lowest_id(spark):
    vectors = np.random.default_rng(3).normal(size=(900, 8))
    vectors[::3] = 2 * vectors[0]
    assert (
        compute_recall(spark, vectors, SearchConfig(shard_rows=32, confidence=0.9999))
        == 1
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-1e200, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (3, [-1.0, 0.0, 9.0]),
        (None, [5.0, 5.0]),
    ]
    vectors = with_colliding_columns(
        table(spark, [*rows, *enumerate(invalid_embeddings, 20)])
    )
    result = find_nearest_neighbours(
        vectors.filter("vec_id = 0 OR vec_id >= 20"), vectors, 20
    )
    assert collect_tuples(result) == [(0, 1, 1, 3.0), (0, 2, 2, 3.0), (0, 3, 3, -1.0)]


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [])
    one_row_df = table(spark, [(0, [1.0])])
    assert (
        find_nearest_neighbours(one_row_df, empty_df, 3).collect()
        == find_nearest_neighbours(empty_df, one_row_df, 3).collect()
        == []
    )
