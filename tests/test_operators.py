"""Test the generic operators against brute-force results, including code paths used only for very large groups."""

import itertools
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from fundwatch.functions.clipping import sigma_clip
from fundwatch.operators.components import connected_components
from fundwatch.operators.correlation import find_correlated_pairs
from fundwatch.operators.joins import asof_join
from fundwatch.operators.merge import merge_snapshot, upsert
from fundwatch.operators.order_statistics import (
    aggregate_with_percentiles,
    with_rank,
    with_exclusive_prefix_sum,
)
from fundwatch.operators.profiling import duplicate_profile
from fundwatch.operators.set_similarity import top_k_similar
from tests.support.compare import collect_tuples


@pytest.fixture(scope="module")
def groups():
    rng = Random(1)
    return {
        "spread": [rng.gauss(0, 5) for _ in range(1_500)],
        "clustered": [1e9, *(1 + rng.random() / 1e4 for _ in range(600))],
        "tied": [*[0.0] * 400, -0.0, -1.0, *[2.0] * 400],
        "single": [7.0],
    }


def make_values_df(spark, groups):
    return spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key string, value double",
    )


def test_upsert_overwrites_with_nulls_and_is_idempotent(spark):
    target_df = spark.createDataFrame([(1, 10), (2, 20)], "key int, value int")
    updates_df = spark.createDataFrame([(2, None), (3, 30)], target_df.schema)
    merged_df = upsert(target_df, updates_df, ["key"])
    assert (
        collect_tuples(merged_df)
        == collect_tuples(upsert(merged_df, updates_df, ["key"]))
        == [(1, 10), (2, None), (3, 30)]
    )


def test_upsert_keeps_newer_target_row(spark):
    target_df = spark.createDataFrame(
        [(1, 5, "held"), (2, 5, "held"), (3, None, "held")],
        "key int, file int, side string",
    )
    updates_df = spark.createDataFrame(
        [(1, 4, "new"), (2, 5, "new"), (3, 1, "old"), (3, 2, "new")], target_df.schema
    )
    assert collect_tuples(
        upsert(target_df, updates_df, ["key"], ["file"]), "key", "side"
    ) == [(1, "held"), (2, "new"), (3, "new")]


def test_merge_snapshot_preserves_columns_and_flags_missing_rows(spark):
    schema = "key int, value string, note string, is_present boolean"
    target_df = spark.createDataFrame(
        [(1, "a", "mine", False), (2, "b", "mine", True)], schema
    )
    snapshot_df = spark.createDataFrame(
        [(1, None, "theirs", True), (3, "c", "theirs", True)], schema
    )
    expected = [(1, None, "mine", True), (2, "b", "mine", False), (3, "c", None, True)]
    assert (
        collect_tuples(merge_snapshot(target_df, snapshot_df, "key", preserve=["note"]))
        == expected
    )


def test_asof_join_does_not_match_null_keys(spark):
    left_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 9), (None, 9)], "key string, at int"
    )
    right_df = spark.createDataFrame(
        [("a", 2), ("a", None), (None, 1)], "key string, since int"
    )
    expected = [("a", 1, None), ("a", 2, 2), ("b", 9, None), (None, 9, None)]
    assert (
        collect_tuples(asof_join(left_df, right_df, "key", "at", "since")) == expected
    )


def test_duplicate_profile_counts_keys_rows_and_excess_rows(spark):
    keys_df = spark.createDataFrame(
        [(key,) for key in (1, 1, 1, 2, None, None)], "key int"
    )
    assert collect_tuples(duplicate_profile(keys_df, ["key"])) == [(2, 5, 3)]


@pytest.mark.parametrize("max_rows", [10, 10_000])
def test_percentiles_are_exact(spark, groups, max_rows):
    percentiles = {"least": 0.0, "lower": 0.25, "middle": 0.5, "greatest": 1.0}
    values_df = make_values_df(
        spark, groups | {"spread": [None, *groups["spread"]], "nulls": [None]}
    )
    result_df = aggregate_with_percentiles(
        values_df,
        ["key"],
        "value",
        percentiles,
        [F.count("value").alias("n")],
        max_rows,
    )
    actual = {key: stats for key, *stats in collect_tuples(result_df)}
    assert actual.pop("nulls") == [0, None, None, None, None]
    assert actual == {
        key: pytest.approx(
            [len(values), *np.quantile(values, list(percentiles.values()))], rel=1e-14
        )
        for key, values in groups.items()
    }


@pytest.mark.parametrize("max_rows", [10, 10_000])
def test_ranks_are_exact(spark, groups, max_rows):
    expected = [
        (key, value, 1 + sum(other < value for other in values))
        for key, values in groups.items()
        for value in values
    ]
    assert collect_tuples(
        with_rank(make_values_df(spark, groups), ["key"], "value", "rank", max_rows)
    ) == sorted(expected)


def test_connected_components_handles_long_chain_star_and_small_components(spark):
    chain_edges = [(f"chain{index}", f"chain{index + 1}") for index in range(300)]
    star_edges = [("hub", f"hub{index}") for index in range(300)]
    edges_df = spark.createDataFrame(
        [*chain_edges, *star_edges, *star_edges, ("solo", "solo"), ("pair1", "pair0")],
        "a string, b string",
    )
    members = {}
    for node, component in collect_tuples(connected_components(edges_df)):
        members.setdefault(component, []).append(node.rstrip("0123456789"))
    assert sorted(members.values()) == [
        ["chain"] * 301,
        ["hub"] * 301,
        ["pair"] * 2,
        ["solo"],
    ]


@pytest.mark.parametrize(
    ("threshold", "max_partners"), [(0.3, 64), (0.6, 64), (0.9, 64), (0.6, 8)]
)
def test_top_k_similar_matches_brute_force_across_set_sizes(
    spark, threshold, max_partners
):
    rng = Random(2)

    def make_word_sets(count):
        sizes = [
            rng.choice([rng.randint(0, 10), rng.randint(0, 24)]) for _ in range(count)
        ]
        return [
            sorted(f"w{word}" for word in rng.sample(range(size + 3), size))
            for size in sizes
        ]

    queries = make_word_sets(120)
    candidates = make_word_sets(200)
    expected = []
    for words in {tuple(words) for words in queries if words}:
        ranking = sorted(
            (-len({*words} & {*other}) / len({*words, *other}), index)
            for index, other in enumerate(candidates)
        )
        top_matches = [
            (list(words), index, -neg_similarity, position)
            for position, (neg_similarity, index) in enumerate(ranking[:3], 1)
        ]
        expected += [match for match in top_matches if match[2] >= threshold]
    input_dfs = [
        spark.createDataFrame(
            enumerate([*word_sets, None]), "id int, words array<string>"
        )
        for word_sets in (queries, candidates)
    ]
    assert collect_tuples(
        top_k_similar(*input_dfs, threshold, 3, max_partners)
    ) == sorted(expected)


@pytest.mark.parametrize("length", [4, 9, 20])
def test_top_k_similar_avoids_cross_join_when_all_names_are_similar(spark, length):
    """All 900 million pairs in this input meet the similarity threshold."""
    common_words = [lit(chr(ord("A") + index)) for index in range(length - 1)]
    names_df = spark.range(30_000).select(
        "id", array(col("id").cast("string"), *common_words).alias("words")
    )
    counts_df = (
        top_k_similar(names_df, names_df, 0.6, k=3)
        .groupBy("position", "similarity")
        .count()
    )
    similarity = (length - 1) / (length + 1)
    assert collect_tuples(counts_df) == [
        (1, 1, 30_000),
        (2, similarity, 30_000),
        (3, similarity, 30_000),
    ]


def test_prefix_sum_accumulates_across_partitions(spark, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": False})
    amounts_df = spark.range(500).select(
        (-col("id")).alias("order"), (col("id") % 7).alias("amount")
    )
    expected = [
        (-row_id, sum(other_id % 7 for other_id in range(row_id + 1, 500)))
        for row_id in range(500)
    ]
    assert collect_tuples(
        with_exclusive_prefix_sum(amounts_df, "order", "amount", "before"),
        "order",
        "before",
    ) == sorted(expected)


def test_finds_correlated_pairs_near_threshold_in_skewed_buckets(spark):
    rng = np.random.default_rng(3)
    series = np.vstack(
        [
            rng.normal(size=60) + rng.normal(0, 0.33, (60, 60)),
            rng.normal(size=(100, 60)),
        ]
    )
    corr_matrix = np.corrcoef(series)
    expected_pairs = {
        (a, b)
        for a, b in itertools.combinations(range(len(series)), 2)
        if corr_matrix[a, b] >= 0.9
    }
    series_df = spark.createDataFrame(
        list(enumerate(series.tolist())), "id int, values array<double>"
    )

    actual = collect_tuples(find_correlated_pairs(series_df, 60, 0.9, block_rows=4))
    assert (
        len(actual)
        == len({(a, b) for a, b, _ in actual} & expected_pairs)
        >= 0.97 * len(expected_pairs)
        > 100
    )
    assert all(
        correlation == pytest.approx(corr_matrix[a, b]) for a, b, correlation in actual
    )


def test_sigma_clip_iterates_until_convergence(spark):
    arrays = [[*[1.0, -1.0] * 15, *(10.0**power for power in range(2, 42))], [0.1] * 25]
    clipped_df = spark.createDataFrame(
        [(values,) for values in arrays], "values array<double>"
    ).select(sigma_clip(col("values"), 3).alias("result"))
    assert collect_tuples(clipped_df.select("result.kept", "result.rounds")) == [
        (25, 0),
        (30, 40),
    ]
