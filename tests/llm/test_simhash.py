import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from fundwatch.llm.gray_index import GrayTree, gray_rank, find_spanning_edges
from fundwatch.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    fingerprint,
)
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support.compare import collect_tuples


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def close_pairs(values, max_distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def generate_clustered_values(seed):
    """Generate random 64-bit fingerprints, a dense cluster around one of them, and a long chain of near-duplicates."""
    rng = random.Random(seed)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    values = [rng.getrandbits(64) for _ in range(200)] + [0, 2**64 - 1]
    values += [flip_bits(values[0], rng.randint(2, 4)) for _ in range(250)] + [
        flip_bits(value, 3) for value in values
    ]
    for _ in range(40):
        values.append(flip_bits(values[-1], 3))
    return sorted(set(values))


def test_gray_rank_inverts_gray_code():
    ranks = np.array([*range(300), 2**63 + 5, 2**64 - 1], np.uint64)
    assert (gray_rank(ranks ^ (ranks >> 1)) == ranks).all()


@pytest.mark.parametrize("distance", [0, 3, 6])
def test_tree_finds_exactly_the_pairs_within_hamming_distance(distance):
    values = generate_clustered_values(distance)
    tree = GrayTree(np.array(values, np.uint64), np.uint64(0))
    pairs = [
        pair
        for a, b in tree.close_pairs(distance)
        for pair in zip(tree.fingerprints[a], tree.fingerprints[b])
    ]
    assert sorted(tuple(sorted(map(int, pair))) for pair in pairs) == close_pairs(
        values, distance
    )


@pytest.mark.parametrize(("distance", "max_leaf"), [(3, 20_000), (3, 40), (1, 20_000)])
def test_spanning_edges_preserve_connected_components_even_with_split_leaves(
    spark, distance, max_leaf
):
    values = generate_clustered_values(1)
    fingerprints_df = spark.createDataFrame(
        [(to_signed_int64(value),) for value in values], "fingerprint long"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_spanning_edges(fingerprints_df, distance, max_leaf).collect()
    ]
    assert reference_components(values, edges) == reference_components(
        values, close_pairs(values, distance)
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    row = (
        spark.range(1)
        .select(fingerprint(lit(" A\tb\n É ")), xxhash64(lit("a b É")))
        .first()
    )
    assert row[0] == row[1]


def test_connected_components_match_brute_force(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id % 6, 400)} {generate_text(100 + doc_id, doc_id % 9)}",
        )
        for doc_id in range(90)
    ]
    rows += make_edge_case_rows()
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    components = reference_components(
        fingerprints.values(), close_pairs(set(fingerprints.values()), 3)
    )
    assert max(map(len, components.values())) > 3
    assert collect_tuples(
        find_near_duplicates(make_corpus_df(spark, rows)).drop("version")
    ) == [
        (
            doc_id,
            to_signed_int64(value),
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[value]
            ),
        )
        for doc_id, value in fingerprints.items()
    ]


def test_keeps_one_row_per_component_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "A B C"),
        (None, "a b c"),
        (None, "x y"),
        (None, "X y"),
        (3, None),
        (4, ""),
    ]
    docs = with_colliding_columns(make_corpus_df(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_tuples(deduped_df, "doc_id", "fingerprint") == [
        (1, "fingerprint"),
        (3, "fingerprint"),
        (None, "fingerprint"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_corpus_df(spark, [])).collect() == []
