"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from fundwatch.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for the undirected edges (a, b), labelling each component with one of its nodes.

    Each iteration merges every node into its minimum-hash neighbour (possibly itself), until no edges remain.
    This shrinks any graph, including long chains, by a constant factor on average, so the iteration count is
    logarithmic. Each hash seed is used for two iterations, enough to fully contract a star of any size.

    Neighbours are reduced by partial aggregation instead of being collected into lists, and join keys are unique
    on one side, so partitions skewed by high-degree nodes can be split. Each iteration is written to shared storage.
    """
    mappings = []
    for iteration in count():
        mappings.append(materialize(_min_neighbour_labels(edges, seed=iteration // 2)))
        edges = materialize(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break
    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        labels = mapping.join(final_labels, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Return (node, component), mapping each node to its minimum-hash neighbour (possibly itself)."""
    hash_a = xxhash64(lit(seed), "a")
    hash_b = xxhash64(lit(seed), "b")
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a <= hash_b, col("a")).otherwise(col("b")).alias("neighbour"),
        least(hash_a, hash_b).alias("priority"),
    )
    return candidates.groupBy("node").agg(
        min_by("neighbour", "priority").alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel edge endpoints using `mapping`, then drop self-loops and duplicate edges."""
    return (
        edges.join(mapping.toDF("a", "new_a"), "a")
        .join(mapping.toDF("b", "new_b"), "b")
        .filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
