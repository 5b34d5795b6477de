"""Link 64-bit fingerprints within a small Hamming distance, using a Gray-order hierarchical index.

In Gray order, neighbours share most of their bits. Each index node stores the bits common to all fingerprints
below it, so all pairs across two nodes can be pruned at once if their common bits differ too much (Tang et al.,
EDBT 2015). The upper levels are DataFrames, and the levels below a size-limited leaf are arrays within one task.

There is one index per key. A key is a mask of the bit blocks on which linked fingerprints must match.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bitwise_not,
    col,
    collect_list,
    concat,
    create_map,
    explode,
    expr,
    lit,
    size,
    when,
)

from fundwatch.llm.tasks import bounded_ranges
from fundwatch.sources.scratch import materialize

MAX_LEAF = 20_000
_BITS_PER_LEVEL = 6
_PAIRS_PER_STEP = 1 << 16
_FINGERPRINTS_PER_TREE = 1 << 16


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_leaf: int = MAX_LEAF
) -> DataFrame:
    """Return edges (a, b) between distinct `fingerprint` values, as connected as all pairs within `max_distance`.

    The connected components are exact. A task emits at most one edge per fingerprint, however many pairs it finds.
    """
    if not 0 <= max_distance < 64 or max_leaf < 1:
        raise ValueError(
            "max_distance must lie between 0 and 63, and max_leaf must be positive"
        )
    keys = _build_key_masks(max_distance, fingerprints.count(), max_leaf)
    entries = fingerprints.select(
        "fingerprint",
        explode(array(*(_mask_to_long(key) for key in keys))).alias("key"),
    )
    entries, node_pairs = _split_oversized_nodes(entries, keys, max_distance, max_leaf)

    leaves = entries.groupBy("key", "node").agg(
        collect_list("fingerprint").alias("members")
    )
    groups = leaves.filter(size("members") > 1).select("key", "members")
    if node_pairs is not None:
        leaf_pairs = node_pairs.join(leaves.toDF("key", "a", "of_a"), ["key", "a"])
        leaf_pairs = leaf_pairs.join(leaves.toDF("key", "b", "of_b"), ["key", "b"])
        groups = groups.union(
            leaf_pairs.select("key", concat("of_a", "of_b")).hint("rebalance")
        )
    return groups.mapInArrow(partial(_link_groups, max_distance), "a long, b long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned 64-bit word in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayTree:
    """A binary tree over distinct fingerprints, ordered by the Gray rank of their key bits and then of all bits."""

    def __init__(self, fingerprints: np.ndarray, key: np.uint64):
        distinct = np.unique(fingerprints)
        self.fingerprints = distinct[
            np.lexsort((gray_rank(distinct), gray_rank(distinct & key)))
        ]
        self._key = key
        # Each level stores two masks per node: the bits set in all of its fingerprints, and the bits set in none.
        self._levels = [(self.fingerprints, ~self.fingerprints)]
        while len(self._levels[-1][0]) > 1:
            left_indices = np.arange(0, len(self._levels[-1][0]), 2)
            self._levels.append(
                tuple(
                    np.bitwise_and.reduceat(masks, left_indices)
                    for masks in self._levels[-1]
                )
            )

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, in batches, the indices of all pairs that match on the key and are within `max_distance` bits."""
        root = np.zeros(1, np.intp)
        stack = [(len(self._levels) - 1, root, root)]
        while stack:
            level, a, b = stack.pop()
            if level == 0:
                yield a[a != b], b[a != b]
                continue
            ones, zeros = self._levels[level - 1]
            a = (2 * a[:, None] + (0, 0, 1, 1)).ravel()
            b = (2 * b[:, None] + (0, 1, 0, 1)).ravel()
            is_valid = (a <= b) & (b < len(ones))
            a, b = a[is_valid], b[is_valid]
            diff_bits = (ones[a] & zeros[b]) | (zeros[a] & ones[b])
            candidates = np.flatnonzero(
                (diff_bits & self._key == 0)
                & (np.bitwise_count(diff_bits) <= max_distance)
            )
            for start in range(0, len(candidates), _PAIRS_PER_STEP):
                chunk = candidates[start : start + _PAIRS_PER_STEP]
                stack.append((level - 1, a[chunk], b[chunk]))


def _build_key_masks(
    max_distance: int, n_fingerprints: int, max_leaf: int
) -> list[int]:
    """Build masks so that every close pair matches on one, wide enough that uniform fingerprints overflow no leaf.

    The differing bits affect at most `max_distance` blocks, so some combination that omits that many must match.
    """
    for key_blocks in (1, 2, 3):
        n_blocks = min(max_distance + key_blocks, 64)
        if n_fingerprints >> (64 // n_blocks * key_blocks) <= max_leaf // 16:
            break
    blocks = [
        (1 << end) - (1 << start)
        for start, end in pairwise(64 * i // n_blocks for i in range(n_blocks + 1))
    ]
    return [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]


def _split_oversized_nodes(
    entries: DataFrame, keys: list[int], max_distance: int, max_leaf: int
) -> tuple[DataFrame, DataFrame | None]:
    """Assign each entry a `node` of at most `max_leaf` entries, and return the node pairs (key, a, b) left to compare.

    Each key value starts as one node. Near-duplicates can overflow it, in which case it is split on the next leading
    bits into contiguous Gray-order ranges. Children are paired only if their common bits still allow a match.
    """
    fingerprint = col("fingerprint")
    node_cols = ["key", "node"]
    entries = entries.withColumn("node", fingerprint.bitwiseAND(col("key")))
    node_pairs = None
    for depth in count(_BITS_PER_LEVEL, _BITS_PER_LEVEL):
        oversized = materialize(
            entries.groupBy(node_cols).count().filter(col("count") > max_leaf)
        )
        if oversized.isEmpty():
            return entries, node_pairs
        masks = create_map(
            *(
                _mask_to_long(mask)
                for key in keys
                for mask in (key, _widen_mask(key, depth))
            )
        )
        child = when(col("count").isNull(), col("node")).otherwise(
            fingerprint.bitwiseAND(masks[col("key")])
        )
        entries = materialize(
            entries.join(oversized, node_cols, "left").select(
                "key", "fingerprint", col("node").alias("parent"), child.alias("node")
            )
        )
        parents = oversized.selectExpr("key", "node AS a", "node AS b")
        node_pairs = materialize(
            _expand_node_pairs(
                parents.union(node_pairs) if node_pairs else parents,
                entries,
                max_distance,
            )
        )


def _expand_node_pairs(
    parents: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    """Expand node pairs into the child pairs whose Hamming distance lower bound is within `max_distance`."""
    common_bits = entries.groupBy("key", "parent", "node").agg(
        bit_and("fingerprint"), bit_and(bitwise_not("fingerprint"))
    )
    pairs = parents.toDF("key", "parent_a", "parent_b")
    for side in "ab":
        children = common_bits.toDF(
            "key", f"parent_{side}", side, f"ones_{side}", f"zeros_{side}"
        )
        pairs = pairs.join(children, ["key", f"parent_{side}"])
    min_distance = bit_count(expr("(ones_a & zeros_b) | (zeros_a & ones_b)"))
    return (
        pairs.filter("parent_a != parent_b OR a < b")
        .filter(min_distance <= max_distance)
        .select("key", "a", "b")
    )


def _widen_mask(key: int, depth: int) -> int:
    """Extend the key mask with its `depth` most significant unset bits."""
    return key + sum(
        [1 << bit for bit in reversed(range(64)) if not key >> bit & 1][:depth]
    )


def _mask_to_long(mask: int):
    return lit(mask - (mask >> 63 << 64)).cast("long")


def _link_groups(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search many small groups in one tree, and link each fingerprint to the root of its connected component."""
    for batch in batches:
        keys = batch["key"].to_numpy().view(np.uint64)
        for key in np.unique(keys):
            members = batch["members"].filter(keys == key)
            for span in bounded_ranges(
                members.offsets.to_numpy(), _FINGERPRINTS_PER_TREE
            ):
                tree = GrayTree(members[span].flatten().to_numpy().view(np.uint64), key)
                roots = np.arange(len(tree.fingerprints))
                for a, b in tree.close_pairs(max_distance):
                    roots = _union_find(roots, a, b)
                vertices = tree.fingerprints.view(np.int64)
                yield pa.record_batch({"a": vertices[roots], "b": vertices}).filter(
                    vertices[roots] != vertices
                )


def _union_find(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of each pair (a, b) and return each element's root, the smallest member of its set."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
