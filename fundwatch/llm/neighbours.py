"""Approximate maximum inner product search using low-dimensional stable projections (Sun et al., PVLDB 2014).

Vectors are mapped onto the unit sphere, where a larger inner product means a smaller distance, then projected onto a
few random Gaussian directions. This scales each squared distance by a chi-square variable. A query retrieves
candidates from a k-d tree in order of projected distance, rescores them on the original vectors, and terminates
early once any better match would have been found with the configured confidence.

The upper levels of the tree partition the vectors into cells, and tasks build the lower levels for each shard of a
cell. A query searches its own cell first, then is routed only to the cells within its search radius.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    row_number,
    size,
    sqrt,
    xxhash64,
)

from fundwatch.llm.kd_tree import KdTree
from fundwatch.llm.tasks import lengths_to_offsets
from fundwatch.llm.words import mix64
from fundwatch.sources.scratch import materialize

_HITS_SCHEMA = "id long, vector array<double>, floor double, shard long, hits array<struct<vec_id: long, score: double>>"
_QUERIES_PER_STEP = 1024
_SAMPLE_ROWS_PER_CELL = 8
_NO_ID = np.iinfo(np.int64).max
# Well above the relative rounding error of a double-precision inner product.
_ROUNDING_TOLERANCE = 1e-12
_MAX_MAGNITUDE = 1e150


@dataclass(frozen=True)
class SearchConfig:
    """Index parameters and the minimum probability (`confidence`) of finding each true neighbour.

    The upper tree levels are fitted on about `sample_rows` vectors. A cell with more than twice `shard_rows` vectors,
    such as one skewed by duplicates, is hash-partitioned into shards by id.
    """

    projections: int = 10
    confidence: float = 0.95
    shard_rows: int = 8192
    leaf_rows: int = 32
    sample_rows: int = 16384
    seed: int = 0


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""
    if not 0 < probability < 1:
        raise ValueError("the probability must lie strictly between 0 and 1")

    def cdf(value: float) -> float:
        powers = degrees_of_freedom / 2 + np.arange(int(value) + 200)
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def find_nearest_neighbours(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's approximate top `k` candidates by inner product.

    Both inputs need `vec_id` and `embedding` columns. Self-matches (same id) are excluded, and all other candidates
    are returned if there are fewer than `k`. Scores are computed on the original vectors in double precision, with
    ties broken by ascending id.

    Rows are ignored if the id is null, or the vector is null, empty, all zeros or has a null or non-finite component.
    Magnitudes of 1e150 or more are treated as infinite because their inner products could overflow. Shorter vectors
    are zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    queries_df = _get_valid_vectors(queries_df)
    candidates_df = materialize(_get_valid_vectors(candidates_df))
    space = _Space.fit(candidates_df, search)
    cell = arrow_udf(space.cells, "long")("vector").alias("cell")
    layout = _ShardLayout(
        space,
        dict(candidates_df.select(cell).groupBy("cell").count().collect()),
        search,
    )
    sharded_df = candidates_df.withColumn(
        "shard", arrow_udf(layout.of_candidates, "long")("id", "vector")
    )

    def run_search_pass(routed_queries_df: DataFrame) -> DataFrame:
        combined_df = sharded_df.withColumn(
            "floor", lit(None).cast("double")
        ).unionByName(routed_queries_df)
        partitioned_df = combined_df.repartition("shard").sortWithinPartitions(
            "shard", col("floor").isNotNull(), "id"
        )
        return partitioned_df.mapInArrow(
            partial(_search_shards, space, search, k), _HITS_SCHEMA
        )

    initial_shard = arrow_udf(layout.of_queries, "long")("id", "vector")
    first_pass_df = materialize(
        run_search_pass(
            queries_df.withColumns({"shard": initial_shard, "floor": lit(-math.inf)})
        )
    )
    shards_to_probe = arrow_udf(layout.in_reach, "array<long>")(
        "vector", "floor", "shard"
    )
    second_pass_df = run_search_pass(
        first_pass_df.select(
            "id", "vector", "floor", explode(shards_to_probe).alias("shard")
        )
    )

    hits_df = first_pass_df.union(second_pass_df).select(
        col("id").alias("query_id"), inline("hits")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(
        vector, lambda x: coalesce(F.abs(x) < _MAX_MAGNITUDE, lit(False))
    )
    valid_df = df.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("id")).agg(
        F.max(vector).alias("vector")
    )


class _Space:
    """The random projection, early termination criterion and upper levels of the k-d tree."""

    def __init__(
        self,
        n_dims: int,
        max_norm: float,
        rows: int,
        sample: pa.Array,
        search: SearchConfig,
    ):
        self.width, self.longest = n_dims, max_norm
        self._directions = np.random.default_rng(search.seed).standard_normal(
            (n_dims + 1, search.projections)
        )
        self._stretch = chi_square_quantile(search.confidence, search.projections)
        n_cells = min(
            math.ceil(rows / search.shard_rows), len(sample) // _SAMPLE_ROWS_PER_CELL
        )
        self.tree = KdTree(
            self.project(self.matrix(sample)), max(n_cells - 1, 0).bit_length()
        )

    @classmethod
    def fit(cls, candidates_df: DataFrame, search: SearchConfig) -> "_Space":
        """Compute the dimensionality and maximum norm over all candidates, and fit the cells on a sample."""
        norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
        n_rows, n_dims, max_norm = candidates_df.agg(
            F.count("*"), F.max(size("vector")), F.max(norm)
        ).first()
        sample_df = candidates_df.filter(
            pmod(xxhash64("id"), max(n_rows, 1)) < search.sample_rows
        )
        sample = sample_df.toArrow().sort_by("id")["vector"].combine_chunks()
        return cls(n_dims or 1, max_norm or 1.0, n_rows, sample, search)

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Stack vectors as rows, zero-padded or truncated to `width`. Truncated components cannot affect scores."""
        lengths = vectors.value_lengths().to_numpy()
        padded = np.zeros((len(vectors), lengths.max(initial=self.width)))
        padded[np.arange(padded.shape[1]) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return padded[:, : self.width]

    def project(self, matrix: np.ndarray, as_query: bool = False) -> np.ndarray:
        """Map vectors onto the unit sphere and apply the random projection.

        Queries are L2-normalised. Candidates are divided by the maximum norm and augmented with one extra component
        that brings them to unit length.
        """
        scaled = matrix / (self.norms(matrix)[:, None] if as_query else self.longest)
        extra_component = (
            np.zeros(len(matrix))
            if as_query
            else np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        )
        return np.einsum(
            "ij,jk->ik", np.column_stack([scaled, extra_component]), self._directions
        )

    def norms(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's L2 norm, clamped to avoid division by zero."""
        return np.maximum(np.linalg.norm(matrix, axis=1), 1e-150)

    def reach(self, norms: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Return each query's squared search radius in projected space, given the score a candidate must beat."""
        return self._stretch * (
            np.maximum(0, 2 - 2 * min_scores / (norms * self.longest))
            + _ROUNDING_TOLERANCE
        )

    def cells(self, vectors: pa.Array) -> pa.Array:
        """Return the cell id of each candidate."""
        return pa.array(
            self.tree.leaf_of(self.project(self.matrix(vectors))), pa.int64()
        )


class _ShardLayout:
    """Assigns shard ids to each cell and routes candidates and queries to shards."""

    def __init__(
        self, space: _Space, cell_counts: dict[int, int], search: SearchConfig
    ):
        self._space = space
        row_counts = np.array(
            [cell_counts.get(cell, 0) for cell in range(len(space.tree.members))]
        )
        self._counts = row_counts // (2 * search.shard_rows) + 1
        self._firsts = lengths_to_offsets(self._counts)

    def of_candidates(self, ids: pa.Array, vectors: pa.Array) -> pa.Array:
        """Return the shard id of each candidate."""
        return self._deal(ids, self._space.project(self._space.matrix(vectors)))

    def of_queries(self, ids: pa.Array, vectors: pa.Array) -> pa.Array:
        """Return the first shard to probe for each query."""
        return self._deal(
            ids, self._space.project(self._space.matrix(vectors), as_query=True)
        )

    def in_reach(
        self, vectors: pa.Array, min_scores: pa.Array, probed_shards: pa.Array
    ) -> pa.Array:
        """Return the unprobed shards within each query's search radius."""
        shard_to_cell = np.repeat(np.arange(len(self._counts)), self._counts)
        shard_lists = []
        for offset in range(0, len(vectors), _QUERIES_PER_STEP):
            chunk = slice(offset, offset + _QUERIES_PER_STEP)
            queries = self._space.matrix(vectors[chunk])
            squared_distances = self._space.tree.squared_gaps(
                self._space.project(queries, as_query=True)
            )
            squared_radii = self._space.reach(
                self._space.norms(queries), min_scores[chunk].to_numpy()
            )
            probe_mask = (squared_distances <= squared_radii[:, None])[:, shard_to_cell]
            probe_mask[np.arange(len(queries)), probed_shards[chunk].to_numpy()] = False
            shard_lists.append(
                pa.ListArray.from_arrays(
                    lengths_to_offsets(probe_mask.sum(axis=1)), probe_mask.nonzero()[1]
                )
            )
        return pa.concat_arrays(shard_lists)

    def _deal(self, ids: pa.Array, points: np.ndarray) -> pa.Array:
        cells = self._space.tree.leaf_of(points)
        id_hashes = (mix64(ids.to_numpy().view(np.uint64)) >> 1).view(np.int64)
        return pa.array(self._firsts[cells] + id_hashes % self._counts[cells])


class _ShardIndex:
    """The lower levels of the k-d tree, built over the candidates in one shard."""

    def __init__(self, space: _Space, search: SearchConfig, rows: pa.RecordBatch):
        self._space = space
        self._ids = rows["id"].to_numpy()
        self._vectors = space.matrix(rows["vector"])
        self._tree = KdTree(
            space.project(self._vectors),
            ((len(rows) - 1) // search.leaf_rows).bit_length(),
            True,
        )

    def search(self, query_batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Probe leaves in order of projected distance, doubling the count each round until all queries terminate."""
        query_ids = query_batch["id"].to_numpy()
        queries = self._space.matrix(query_batch["vector"])
        min_scores = query_batch["floor"].to_numpy()
        norms = self._space.norms(queries)
        scores, ids = _empty_hits(len(queries), k)
        squared_distances = self._tree.squared_gaps(
            self._space.project(queries, as_query=True)
        )
        leaf_ranks = squared_distances.argsort(axis=1, kind="stable").argsort(axis=1)
        for start, end in pairwise((1 << step) - 1 for step in count()):
            probe_mask = (
                (start <= leaf_ranks)
                & (leaf_ranks < end)
                & (squared_distances <= self._space.reach(norms, min_scores)[:, None])
            )
            if not probe_mask.any():
                break
            thresholds = min_scores - _ROUNDING_TOLERANCE * norms * self._space.longest
            for query_indices, candidate_indices in self._screen(
                queries, thresholds, probe_mask
            ):
                non_self_mask = query_ids[query_indices] != self._ids[candidate_indices]
                query_indices = query_indices[non_self_mask]
                candidate_indices = candidate_indices[non_self_mask]
                # Unlike a matrix product, this sums in a fixed order, so identical vectors get identical scores.
                exact_scores = (
                    queries[query_indices] * self._vectors[candidate_indices]
                ).sum(axis=1)
                scores, ids = _merge_top_k(
                    scores,
                    ids,
                    query_indices,
                    exact_scores,
                    self._ids[candidate_indices],
                )
            min_scores = np.maximum(min_scores, scores[:, -1])
        return _with_hits(query_batch, scores, ids)

    def _screen(
        self, queries: np.ndarray, thresholds: np.ndarray, probe_mask: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of (query, candidate) index pairs from probed leaves that meet the query's score threshold."""
        pairs, buffered_size = [], 0
        for leaf in np.flatnonzero(probe_mask.any(axis=0)):
            query_indices = np.flatnonzero(probe_mask[:, leaf])
            members = self._tree.members[leaf]
            rows, columns = np.nonzero(
                queries[query_indices] @ self._vectors[members].T
                >= thresholds[query_indices, None]
            )
            pairs.append(np.stack([query_indices[rows], members[columns]]))
            buffered_size += len(rows) * self._space.width
            if buffered_size > 1 << 21:
                yield np.hstack(pairs)
                pairs, buffered_size = [], 0
        if buffered_size:
            yield np.hstack(pairs)


def _empty_hits(n_queries: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    return np.full((n_queries, k), -np.inf), np.full((n_queries, k), _NO_ID)


def _with_hits(
    query_batch: pa.RecordBatch, scores: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    """Attach hits to each query and update `floor`, the minimum score required of hits from other shards."""
    min_scores = np.maximum(query_batch["floor"].to_numpy(), scores[:, -1])
    is_hit = np.isfinite(scores) & (scores >= min_scores[:, None])
    hits = pa.StructArray.from_arrays(
        [ids[is_hit], scores[is_hit]], ["vec_id", "score"]
    )
    hit_lists = pa.ListArray.from_arrays(lengths_to_offsets(is_hit.sum(axis=1)), hits)
    columns = [
        query_batch["id"],
        query_batch["vector"],
        min_scores,
        query_batch["shard"],
        hit_lists,
    ]
    return pa.record_batch(columns, ["id", "vector", "floor", "shard", "hits"])


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    query_indices: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge in new hits for `query_indices` and return each query's top-k scores and ids by descending score."""
    n_queries, k = scores.shape
    all_query_indices = np.concatenate(
        [np.repeat(np.arange(n_queries), k), query_indices]
    )
    scores = np.append(scores, new_scores)
    ids = np.append(ids, new_ids)
    top_k_indices = np.lexsort((ids, -scores, all_query_indices))[
        lengths_to_offsets(np.bincount(all_query_indices))[:-1, None] + np.arange(k)
    ]
    return scores[top_k_indices], ids[top_k_indices]


def _search_shards(
    space: _Space, search: SearchConfig, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index one shard at a time and stream its queries through it. Candidates must sort before queries in a shard."""
    index = indexed_shard = None
    for (shard, is_query), group in groupby(
        _split_batches_by_shard(batches), itemgetter(0)
    ):
        if not is_query:
            index, indexed_shard = (
                _ShardIndex(
                    space, search, pa.concat_batches([rows for _, rows in group])
                ),
                shard,
            )
        elif shard == indexed_shard:
            yield from (index.search(query_batch, k) for _, query_batch in group)
        else:
            yield from (
                _with_hits(query_batch, *_empty_hits(len(query_batch), k))
                for _, query_batch in group
            )


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Yield small batches keyed by (shard, is_query), each holding either candidates or queries for one shard."""
    for batch in batches:
        group_keys = 2 * batch["shard"].to_numpy() + batch["floor"].is_valid().to_numpy(
            zero_copy_only=False
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(group_keys, prepend=-1)), len(batch)]
        ):
            for offset in range(start, end, _QUERIES_PER_STEP):
                yield divmod(group_keys[start], 2), batch[
                    offset : min(offset + _QUERIES_PER_STEP, end)
                ]
