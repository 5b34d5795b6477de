"""Exact top-k Jaccard similarity join between token sets.

Based on prefix filtering (Chaudhuri et al., ICDE 2006): with tokens sorted by ascending frequency, similar sets must
share a token in their prefixes. The blocking key is `path`, the tokens that the sets are known to share. Blocks that
are large on both sides are split by extending the path with the next shared token instead of generating all pairs.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    isnull,
    least,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from fundwatch.functions.numbers import TOLERANCE, at_least
from fundwatch.operators.joins import join_lookup
from fundwatch.operators.profiling import union_by_name
from fundwatch.operators.selection import top_k_per_key
from fundwatch.sources.scratch import materialize

# A block is fully paired only if one side has at most this many sets, so the pair count is linear in the other side.
MAX_CANDIDATES = 64


def top_k_similar(
    queries: DataFrame,
    corpus: DataFrame,
    threshold: float,
    k: int,
    max_candidates: int = MAX_CANDIDATES,
) -> DataFrame:
    """Return the `k` most similar corpus sets for each query set, as (words, id, similarity, position).

    Both inputs have `words`, a sorted array of distinct tokens; `corpus` also has a unique `id` used to break
    ties. Matches below `threshold` are excluded. The inputs are read more than once.
    """
    sets = _sort_tokens_by_frequency(
        union_by_name(
            [queries.select("words").distinct(), corpus.select("id", "words")]
        )
    )
    matches = (
        union_by_name(_candidate_overlaps(sets, threshold, k, max_candidates))
        .withColumn(
            "similarity", col("shared") / (size("words") + col("size") - col("shared"))
        )
        .filter(at_least("similarity", threshold))
        .groupBy("words", "id")
        .agg(F.max("similarity").alias("similarity"))
    )
    return top_k_per_key(matches, ["words"], [desc("similarity"), "id"], k)


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Return each set with its `size`, an empty `path`, and its tokens sorted by ascending frequency in `rest`."""
    tokens = sets.withColumn("word", explode("words"))
    tokens_with_counts = join_lookup(
        tokens, tokens.groupBy("word").count(), ["word"], "inner"
    )
    return tokens_with_counts.groupBy("words", "id").agg(
        size("words").alias("size"),
        array().cast("array<string>").alias("path"),
        sort_array(collect_list(struct("count", "word")))["word"].alias("rest"),
    )


def _candidate_overlaps(
    sets: DataFrame, threshold: float, k: int, max_candidates: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of candidate pairs as (words, id, size, shared).

    `shared` is a lower bound on the overlap, and is exact at least once for every top-k pair. Corpus sets of equal
    size with the same potentially shared tokens have the same lower bound on similarity. A set with no further
    overlap that is not among the first `k` of them by `id` cannot be in any top-k, so it is pruned.
    """
    is_query = isnull("id")
    min_overlap = ceil(col("size") * threshold - TOLERANCE)
    while True:
        prefix_tokens = F.slice(
            "rest", 1, (size("path") + size("rest") - min_overlap + 1).cast("int")
        )
        extended = sets.select("*", posexplode(prefix_tokens)).select(
            when(is_query, col("words")).alias("words"),
            "id",
            "size",
            array_append("path", col("col")).alias("path"),
            F.slice("rest", col("pos") + 2, size("rest")).alias("rest"),
        )
        pruned_corpus = top_k_per_key(
            extended.filter(~is_query), ["path", "rest", "size"], ["id"], k
        ).drop("position")
        sets = materialize(extended.filter(is_query).union(pruned_corpus))
        min_side_count = least(count_if(is_query), count("id")).alias("partners")
        hot_paths = materialize(
            sets.groupBy("path")
            .agg(min_side_count)
            .filter(col("partners") > max_candidates)
        )

        yield _count_shared_tokens(
            sets.filter(is_query),
            sets.filter(~is_query).join(hot_paths, "path", "left_anti"),
        )
        if hot_paths.isEmpty():
            return
        sets = sets.join(hot_paths, "path", "left_semi")
        yield _count_shared_tokens(
            sets.filter(is_query),
            top_k_per_key(sets.filter(~is_query), ["path", "size"], ["id"], k),
        )


def _count_shared_tokens(queries: DataFrame, corpus: DataFrame) -> DataFrame:
    candidates = corpus.select("path", "id", "size", col("rest").alias("other_rest"))
    overlap = size("path") + size(array_intersect("rest", "other_rest"))
    pairs = join_lookup(
        queries.select("path", "words", "rest"), candidates, ["path"], "inner"
    )
    return pairs.select("words", "id", "size", overlap.alias("shared"))
