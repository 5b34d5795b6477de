"""Near-duplicate detection by Hamming distance between 64-bit SimHash fingerprints (Charikar, STOC 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from xxhash import xxh64_intdigest

from fundwatch.llm.corpus import doc_id, filter_kept_documents, version, text_or_empty
from fundwatch.llm.gray_index import MAX_LEAF, find_spanning_edges
from fundwatch.llm.tasks import byte_strings, text_udf
from fundwatch.operators.components import connected_components
from fundwatch.operators.joins import join_lookup
from fundwatch.sources.scratch import materialize

SEED = 42
# Limit the chunk size so that per-bit counts fit in uint16.
_SHINGLES_PER_STEP = (1 << 16) - 1


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of a text as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, including duplicates.
    Words are split on ASCII whitespace, with A-Z lowercased, and joined with single spaces to form shingles.
    A text with fewer than `shingle_words` words is a single shingle; a text with no words has fingerprint zero.
    """
    return text_udf(partial(_compute_fingerprints, shingle_words), "long")(
        coalesce(text, lit(""))
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_leaf: int = MAX_LEAF,
) -> DataFrame:
    """Cluster near duplicates and return (doc_id, fingerprint, component_id, version) for every row.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the smallest doc_id in
    the row's connected component. Exact duplicates share a fingerprint and are indexed once.

    Null and empty texts are matched like any other, and duplicate rows are preserved. Null ids are ignored when
    taking the minimum, so `component_id` is null only if every id in the component is null.
    """
    return _assign_components(docs, shingle_words, max_distance, max_leaf).drop(
        "component"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row with the smallest doc_id per `find_near_duplicates` component, with all its columns unchanged."""
    groups = _assign_components(docs, shingle_words, max_distance, MAX_LEAF)
    min_id_rows = groups.filter(col("doc_id").eqNullSafe(col("component_id")))
    kept_versions = min_id_rows.groupBy("component").agg(
        F.min("version").alias("kept_version")
    )
    is_kept = col("doc_id").eqNullSafe(col("component_id")) & (
        col("version") == col("kept_version")
    )
    return filter_kept_documents(
        docs,
        join_lookup(groups, kept_versions, ["component"]).withColumn("kept", is_kept),
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, max_leaf: int
) -> DataFrame:
    """Assign each row to a connected component of near-duplicate fingerprints.

    Aggregates are materialized before they are joined back so that Spark can split skewed partitions.
    """
    hashed = materialize(
        docs.select(
            doc_id(),
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
            version(),
        )
    )
    distinct_fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = materialize(
        find_spanning_edges(distinct_fingerprints, max_distance, max_leaf)
    )
    components = connected_components(edges).toDF("fingerprint", "component")

    labelled = distinct_fingerprints.join(components, "fingerprint", "left")
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )
    component_ids = materialize(
        labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    return hashed.join(labelled.join(component_ids, "component"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id", "version", "component"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    bit_counts = np.zeros((len(texts), 64), np.int64)
    shingle_counts = np.zeros((len(texts), 1), np.int64)
    for row, text in enumerate(byte_strings(texts)):
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        )
        hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
        while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), "<u8")):
            bit_counts[row] += (
                np.unpackbits(chunk.view(np.uint8), bitorder="little")
                .reshape(-1, 64)
                .sum(0, np.uint16)
            )
            shingle_counts[row] += len(chunk)
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
