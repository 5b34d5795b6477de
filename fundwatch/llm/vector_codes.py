"""Product quantisation (Jégou, Douze and Schmid, TPAMI 2011) using exact integers and dictionary encoding.

Fixed-point components repeat often within a dimension, so each dimension is dictionary-encoded. The squared
difference between each distinct value and each centroid is computed once in a lookup table, and a subvector's
distances are the sum of the rows selected by its codes. Iterations shuffle only per-centroid sums, never vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    desc,
    forall,
    lit,
    size,
    when,
)

from fundwatch.sources.scratch import staging

# Limits the size of the broadcast codebooks, which hold up to 256 integers per dimension.
MAX_DIMENSIONS = 1 << 14
_ROWS_PER_STEP = 8192
# Below this limit, per-batch sums fit in int64. Larger components fall back to Python integers (slower, still exact).
_INT64_SAFE_LIMIT = 1 << 48
_LIMB_BITS = 62


@dataclass(frozen=True)
class QuantisationConfig:
    """Quantisation settings: component x maps to floor(x * 2 ** `fraction_bits`), and a vector to `parts` bytes."""

    parts: int = 4
    entries: int = 256
    rounds: int = 4
    fraction_bits: int = 10

    def __post_init__(self):
        if self.parts < 1 or self.fraction_bits < 0 or not 1 <= self.entries <= 256:
            raise ValueError(
                "parts must be positive, fraction_bits not negative, and entries between 1 and 256"
            )


@dataclass(frozen=True)
class Codebooks:
    """Fixed-point centroids, stored in `entries` with shape (subspace, centroid, component)."""

    entries: np.ndarray
    fraction_bits: int

    @property
    def dimensions(self) -> int:
        """The vector dimension these codebooks encode, or 0 if there was no training data."""
        return self.entries.shape[0] * self.entries.shape[2]

    def digest(self) -> str:
        """Return the SHA-256 hex digest of the comma-joined decimal components, used to match codes to codebooks."""
        return sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def as_record(self) -> dict:
        """Serialise the codebooks and their digest to a JSON-compatible dict."""
        metadata = {
            "shape": self.entries.shape,
            "fraction_bits": self.fraction_bits,
            "sha256": self.digest(),
        }
        return metadata | {"components": self.entries.ravel().tolist()}

    @classmethod
    def from_record(cls, record: dict) -> "Codebooks":
        """Deserialise the output of `as_record`, raising `ValueError` on a digest mismatch."""
        codebooks = cls(
            _downcast_if_safe(
                np.array(record["components"], object).reshape(record["shape"])
            ),
            record["fraction_bits"],
        )
        if codebooks.digest() != record["sha256"]:
            raise ValueError("the codebooks do not match their digest")
        return codebooks


def is_finite(vector: Column) -> Column:
    """Check that the vector is non-null and has no null, NaN or infinite components. Never returns null."""
    return forall(
        vector, lambda component: F.abs(component.cast("double")) < math.inf
    ).eqNullSafe(True)


def fit(
    vectors: DataFrame, config: QuantisationConfig = QuantisationConfig()
) -> Codebooks:
    """Train codebooks on all (vec_id, embedding) rows using Lloyd's algorithm.

    Centroids are initialised from the rows with the smallest ids, so their number is capped by the row count. Null
    ids sort last, and duplicate ids are all kept, ordered by vector. Each iteration sets a centroid to the floored
    mean of its assigned subvectors. Ties go to the lower index, and centroids of empty clusters are unchanged.

    Training uses only vectors that pass `is_finite` and have the most common dimension divisible by `config.parts`,
    preferring the smaller dimension on a tie. Returns empty codebooks if no vector qualifies.
    """
    embedding = col("embedding")
    n_subspaces = config.parts
    fraction_bits = config.fraction_bits
    with staging(
        vectors.filter(is_finite(embedding)).select("vec_id", embedding)
    ) as finite_df:
        dimensions = _most_common_dimension(finite_df, n_subspaces)
        if not dimensions:
            return Codebooks(np.empty((n_subspaces, 0, 0), np.int64), fraction_bits)
        training_df = finite_df.filter(size(embedding) == dimensions)
        seed_rows = (
            training_df.orderBy(asc_nulls_last("vec_id"), embedding)
            .limit(config.entries)
            .toArrow()
        )
        codebooks = Codebooks(
            _to_fixed_point_subvectors(
                seed_rows["embedding"].combine_chunks(), n_subspaces, fraction_bits
            ),
            fraction_bits,
        )
        for _ in range(config.rounds):
            codebooks = _update_codebooks(codebooks, training_df.select(embedding))
        return codebooks


def encode(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Keep rows whose `embedding` passes `is_finite`, and add `code` and `error` columns.

    `code` holds the nearest centroid index for each subvector, one byte each, and `error` is the sum of squared
    distances to those centroids. Both are null on a dimension mismatch, and `error` is also null if it overflows a
    long. Duplicate rows and input columns are preserved, except that existing `code` and `error` are overwritten.
    """
    embedding = col("embedding")
    broadcast = vectors.sparkSession.sparkContext.broadcast(codebooks)
    valid_embedding = when(
        (size(embedding) == codebooks.dimensions) & lit(codebooks.dimensions > 0),
        embedding,
    )
    encoded = arrow_udf(
        lambda batch: _encode(broadcast.value, batch), "code binary, error long"
    )(valid_embedding)
    return vectors.filter(is_finite(embedding)).withColumns(
        {name: encoded[name] for name in ("code", "error")}
    )


def decode(df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add a `decoded` column with the vector reconstructed from `code`, or null if the code is null."""
    broadcast = df.sparkSession.sparkContext.broadcast(codebooks)
    return df.withColumn(
        "decoded",
        arrow_udf(lambda codes: _decode(broadcast.value, codes), "array<double>")(
            "code"
        ),
    )


def nearest_entries(
    values: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest centroid index and squared distance for each integer row. Ties go to the lower index."""
    value_range = int(max(values.max(), entries.max())) - int(
        min(values.min(), entries.min())
    )
    max_distance = values.shape[1] * value_range**2
    distance_dtype = next(
        (
            dtype
            for dtype in (np.int32, np.int64)
            if max_distance <= np.iinfo(dtype).max
        ),
        object,
    )
    distances = np.zeros((len(values), len(entries)), distance_dtype)
    for column, components in zip(values.T, entries.T):
        dictionary, codes = np.unique(column, return_inverse=True)
        lookup_table = (
            np.subtract.outer(dictionary, components).astype(distance_dtype) ** 2
        )
        distances += lookup_table[codes]
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(values)), nearest]


def _most_common_dimension(vectors: DataFrame, n_subspaces: int) -> int:
    length = col("length")
    counts = (
        vectors.groupBy(size("embedding").alias("length"))
        .count()
        .filter((length > 0) & (length % n_subspaces == 0))
    )
    most_common = counts.orderBy(desc("count"), length).first()
    if most_common and most_common.length > MAX_DIMENSIONS:
        raise ValueError(
            f"vectors of {most_common.length} components give codebooks that are too large to broadcast"
        )
    return most_common.length if most_common else 0


def _to_fixed_point_subvectors(
    vectors: pa.Array, n_subspaces: int, fraction_bits: int
) -> np.ndarray:
    """Convert vectors to a fixed-point array with shape (subspace, row, component)."""
    values = vectors.flatten().cast(pa.float64(), safe=False).to_numpy()
    if np.abs(values).max() < _INT64_SAFE_LIMIT >> fraction_bits:
        integers = np.floor(np.ldexp(values, fraction_bits)).astype(np.int64)
    else:
        integers = np.array(
            [
                math.floor(Fraction(value) * 2**fraction_bits)
                for value in values.tolist()
            ],
            object,
        )
    return integers.reshape(len(vectors), n_subspaces, -1).swapaxes(0, 1)


def _iter_subvector_batches(
    codebooks: Codebooks, vectors: pa.Array
) -> Iterator[np.ndarray]:
    for start in range(0, len(vectors), _ROWS_PER_STEP):
        yield _to_fixed_point_subvectors(
            vectors[start : start + _ROWS_PER_STEP],
            len(codebooks.entries),
            codebooks.fraction_bits,
        )


def _update_codebooks(codebooks: Codebooks, vectors: DataFrame) -> Codebooks:
    """Run one Lloyd iteration. The data collected to the driver scales with codebook size, not row count."""
    broadcast = vectors.sparkSession.sparkContext.broadcast(codebooks)
    partial_sums = vectors.mapInArrow(
        partial(_sums_per_entry, broadcast), "cell long, limb long, value long"
    )
    limb_sums = (
        partial_sums.groupBy("cell", "limb")
        .agg(F.sum(col("value").cast("decimal(38,0)")))
        .toArrow()
    )
    broadcast.unpersist()

    totals = _empty_totals(codebooks, object)
    for cell, limb, value in zip(*(column.to_pylist() for column in limb_sums.columns)):
        totals.flat[cell] += int(value) << (limb * _LIMB_BITS)
    sums, counts = totals[..., :-1], totals[..., -1:]
    centroids = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries)
    return Codebooks(_downcast_if_safe(centroids), codebooks.fraction_bits)


def _downcast_if_safe(integers: np.ndarray) -> np.ndarray:
    return (
        integers.astype(np.int64)
        if np.abs(integers).max(initial=0) < _INT64_SAFE_LIMIT
        else integers
    )


def _empty_totals(codebooks: Codebooks, dtype: type) -> np.ndarray:
    """Allocate a zeroed accumulator holding each centroid's component sums followed by its count."""
    n_subspaces, n_centroids, subvector_dim = codebooks.entries.shape
    return np.zeros((n_subspaces, n_centroids, subvector_dim + 1), dtype)


def _sums_per_entry(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codebooks = shared.value
    for subvectors in (
        chunk
        for batch in batches
        for chunk in _iter_subvector_batches(codebooks, batch["embedding"])
    ):
        totals = _empty_totals(codebooks, subvectors.dtype)
        for values, centroids, acc in zip(subvectors, codebooks.entries, totals):
            np.add.at(
                acc,
                nearest_entries(values, centroids)[0],
                np.column_stack([values, np.ones_like(values[:, 0])]),
            )
        for limb, values in enumerate(_split_into_limbs(totals.ravel())):
            cells = np.flatnonzero(values)
            yield pa.record_batch(
                {
                    "cell": cells,
                    "limb": np.full(len(cells), limb),
                    "value": values[cells],
                }
            )


def _split_into_limbs(integers: np.ndarray) -> Iterator[np.ndarray]:
    """Split arbitrary-precision integers into int64 limbs, least significant first. The last limb carries the sign."""
    while np.abs(integers).max() >> _LIMB_BITS:
        yield (integers % (1 << _LIMB_BITS)).astype(np.int64)
        integers = integers >> _LIMB_BITS
    yield integers.astype(np.int64)


def _encode(codebooks: Codebooks, vectors: pa.Array) -> pa.Array:
    encoded = []
    for subvectors in _iter_subvector_batches(codebooks, vectors.drop_null()):
        indexes, distances = zip(*map(nearest_entries, subvectors, codebooks.entries))
        errors = sum(distance.astype(object) for distance in distances)
        errors[errors > np.iinfo(np.int64).max] = None
        encoded += zip(map(bytes, np.column_stack(indexes).astype(np.uint8)), errors)
    return _restore_nulls(
        vectors,
        pa.array(encoded, pa.struct({"code": pa.binary(), "error": pa.int64()})),
    )


def _decode(codebooks: Codebooks, codes: pa.Array) -> pa.Array:
    indexes = np.frombuffer(b"".join(codes.drop_null().to_pylist()), np.uint8).reshape(
        -1, len(codebooks.entries)
    )
    decoded = codebooks.entries[np.arange(len(codebooks.entries)), indexes].reshape(
        len(indexes), codebooks.dimensions
    )
    return _restore_nulls(
        codes,
        pa.array(
            list((decoded / 2**codebooks.fraction_bits).astype(float)),
            pa.list_(pa.float64()),
        ),
    )


def _restore_nulls(inputs: pa.Array, results: pa.Array) -> pa.Array:
    """Realign `results` with `inputs` by inserting a null for each null input."""
    null_mask = inputs.is_null().to_numpy(zero_copy_only=False)
    return results.take(pa.array(np.cumsum(~null_mask) - 1, mask=null_mask))
