"""PCA whitening: project embeddings onto their top principal components and scale to unit variance.

Fitting takes two passes over all rows, one for the mean and one for the scatter matrix. Tasks
pre-aggregate before any shuffle, and only a d x d matrix is collected for d-dimensional vectors.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    desc,
    floor,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_add,
    try_multiply,
    when,
    zip_with,
)
from pyspark.sql.types import IntegralType

from inboxframe.distributed.slicing import long_array
from inboxframe.llm.corpus import adds_columns
from inboxframe.llm.expressions import let
from inboxframe.llm.spectrum import leading_eigenpairs
from inboxframe.llm.workers import map_column, prepare_workers

# Doubles represent every integer up to this value exactly.
MAX_FIXED_POINT_VALUE = 2.0**53

_EXACT_DECIMAL_TYPE = "decimal(38,0)"


@dataclass(frozen=True)
class Moments:
    """Vector count, per-dimension sums and population covariance (divisor n)."""

    count: int
    sums: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted model: ``variances`` in descending order, and unit-length ``components`` as rows."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def fit_whitening(rows: DataFrame, components: int) -> WhiteningModel:
    """Fit the top principal components of all valid ``embedding`` vectors.

    A vector is invalid if it is null or empty, contains a null or non-finite element, or does not
    have the most common length. Duplicate rows are kept, and other columns are ignored. Returns
    fewer components than requested if the covariance has lower rank, and none for empty input or
    identical vectors. Components with equal variance are still orthogonal.
    """
    moments = measure(rows, "embedding")
    return WhiteningModel(moments, *leading_eigenpairs(moments.covariance, components))


@adds_columns(reads=["embedding"], writes=["whitened"])
def whiten(rows: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add a ``whitened`` vector column, null for invalid embeddings, without a shuffle.

    Rows are processed independently, so duplicates are preserved and empty input gives empty
    output. Other columns pass through, including nulls, unless they share the output column's name.
    """
    mean = model.moments.sums / max(model.moments.count, 1)
    projection = model.components.T / np.sqrt(model.variances)

    def project(vectors: pa.Array) -> list[pa.Array]:
        is_valid = (_lengths_if_finite(vectors) == len(mean)) & (len(mean) > 0)
        values = (_to_matrix(vectors, is_valid, len(mean)) - mean) @ projection
        offsets = np.cumulative_sum(
            is_valid * values.shape[1], dtype=np.int32, include_initial=True
        )
        return [
            pa.ListArray.from_arrays(offsets, values.ravel(), mask=pa.array(~is_valid))
        ]

    return map_column(
        rows, "embedding", project, "whitened array<double>", keep_input=True
    )


def measure(rows: DataFrame, column: str) -> Moments:
    """Compute the moments of the valid vectors in a column. Integer sums are exact.

    Vectors are centred before they are multiplied, to avoid losing precision when the mean is large.
    """
    prepare_workers(rows.sparkSession)
    vectors = rows.select(column)
    is_integral = isinstance(vectors.schema[0].dataType.elementType, IntegralType)
    sums_schema = (
        f"size long, n long, sums array<{'long' if is_integral else 'double'}>"
    )
    modal_size_stats = (
        vectors.mapInArrow(
            partial(_compute_partial_sums, np.int64 if is_integral else np.float64),
            sums_schema,
        )
        .select("size", "n", posexplode("sums"))
        .groupBy("size", "pos")
        .agg(F.sum("n").alias("n"), F.sum("col").alias("total"))
        .groupBy("size", "n")
        .agg(sort_array(collect_list(struct("pos", "total")))["total"].alias("sums"))
        .orderBy(desc("n"), "size")
        .first()
    )
    if modal_size_stats is None:
        return Moments(0, np.empty(0, int), np.empty((0, 0)))
    count = modal_size_stats.n
    sums = np.array(modal_size_stats.sums)
    partial_scatters = vectors.mapInArrow(
        partial(_compute_scatter_matrix, sums / count), "cell long, product double"
    )
    cells = (
        partial_scatters.groupBy("cell")
        .agg(F.sum("product").alias("sum"))
        .toArrow()
        .sort_by("cell")
    )
    covariance = np.empty((len(sums), len(sums)))
    upper_indices = np.triu_indices(len(sums))
    covariance[upper_indices] = covariance.T[upper_indices] = (
        cells["sum"].to_numpy() / count
    )
    return Moments(count, sums, covariance)


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute difference between the ``whitened`` covariance and the identity."""
    covariance = measure(whitened.select("whitened"), "whitened").covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def to_fixed_point(vector: Column, scale: int, zero_point: int) -> Column:
    """Quantize each element of a vector to ``floor(x * scale) + zero_point``.

    Elements that are non-finite or whose scaled magnitude exceeds ``MAX_FIXED_POINT_VALUE`` become
    null.
    """

    def quantize(element: Column) -> Column:
        scaled = element.cast("double") * scale
        return when(F.abs(scaled) <= MAX_FIXED_POINT_VALUE, floor(scaled) + zero_point)

    return transform(vector, quantize)


def squared_deviation(vector: Column, moments: Moments) -> Column:
    """Return an integer vector's squared distance from the mean, times n squared, as an exact decimal.

    The distance is computed from the integer part of the mean, so that the sums over dimensions
    fit in longs, and then corrected for the remainder. Returns null on long or decimal overflow.
    """
    floor_mean, remainders = (
        part.tolist() for part in divmod(moments.sums, max(moments.count, 1))
    )

    def to_decimal(number: Column | int) -> Column:
        return lit(number if isinstance(number, Column) else str(number)).try_cast(
            _EXACT_DECIMAL_TYPE
        )

    def dot(left: Column, right: Column) -> Column:
        products = zip_with(left, right, lambda x, y: try_multiply(x, y))
        return to_decimal(
            aggregate(products, lit(0).cast("long"), lambda acc, x: try_add(acc, x))
        )

    def correct_for_remainder(deltas: Column) -> Column:
        n = to_decimal(moments.count)
        constant = to_decimal(sum(remainder**2 for remainder in remainders))
        per_vector = try_multiply(n, dot(deltas, deltas)) - 2 * dot(
            deltas, long_array(remainders)
        )
        return try_add(try_multiply(n, per_vector), constant)

    return let(
        zip_with(vector, long_array(floor_mean), lambda x, mean: x - mean),
        correct_for_remainder,
    )


def _compute_partial_sums(
    total_type: type, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts, sums = Counter(), defaultdict(int)
    for batch in batches:
        lengths = _lengths_if_finite(batch[0])
        for size in np.unique(lengths[lengths > 0]).tolist():
            matrix = _to_matrix(batch[0], lengths == size, size)
            counts[size] += len(matrix)
            sums[size] += matrix.sum(axis=0, dtype=total_type)
    for size, count in counts.items():
        yield pa.record_batch({"size": [size], "n": [count], "sums": [sums[size]]})


def _compute_scatter_matrix(
    mean: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    scatter = np.zeros((len(mean), len(mean)))
    for batch in batches:
        centred = (
            _to_matrix(batch[0], _lengths_if_finite(batch[0]) == len(mean), len(mean))
            - mean
        )
        scatter += centred.T @ centred
    cells = scatter[np.triu_indices(len(mean))]
    yield pa.record_batch({"cell": np.arange(len(cells)), "product": cells})


def _lengths_if_finite(vectors: pa.ListArray) -> np.ndarray:
    """Return each vector's length, or 0 if it is null or contains a null or non-finite element."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy().copy()
    invalid_indices = np.flatnonzero(
        ~np.isfinite(vectors.flatten().to_numpy(zero_copy_only=False))
    )
    lengths[np.cumsum(lengths).searchsorted(invalid_indices, "right")] = 0
    return lengths


def _to_matrix(vectors: pa.ListArray, mask: np.ndarray, dimensions: int) -> np.ndarray:
    return vectors.filter(mask).flatten().to_numpy().reshape(mask.sum(), dimensions)
