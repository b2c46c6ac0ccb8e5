"""PCA whitening: project embeddings onto their principal axes and scale to unit variance.

Spark aggregates the vectors into their sums and covariance matrix, in one scan each. The matrix size
depends only on the dimensionality, and :mod:`~ratecast.llm.feast` computes its leading eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ratecast.llm.feast import largest_eigenpairs

MAX_DIMENSIONS = 4096


def is_finite_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite elements. The result is never null."""
    # Spark orders NaN above infinity.
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


def quantise(vector: Column | str, scale: int) -> Column:
    """Quantise each element ``x`` to the integer ``floor(x * scale)``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def _as_matrix(vectors: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as rows, truncated or zero-padded to ``dimensions``, and a mask of null or non-finite ones."""
    rows = vectors.value_parent_indices().to_numpy()
    offsets = vectors.offsets.to_numpy()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    columns = np.arange(len(rows)) + offsets[0] - offsets[rows]
    matrix = np.zeros((len(vectors), dimensions))
    is_valid = (columns < dimensions) & np.isfinite(values)
    matrix[rows[is_valid], columns[is_valid]] = values[is_valid]
    n_non_finite = np.bincount(rows[~np.isfinite(values)], minlength=len(vectors))
    return matrix, (n_non_finite > 0) | vectors.is_null().to_numpy(zero_copy_only=False)


@dataclass(frozen=True, eq=False)
class Moments:
    """Vector statistics: ``count``, element-wise ``sums`` (exact for integers) and population ``covariance``."""

    count: int
    sums: tuple[float, ...]
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> Moments:
        """Compute the moments of the finite vectors in a column. Shorter vectors are zero-padded.

        Vectors are centred before multiplication to avoid precision loss from a large mean. Each task
        aggregates locally, so only one matrix per task is shuffled. Raises ``ValueError`` if the
        vectors have more than ``MAX_DIMENSIONS`` dimensions.
        """
        vectors = df.select(F.col(column).alias("vector")).filter(
            is_finite_vector("vector")
        )
        count, sums = _count_and_sums(vectors)
        mean = np.array([total / count for total in sums])

        def compute_partial_scatter(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            scatter = np.zeros((len(mean), len(mean)))
            for batch in batches:
                centred = _as_matrix(batch["vector"], len(mean))[0] - mean
                scatter += centred.T @ centred
            flat_indices = np.flatnonzero(np.triu(scatter))
            yield pa.record_batch(
                {"cell": flat_indices, "product": scatter.flat[flat_indices]}
            )

        products = vectors.mapInArrow(
            compute_partial_scatter, "cell bigint, product double"
        )
        totals = (
            products.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
        )
        upper = np.zeros((len(mean), len(mean)))
        upper.flat[totals["cell"].to_numpy()] = totals["product"].to_numpy() / max(
            count, 1
        )
        return cls(count, sums, upper + np.triu(upper, 1).T)

    @property
    def mean(self) -> np.ndarray:
        """The mean vector."""
        return np.array([total / self.count for total in self.sums])

    def deviation(self, vector: Column | str) -> Column:
        """Return an integer vector's exact squared distance from the mean times ``count ** 2``.

        The result is null on 64-bit overflow.
        """
        # Subtract the integer part of the mean first to keep the products small.
        parts = [divmod(total, self.count) for total in self.sums]
        quotients, remainders = (
            F.lit([pair[i] for pair in parts]).cast("array<bigint>") for i in (0, 1)
        )

        def centre_and_scale(x: Column, quotient: Column) -> Column:
            return F.try_multiply(
                F.try_subtract(F.coalesce(x, F.lit(0)), quotient), F.lit(self.count)
            )

        def add_square(acc: Column, x: Column) -> Column:
            return F.try_add(acc, F.try_multiply(x, x))

        diffs = F.zip_with(
            F.zip_with(vector, quotients, centre_and_scale),
            remainders,
            lambda a, b: F.try_subtract(a, b),
        )
        return F.aggregate(diffs, F.lit(0).cast("bigint"), add_square)


def _count_and_sums(vectors: DataFrame) -> tuple[int, tuple[float, ...]]:
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    # Prepend a 1 to every vector so that the first sum is the row count.
    entries = vectors.select(
        F.posexplode(F.concat(F.array(F.lit(1)), "vector")).alias("place", "entry")
    )
    totals = entries.groupBy("place").agg(
        F.sum(F.col("entry").cast("decimal(28, 0)" if is_integral else "double"))
    )
    count, *sums = [
        total for _, total in totals.orderBy("place").take(MAX_DIMENSIONS + 2)
    ] or [0]
    if len(sums) > MAX_DIMENSIONS:
        raise ValueError(f"The vectors have more than {MAX_DIMENSIONS} dimensions")
    return int(count), tuple(map(int if is_integral else float, sums))


@dataclass(frozen=True, eq=False)
class Whitening:
    """A PCA whitening model: training ``moments``, principal ``axes`` as columns, and descending ``variances``."""

    moments: Moments
    variances: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, components: int, column: str = "embedding"
    ) -> Whitening:
        """Fit the top ``components`` principal axes of a column's finite vectors. Rows are not deduplicated.

        Null vectors, vectors with null or non-finite elements, and other columns are ignored.
        Zero-variance axes are dropped, so fewer may be returned, and none for an empty table or a
        single vector. Axes with equal variance form an arbitrary orthogonal basis of their eigenspace.
        """
        if components < 1:
            raise ValueError("At least one component must be asked for")
        moments = Moments.of(df, column)
        return cls(moments, *largest_eigenpairs(moments.covariance, components))

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / np.trace(self.moments.covariance)

    def whiten(self, vector: Column | str) -> Column:
        """Return the whitened vector, or null if it is not finite. Dimensions beyond the fitted ones are ignored."""
        mean = self.moments.mean
        projection = self.axes / np.sqrt(self.variances)

        def whiten_batch(vectors: pa.Array) -> pa.Array:
            matrix, is_invalid = _as_matrix(vectors, len(mean))
            offsets = np.arange(len(vectors) + 1, dtype=np.int32) * projection.shape[1]
            return pa.ListArray.from_arrays(
                offsets,
                ((matrix - mean) @ projection).ravel(),
                mask=pa.array(is_invalid),
            )

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
        return F.arrow_udf(whiten_batch, "array<double>").asNondeterministic()(vector)

    def transform(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Add or replace the ``whitened`` column. Other columns pass through."""
        return df.withColumn("whitened", self.whiten(column))

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity matrix."""
        covariance = Moments.of(self.transform(df, column), "whitened").covariance
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
