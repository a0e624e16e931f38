"""PCA whitening of embeddings: centre them, project onto the leading principal components, and scale to unit variance.

The covariance is computed in one scan, without shuffling the vectors. Each batch is centred on its own mean before any
multiplication, and batches are merged with the correction of Chan, Golub and LeVeque (1983), so no precision is lost
when the mean is far larger than the spread. Each task emits one matrix, and these are combined by tree aggregation.
The size of the final matrix depends only on the dimension; :mod:`formlake.llm.spectrum` computes its components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake.llm.batches import offsets
from formlake.llm.spectrum import leading_eigenpairs
from formlake.llm.vectors import (
    FixedPointQuantiser,
    iter_vector_batches,
    pad_or_truncate,
)
from formlake.session import create_small_dataframe
from formlake.shipping import ship_library

_MOMENTS_SCHEMA = "size bigint, total binary, scatter binary"
_MODEL_SCHEMA = """
    size bigint, total array<double>, trace double, variances array<double>, components array<array<double>>,
    scale double, offset bigint
"""
_FAN_IN = 16


class Moments(NamedTuple):
    """The count, sum and scatter matrix (summed outer products of deviations from the mean) of a set of vectors."""

    size: int = 0
    total: np.ndarray = np.zeros(0)
    scatter: np.ndarray = np.zeros((0, 0))

    @classmethod
    def of_rows(cls, rows: np.ndarray) -> Moments:
        total = rows.sum(axis=0)
        centred = rows - total / max(len(rows), 1)
        return cls(len(rows), total, centred.T @ centred)

    @property
    def mean(self) -> np.ndarray:
        return self.total / max(self.size, 1)

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix, with ``size`` as the divisor."""
        return self.scatter / max(self.size, 1)

    def merge(self, other: Moments) -> Moments:
        """Combine the moments of two sets of vectors. Can also update stored moments incrementally with a new batch."""
        width = max(len(self.total), len(other.total))
        size = self.size + other.size
        mean_diff = pad_or_truncate(self.mean, width) - pad_or_truncate(
            other.mean, width
        )
        between = np.outer(mean_diff, mean_diff) * (
            self.size * other.size / max(size, 1)
        )
        within = pad_or_truncate(self.scatter, width, axes=2) + pad_or_truncate(
            other.scatter, width, axes=2
        )
        return Moments(
            size,
            pad_or_truncate(self.total, width) + pad_or_truncate(other.total, width),
            within + between,
        )


def compute_moments(
    vectors: DataFrame,
    column: str = "embedding",
    coding: FixedPointQuantiser | None = None,
) -> Moments:
    """Compute the moments of all vectors in ``column``, quantised with ``coding`` if given.

    Vectors that are null or contain a null or non-finite entry are skipped. Shorter vectors are zero-padded.
    Rows are not deduplicated, and other columns are ignored.
    """

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _stored(
            Moments.of_rows(rows)
            for batch in batches
            for _, rows in iter_vector_batches(batch[0], coding)
        )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _stored(_deserialise_moments(batches))

    spark = vectors.sparkSession
    ship_library(spark)
    num_partitions = spark.sparkContext.defaultParallelism
    merged = (
        vectors.select(column)
        .mapInArrow(compute_partials, _MOMENTS_SCHEMA)
        .repartition(num_partitions)
        .mapInArrow(merge, _MOMENTS_SCHEMA)
    )
    while num_partitions > _FAN_IN:
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        merged = merged.repartition(num_partitions).mapInArrow(merge, _MOMENTS_SCHEMA)
    return reduce(
        Moments.merge, _deserialise_moments(merged.toArrow().to_batches()), Moments()
    )


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """A fitted whitening transform. ``components`` has one unit-length row per entry of ``variances``, largest first.

    ``size`` and ``total`` are the count and sum of the training vectors, and ``trace`` is their total variance.
    """

    size: int
    total: np.ndarray
    trace: float
    variances: np.ndarray
    components: np.ndarray
    coding: FixedPointQuantiser | None = None

    @classmethod
    def of_moments(
        cls,
        moments: Moments,
        num_components: int,
        coding: FixedPointQuantiser | None = None,
    ) -> WhiteningModel:
        """Build a model with the leading ``num_components`` components, or fewer if the covariance has a lower rank.

        Empty input, a single vector or identical vectors yield no components. Tied variances get orthogonal components.
        """
        covariance = moments.covariance
        # Rounding error in the mean gives even identical vectors a non-zero variance.
        noise_floor = np.square(64 * np.spacing(moments.mean)).sum()
        eigenpairs = [
            pair
            for pair in leading_eigenpairs(covariance, num_components)
            if pair.value > noise_floor
        ]
        variances = np.array([pair.value for pair in eigenpairs])
        eigenvectors = np.array([pair.vector for pair in eigenpairs]).reshape(
            len(eigenpairs), len(covariance)
        )
        return cls(
            moments.size,
            moments.total,
            float(np.trace(covariance)),
            variances,
            eigenvectors,
            coding,
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> WhiteningModel:
        """Load a model saved by :meth:`write`. The round trip is bit-exact."""
        size, total, trace, variances, components, scale, offset = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        )
        eigenvectors = np.array(components).reshape(len(variances), len(total))
        coding = None if scale is None else FixedPointQuantiser(scale, offset)
        return cls(
            size, np.array(total), trace, np.array(variances), eigenvectors, coding
        )

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the model as one Parquet row in the new directory ``path``, so later vectors are whitened consistently."""
        params = (
            self.size,
            self.total.tolist(),
            self.trace,
            self.variances.tolist(),
            self.components.tolist(),
        )
        create_small_dataframe(
            spark, [(*params, *(self.coding or (None, None)))], _MODEL_SCHEMA
        ).coalesce(1).write.parquet(path)

    @property
    def mean(self) -> np.ndarray:
        return self.total / max(self.size, 1)

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return (self.variances / self.trace).tolist()

    def whiten(self, vector: Column | str) -> Column:
        """Return the whitened coordinates as an array; null if the vector is null or has a null or non-finite entry.

        Vectors are zero-padded or truncated to the fitted dimension.
        """

        def project(rows: np.ndarray) -> pa.Array:
            return _to_list_array(
                (rows - self.mean) @ self.components.T / np.sqrt(self.variances)
            )

        return _map_vectors(
            vector, len(self.total), self.coding, project, "array<double>"
        )

    def restore(self, coordinates: Column | str) -> Column:
        """Reconstruct a vector from whitened ``coordinates``. Malformed arrays are handled as in :meth:`whiten`.

        The only losses are the part of the original outside the retained components and the quantisation error.
        """

        def inverse_transform(whitened: np.ndarray) -> pa.Array:
            scale, offset = self.coding or (1, 0)
            return _to_list_array(
                (
                    whitened * np.sqrt(self.variances) @ self.components
                    + (self.mean - offset)
                )
                / scale
            )

        return _map_vectors(
            coordinates, len(self.variances), None, inverse_transform, "array<double>"
        )

    def deviation(self, vector: Column | str) -> Column:
        """Return a vector's squared distance from the mean, times ``size`` squared; null wherever :meth:`whiten` is.

        For integer-valued vectors, such as quantised ones, the result is an exact integer, so outliers can be ranked
        without rounding error. It is also null on 64-bit overflow.
        """

        def compute_deviation(rows: np.ndarray) -> pa.Array:
            # Centre on an integer near the mean so the products stay small regardless of the offset.
            floor_mean, remainder = np.divmod(self.total, max(self.size, 1))
            scaled_diffs = np.abs(self.size * (rows - floor_mean) - remainder)
            may_fit = np.square(scaled_diffs).sum(axis=1) < 1.5 * 2**63
            exact_sums = np.square(
                (scaled_diffs * may_fit[:, None]).astype(np.uint64)
            ).sum(axis=1)
            return pa.array(
                exact_sums.view(np.int64), mask=~may_fit | (exact_sums >= 2**63)
            )

        return _map_vectors(
            vector, len(self.total), self.coding, compute_deviation, "bigint"
        )


def fit(
    vectors: DataFrame,
    num_components: int,
    column: str = "embedding",
    coding: FixedPointQuantiser | None = None,
) -> WhiteningModel:
    """Fit a whitening model on all of ``vectors``. See :func:`compute_moments` and :meth:`WhiteningModel.of_moments`."""
    return WhiteningModel.of_moments(
        compute_moments(vectors, column, coding), num_components, coding
    )


def identity_error(whitened: DataFrame, column: str) -> float:
    """Return the maximum absolute difference between the covariance of ``column`` and the identity; 0 for no vectors.

    Use it to validate the fit on the training rows, or to detect embedding drift on later rows.
    """
    covariance = compute_moments(whitened, column).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _map_vectors(
    vector: Column | str,
    width: int,
    coding: FixedPointQuantiser | None,
    func: Callable[[np.ndarray], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``func`` to the valid vectors, padded or truncated to ``width`` entries; invalid vectors map to null."""
    ship_library(SparkSession.active())

    def apply_in_batches(vectors: pa.Array) -> pa.Array:
        results = [
            func(pad_or_truncate(rows, width)).take(
                pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
            )
            for is_valid, rows in iter_vector_batches(vectors, coding)
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_batches, return_type)(vector)


def _to_list_array(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        offsets(np.full(len(rows), rows.shape[1])).astype(np.int32), rows.ravel()
    )


def _stored(parts: Iterable[Moments]) -> pa.RecordBatch:
    size, total, scatter = reduce(Moments.merge, parts, Moments())
    return pa.record_batch(
        {"size": [size], "total": [total.tobytes()], "scatter": [scatter.tobytes()]}
    )


def _deserialise_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[Moments]:
    for batch in batches:
        for size, total, scatter in zip(*batch.columns):
            total = np.frombuffer(total.as_py())
            yield Moments(
                size.as_py(),
                total,
                np.frombuffer(scatter.as_py()).reshape(len(total), len(total)),
            )
