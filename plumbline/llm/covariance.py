"""Single-pass, numerically stable mean and covariance of a vector column.

Each batch is centered on its own mean before multiplication, so a large common offset causes no catastrophic
cancellation. Partial moments are then merged pairwise across batches, tasks and groups of tasks (Chan, Golub and
LeVeque, 1979). Only partial moments are shuffled, and a single row is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall

from plumbline.session import shuffle_partitions

MAX_DIMENSIONS = 4096

_MOMENTS_SCHEMA = "count long, sums binary, scatter binary"


class Moments(NamedTuple):
    """The ``count``, ``sums`` and ``scatter`` matrix (summed outer products of deviations from the mean) of vectors.

    Integer sums are exact up to 2**53.
    """

    count: int
    sums: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Moments:
        sums = vectors.sum(axis=0)
        centered = vectors - sums / max(len(vectors), 1)
        return cls(len(vectors), sums, centered.T @ centered)

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance, normalized by ``count``."""
        return self.scatter / max(self.count, 1)

    def joined(self, other: Moments) -> Moments:
        """Merge the moments of two non-empty sets of vectors. Shorter vectors are treated as zero-padded."""
        width = max(len(self.sums), len(other.sums))
        count = self.count + other.count
        a, b = self._widened(width), other._widened(width)
        between_scatter = np.outer(a.mean - b.mean, a.mean - b.mean) * (
            a.count * b.count / count
        )
        return Moments(count, a.sums + b.sums, a.scatter + b.scatter + between_scatter)

    def _widened(self, width: int) -> Moments:
        padding = (0, width - len(self.sums))
        return Moments(
            self.count, np.pad(self.sums, padding), np.pad(self.scatter, padding)
        )


def is_finite_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-null and has only finite elements."""
    return forall(vector, lambda x: F.abs(x.cast("double")) < math.inf).eqNullSafe(True)


def to_padded_matrix(vectors: pa.ListArray, width: int = 0) -> np.ndarray:
    """Stack ``vectors`` as matrix rows, zero-padded to the longest vector or to ``width``, whichever is larger."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    if (width := lengths.max(initial=width)) > MAX_DIMENSIONS:
        raise ValueError(
            f"A vector has {width} entries, which is more than MAX_DIMENSIONS."
        )
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def compute_moments(df: DataFrame, vector: Column | str) -> Moments:
    """Compute the moments of vectors that pass :func:`is_finite_vector`. If none do, the count and dimension are 0."""
    vectors = df.select(vector).toDF("vector").filter(is_finite_vector("vector"))
    partials = vectors.select(col("vector").cast("array<double>")).mapInArrow(
        _compute_partial_moments, _MOMENTS_SCHEMA
    )
    for num_partitions in (math.isqrt(shuffle_partitions(df.sparkSession)), 1):
        partials = partials.repartition(num_partitions).mapInArrow(
            _merge_partial_moments, _MOMENTS_SCHEMA
        )
    return next(
        (_deserialize_moments(*row) for row in partials.collect()),
        Moments.of(np.zeros((0, 0))),
    )


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _reduce_and_serialize(
        Moments.of(to_padded_matrix(batch["vector"])) for batch in batches if len(batch)
    )


def _merge_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _reduce_and_serialize(
        _deserialize_moments(**row) for batch in batches for row in batch.to_pylist()
    )


def _reduce_and_serialize(partials: Iterable[Moments]) -> Iterator[pa.RecordBatch]:
    partials = iter(partials)
    if (first := next(partials, None)) is not None:
        count, sums, scatter = reduce(Moments.joined, partials, first)
        yield pa.record_batch(
            {"count": [count], "sums": [sums.tobytes()], "scatter": [scatter.tobytes()]}
        )


def _deserialize_moments(count: int, sums: bytes, scatter: bytes) -> Moments:
    sums_array = np.frombuffer(sums)
    return Moments(
        count,
        sums_array,
        np.frombuffer(scatter).reshape(len(sums_array), len(sums_array)),
    )
