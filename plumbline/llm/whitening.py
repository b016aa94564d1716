"""PCA whitening: center embeddings and scale their leading principal components to unit variance.

Embeddings tend to be anisotropic, so a few directions dominate every similarity score. After whitening, all retained
components are uncorrelated and equally weighted (Su et al., 2021).
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, when

from plumbline.llm.covariance import is_finite_vector, compute_moments, to_padded_matrix
from plumbline.llm.eigen import EPSILON, leading_eigenpairs
from plumbline.sources.files import HadoopFileSystem

DEFAULT_COMPONENTS = 8
# Eigenvalues below this fraction of the largest are mostly rounding error, which whitening would amplify.
RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted model: input ``count`` and ``sums``, unit ``axes`` as columns, their ``variances`` and the total."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(self, spark: SparkSession, vector: Column | str) -> Column:
        """Return a vector's whitened components, or null if it is null or has a null or non-finite entry.

        Shorter vectors are zero-padded, and entries beyond the fitted dimensions are truncated.
        The broadcast projection holds at most ``MAX_DIMENSIONS`` values per component.
        """
        broadcast = spark.sparkContext.broadcast(
            (self.sums / max(self.count, 1), self.axes / np.sqrt(self.variances))
        )

        def project(vectors: pa.Array) -> pa.Array:
            mean, projection = broadcast.value
            values = (
                to_padded_matrix(vectors, len(mean))[:, : len(mean)] - mean
            ) @ projection
            offsets = np.arange(len(vectors) + 1, dtype=np.int32) * projection.shape[1]
            return pa.ListArray.from_arrays(
                offsets, values.ravel(), mask=vectors.is_null()
            )

        valid_vector = when(
            is_finite_vector(vector), col(vector) if isinstance(vector, str) else vector
        )
        return arrow_udf(project, "array<double>").asNondeterministic()(
            valid_vector.cast("array<double>")
        )

    def identity_error(
        self, vectors: DataFrame, vector_col: str = "embedding"
    ) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity; 0 for empty input.

        On the training data this is rounding error. On other data it measures embedding drift.
        """
        covariance = compute_moments(
            vectors, self.transform(vectors.sparkSession, vector_col)
        ).covariance
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file so the same transform can be applied to later embeddings and queries."""
        content = {
            field.name: np.asarray(getattr(self, field.name)).tolist()
            for field in fields(self)
        }
        HadoopFileSystem(spark, path).create_json(path, content)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WhiteningModel:
        content = HadoopFileSystem(spark, path).read_json(path)
        sums = np.array(content["sums"])
        variances = np.array(content["variances"])
        axes = np.reshape(content["axes"], (len(sums), len(variances)))
        return cls(content["count"], sums, axes, variances, content["total_variance"])


def fit_whitening(
    vectors: DataFrame,
    n_components: int = DEFAULT_COMPONENTS,
    *,
    vector_col: str = "embedding",
) -> WhiteningModel:
    """Fit up to ``n_components`` leading components on all rows in one pass, using the population covariance.

    Vectors that are null or have a null or non-finite entry are skipped, and duplicate rows are kept. Shorter vectors,
    including empty ones, are zero-padded. Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace.
    Zero-variance directions are dropped, so input with fewer than two distinct vectors produces no components.
    """
    if n_components < 1:
        raise ValueError("There must be at least one component.")
    moments = compute_moments(vectors, vector_col)
    covariance = moments.covariance
    if not np.isfinite(covariance).all():
        raise OverflowError(
            "The covariance does not fit a double; scale the vectors down."
        )
    variances, axes = leading_eigenpairs(covariance, n_components)
    noise_floor = float(np.square(1000 * EPSILON * moments.mean).sum())
    retained = variances > max(RANK_TOLERANCE * variances.max(initial=0), noise_floor)
    return WhiteningModel(
        moments.count,
        moments.sums,
        axes[:, retained],
        variances[retained],
        float(covariance.trace()),
    )


def whiten(
    vectors: DataFrame,
    model: WhiteningModel,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the id, the vector and its ``whitened`` components for every row, including null and duplicate ids.

    ``whitened`` is null for invalid vectors. There is no shuffle, other columns are ignored, and empty input produces
    no rows.
    """
    return vectors.select(
        id_col,
        vector_col,
        model.transform(vectors.sparkSession, vector_col).alias("whitened"),
    )
