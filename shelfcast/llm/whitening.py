"""PCA whitening: center embeddings, project them onto their principal components, and scale to unit variance.

The first pass sums the vectors and the second sums the outer products of the centered vectors, so a large
common offset causes no loss of precision. Each task accumulates one matrix, Spark sums the matrices by row,
and only the total is collected.

Moments are mergeable, so saved moments can be updated incrementally without rescanning earlier vectors.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_max, array_min, size, struct

from shelfcast.errors import DataQualityError, SettingsError
from shelfcast.functions.logic import holds
from shelfcast.llm.arrays import list_array
from shelfcast.llm.eigen import EPSILON, refined_eigenpairs
from shelfcast.llm.frames import column, with_batch_columns
from shelfcast.sources.folders import Folder, stored

# The covariance is collected and the components are broadcast; each takes 128 MB at this dimension.
MAX_DIMENSIONS = 4096

_MATRIX_ROW_SCHEMA = "line int, sums array<double>"


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-empty and all its elements are finite. Never returns null."""
    elements = vector.cast("array<double>")
    # Unlike lambdas, these functions support codegen. array_contains returns null given a null element and no NaN.
    is_bounded = (array_min(elements) > -np.inf) & (array_max(elements) < np.inf)
    return holds(~array_contains(elements, np.nan) & is_bounded)


def distinct_vectors(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """Deduplicate and materialize the valid vectors, so heavy duplicates cannot become a principal component."""
    return stored(
        embeddings.filter(is_valid_vector(column(vector)))
        .select(column(vector).alias("embedding"))
        .distinct()
    )


class _Saveable:
    """Mixin that losslessly serializes a dataclass's numeric and array fields."""

    def save(self, folder: Folder) -> None:
        """Publish a new version to the folder. Partially written versions are never loaded."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        with folder.publish() as version_dir:
            version_dir.write_bytes(
                f"{type(self).__name__.lower()}.npz", buffer.getvalue()
            )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load the latest version saved in the folder."""
        with np.load(
            io.BytesIO(
                folder.require_latest().read_bytes(f"{cls.__name__.lower()}.npz")
            )
        ) as saved:
            return cls(
                **{
                    name: values if values.ndim else values.item()
                    for name, values in saved.items()
                }
            )


@dataclass(frozen=True, eq=False)
class Moments(_Saveable):
    """Count, mean and population covariance of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, embeddings: DataFrame, vector: str = "embedding") -> Moments:
        """Compute moments over the valid vectors of the most common dimension; ties go to the larger dimension."""
        valid_df = embeddings.filter(is_valid_vector(column(vector))).select(
            column(vector).cast("array<double>").alias("v")
        )
        dim_counts = valid_df.groupBy(size("v").alias("width")).count()
        count, dim = dim_counts.agg(F.max(struct("count", "width"))).first()[0] or (
            0,
            0,
        )
        if dim > MAX_DIMENSIONS:
            raise SettingsError(
                f"vectors may have {MAX_DIMENSIONS} dimensions, not {dim}"
            )
        if not count:
            return cls(0, np.zeros(0), np.zeros((0, 0)))
        vectors = valid_df.filter(size("v") == dim)
        approx_mean = (
            _sum_over_batches(vectors, lambda rows: rows.sum(axis=0, keepdims=True))[0]
            / count
        )

        def compute_centered_sums(rows: np.ndarray) -> np.ndarray:
            centered = rows - approx_mean
            return np.vstack([centered.T @ centered, centered.sum(axis=0)])

        means = _sum_over_batches(vectors, compute_centered_sums) / count
        if not np.isfinite(means).all():
            raise DataQualityError(
                "the vectors are too large for their covariance to be a finite number"
            )
        return cls(
            count, approx_mean + means[-1], means[:-1] - np.outer(means[-1], means[-1])
        )

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two sets of vectors using the update formula of Chan, Golub and LeVeque (1979)."""
        if not (self.count and other.count):
            return self if self.count else other
        if len(self.mean) != len(other.mean):
            raise DataQualityError(
                f"vectors of {len(self.mean)} and {len(other.mean)} dimensions cannot be pooled"
            )
        count = self.count + other.count
        delta = other.mean - self.mean
        self_weight = self.count / count
        other_weight = other.count / count
        covariance = (
            self_weight * self.covariance
            + other_weight * other.covariance
            + self_weight * other_weight * np.outer(delta, delta)
        )
        return Moments(count, self.mean + other_weight * delta, covariance)


@dataclass(frozen=True, eq=False)
class Whitening(_Saveable):
    """A fitted whitening model. The columns of ``components`` are unit eigenvectors, by descending ``variances``."""

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls,
        embeddings: DataFrame,
        n_components: int | None = None,
        vector: str = "embedding",
    ) -> Whitening:
        """Fit on all rows, including duplicates. Use ``distinct_vectors`` to deduplicate them first.

        Vectors are skipped if they are null or empty, contain a null or non-finite element, or differ from the
        most common dimension. Zero-variance directions cannot be scaled and are dropped, so empty input or a single
        vector yields no components. Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace.
        """
        return cls.from_moments(Moments.of(embeddings, vector), n_components)

    @classmethod
    def from_moments(
        cls, moments: Moments, n_components: int | None = None
    ) -> Whitening:
        """Fit from precomputed moments without reading any rows."""
        if n_components is not None and n_components < 1:
            raise SettingsError("whitening needs at least one component")
        if not moments.count:
            return cls(0, moments.mean, moments.covariance, np.zeros(0), 0.0)
        eigenvalues, eigenvectors = refined_eigenpairs(moments.covariance)
        tolerance = len(eigenvalues) * (
            EPSILON * eigenvalues[0] + (EPSILON * np.abs(moments.mean).max()) ** 2
        )
        selected = np.flatnonzero(eigenvalues > tolerance)[:n_components]
        return cls(
            moments.count,
            moments.mean,
            eigenvectors[:, selected],
            eigenvalues[selected],
            float(np.trace(moments.covariance)),
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(self, embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
        """Add or replace the ``whitened`` column, which is null for invalid vectors and those of the wrong dimension.

        All rows and other columns are preserved, and identical vectors produce identical results.
        """
        dim = len(self.mean)
        scaled_components = self.components / np.sqrt(self.variances)
        broadcast_params = embeddings.sparkSession.sparkContext.broadcast(
            (self.mean, scaled_components)
        )

        def whiten(vectors: pa.Array) -> Iterator[list[pa.Array]]:
            mean, projection = broadcast_params.value
            is_valid = pc.list_value_length(vectors).fill_null(0).to_numpy() == (
                dim or -1
            )
            rows = (
                vectors.filter(is_valid)
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(is_valid.sum(), dim)
            )
            is_valid[is_valid] = is_finite = np.isfinite(rows).all(axis=1)
            offsets = np.append(0, np.cumsum(is_valid * projection.shape[1])).astype(
                np.int32
            )
            whitened = ((rows[is_finite] - mean) @ projection).ravel()
            yield [
                pa.ListArray.from_arrays(offsets, whitened, mask=pa.array(~is_valid))
            ]

        return with_batch_columns(
            embeddings,
            column(vector).cast("array<double>"),
            "whitened array<double>",
            whiten,
        )

    def identity_error(self, embeddings: DataFrame, vector: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity, or 0 if empty.

        This measures rounding error on the training data and embedding drift on new data.
        """
        covariance = Moments.of(
            self.transform(embeddings, vector), "whitened"
        ).covariance
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _sum_over_batches(
    vectors: DataFrame, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``batch_fn`` to each batch of a column of equal-length vectors and sum the resulting matrices."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(batch_fn(_to_matrix(batch[0])) for batch in batches if len(batch))
        if np.ndim(total):
            yield _matrix_to_batch(np.arange(len(total)), total)

    def merge_partial_sums(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            _to_matrix(batch["sums"]).sum(axis=0, keepdims=True) for batch in batches
        )
        yield _matrix_to_batch(np.array([key[0].as_py()]), total)

    matrix_rows = (
        vectors.mapInArrow(sum_partition, _MATRIX_ROW_SCHEMA)
        .groupBy("line")
        .applyInArrow(merge_partial_sums, _MATRIX_ROW_SCHEMA)
    )
    return _to_matrix(matrix_rows.toArrow().sort_by("line")["sums"].combine_chunks())


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _matrix_to_batch(row_indices: np.ndarray, matrix: np.ndarray) -> pa.RecordBatch:
    sums = list_array(matrix.ravel(), [matrix.shape[1]] * len(matrix))
    return pa.record_batch([row_indices.astype(np.int32), sums], ["line", "sums"])
