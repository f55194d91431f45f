"""Refine single-precision eigenvectors of a symmetric matrix to double precision using matrix products.

See Ogita and Aishima, "Iterative refinement for symmetric eigenvalue decomposition" (2018) and its second
part, "Clustered eigenvalues" (2019).
"""

from __future__ import annotations

import numpy as np

EPSILON = np.finfo(np.float64).eps

# Eigenvalues are well separated if their gap exceeds this multiple of the initial solution's error. Each step
# then reduces the error by at least this factor, and convergence is quadratic away from clusters.
_SEPARATION = 200
_MAX_STEPS = 12


def refined_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return descending eigenvalues and unit eigenvector columns, each with its largest-magnitude entry positive."""
    vectors = _compute_eigenvectors(matrix, noise=EPSILON * np.abs(matrix).max())
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))])
    return values[order], (vectors * signs)[:, order]


def _compute_eigenvectors(matrix: np.ndarray, noise: float) -> np.ndarray:
    """Compute eigenvectors, recursing into each cluster because refinement only separates distinct clusters.

    After centring and rescaling, a cluster's eigenvalues are well separated even in single precision.
    """
    identity = np.eye(len(matrix))
    if np.abs(matrix - np.diag(np.diag(matrix))).max() <= noise:
        return identity
    shifted = (matrix + matrix.T) / 2 - np.diag(matrix).mean() * identity
    scaled = shifted / np.abs(shifted).max()
    approx_values, approx_vectors = (
        array.astype(np.float64) for array in np.linalg.eigh(scaled.astype(np.float32))
    )
    cluster_ids = _cluster_eigenvalues(scaled, approx_values, approx_vectors)
    vectors = _refine(scaled, approx_vectors, apart=cluster_ids[:, None] != cluster_ids)
    for cluster_id in np.flatnonzero(np.bincount(cluster_ids) > 1):
        basis = vectors[:, cluster_ids == cluster_id]
        vectors[:, cluster_ids == cluster_id] = basis @ _compute_eigenvectors(
            basis.T @ shifted @ basis, noise
        )
    return vectors


def _cluster_eigenvalues(
    matrix: np.ndarray, values: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Assign cluster IDs to ascending eigenvalues, grouping those the approximate solution cannot resolve.

    There are always at least two clusters.
    """
    residual = np.linalg.norm(vectors.T @ matrix @ vectors - np.diag(values), 2)
    ortho_error = np.linalg.norm(np.eye(len(matrix)) - vectors.T @ vectors, 2)
    gaps = np.diff(values, prepend=values[0])
    return np.cumsum(
        gaps
        > min(
            _SEPARATION * (residual + np.abs(values).max() * ortho_error),
            gaps.max() / 2,
        )
    )


def _refine(matrix: np.ndarray, vectors: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """Iteratively update X to X + XE, where E solves X^T X = I and, between clusters, X^T A X = 0 to first order."""
    prev_error = np.inf
    for _ in range(_MAX_STEPS):
        ortho_error = np.eye(len(matrix)) - vectors.T @ vectors
        projected = vectors.T @ matrix @ vectors
        # Symmetrize, since small eigenvalue gaps would amplify asymmetric rounding errors and distort the vectors.
        projected = (projected + projected.T) / 2
        error = np.abs(ortho_error).max() + np.abs(projected[apart]).max()
        if error >= prev_error / 2:
            break
        values = np.diag(projected) / (1 - np.diag(ortho_error))
        correction = np.divide(
            projected + values * ortho_error,
            values - values[:, None],
            out=ortho_error / 2,
            where=apart,
        )
        vectors = vectors + vectors @ correction
        prev_error = error
    return vectors
