"""Compute the leading eigenvectors of a covariance matrix by spectral divide-and-conquer.

The polar factor of a shifted symmetric matrix is +1 on the eigenvectors above the shift and -1 on
the others, so it gives the projector onto an invariant subspace. Subspaces are split recursively.
Follows Nakatsukasa and Higham (2013), "Stable and efficient spectral divide and conquer
algorithms for the symmetric eigenvalue decomposition and the SVD".
"""

from __future__ import annotations

import numpy as np

_EPSILON = np.finfo(float).eps
_MAX_HALLEY_STEPS = 12
# Fallback shifts, as fractions of an offset from the mean that leaves eigenvalues on both sides.
_SHIFT_FRACTIONS = (0.31, -0.47, 0.73, -0.89, 0.11)


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor by QR-based dynamically weighted Halley steps (QDWH)."""
    size, lower_bound = len(matrix), _EPSILON
    factor = matrix / np.linalg.norm(matrix)
    for _ in range(_MAX_HALLEY_STEPS):
        a, b, c = _halley_weights(lower_bound)
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)]))
        previous = factor
        factor = b / c * factor + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        lower_bound = min(
            1.0, lower_bound * (a + b * lower_bound**2) / (1 + c * lower_bound**2)
        )
        if 1 - lower_bound < 10 * _EPSILON and np.linalg.norm(
            factor - previous
        ) < np.cbrt(_EPSILON):
            break
    return factor


def _halley_weights(lower_bound: float) -> tuple[float, float, float]:
    """Return the weights that map singular values in ``[lower_bound, 1]`` closest to 1."""
    d = np.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
    root = np.sqrt(1 + d)
    a = (
        root
        + np.sqrt(8 - 4 * d + 8 * (2 - lower_bound**2) / (lower_bound**2 * root)) / 2
    )
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def eigenvalue_tolerance(matrix: np.ndarray) -> float:
    """Return the tolerance within which eigenvalues are indistinguishable in double precision."""
    return 10 * len(matrix) * _EPSILON * float(np.linalg.norm(matrix))


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` eigenvalues in descending order, and their unit eigenvectors as rows.

    Subspaces containing only smaller eigenvalues are never split. Each vector's largest-magnitude
    entry is positive, and repeated eigenvalues get an arbitrary orthogonal eigenspace basis.
    """
    tolerance, eigenvectors, stack = (
        eigenvalue_tolerance(matrix),
        [],
        [(matrix, np.eye(len(matrix)))],
    )
    while len(eigenvectors) < min(k, len(matrix)):
        block, basis = stack.pop()
        if subspaces := _split_spectrum(block, tolerance):
            stack += [
                (subspace.T @ block @ subspace, basis @ subspace)
                for subspace in subspaces
            ]
        else:
            eigenvectors += list(basis.T)
    sign_normalized = [
        vector * np.sign(vector[np.abs(vector).argmax()]) for vector in eigenvectors[:k]
    ]
    vectors = np.reshape(sign_normalized, (len(sign_normalized), len(matrix)))
    eigenvalues = ((vectors @ matrix) * vectors).sum(axis=1)
    order = np.argsort(-eigenvalues, kind="stable")
    return eigenvalues[order], vectors[order]


def _split_spectrum(
    block: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return subspace bases below and above a shift, or None if all eigenvalues are equal."""
    size = len(block)
    identity = np.eye(len(block))
    block = (block + block.T) / 2
    mean = np.trace(block) / size
    if (spread := np.linalg.norm(block - mean * identity)) <= tolerance:
        return None
    for shift in (
        np.median(np.diag(block)),
        *(mean + s * spread / size for s in _SHIFT_FRACTIONS),
    ):
        projector = (polar_factor(block - shift * identity) + identity) / 2
        if not 0 < (rank := round(np.trace(projector))) < size:
            continue
        basis = np.random.default_rng(0).standard_normal((size, rank))
        for _ in range(2):
            basis, _ = np.linalg.qr(projector @ basis[:, :rank], mode="complete")
        upper_basis = basis[:, :rank]
        lower_basis = basis[:, rank:]
        # A shift equal to an eigenvalue gives no valid projector and leaves the subspaces coupled.
        is_projector = np.linalg.norm(projector @ lower_basis) < np.sqrt(_EPSILON)
        if (
            is_projector
            and np.linalg.norm(lower_basis.T @ block @ upper_basis) <= tolerance
        ):
            return lower_basis, upper_basis
    raise ArithmeticError("no shift splits the spectrum of the covariance")
