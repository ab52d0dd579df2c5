"""Leading eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of ``A - shift * I`` has the eigenvalues 1 and -1, on the eigenvectors of A
above and below the shift. It so gives the projector on the upper ones, whose range is an
invariant subspace of A. Compressed to that subspace and to the rest, the matrix falls into
two smaller ones, until each holds a single component. Polar factors come from the
QR-based dynamically weighted Halley iteration (QDWH), which needs no inverse.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix without zero eigenvalues."""
    n = len(a)
    x = a / np.linalg.norm(a)
    low = EPS / 8  # a bound below all singular values of x
    for _ in range(12):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        h = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        b = (h - 1) ** 2 / 4
        c = h + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))
        new = b / c * x + (h - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        new = (new + new.T) / 2
        done = np.linalg.norm(new - x) < np.cbrt(EPS) and abs(1 - low) < 10 * EPS
        x, low = new, min(low * (h + b * low**2) / (1 + c * low**2), 1.0)
        if done:
            break
    return x


def split_spectrum(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below a shift near the mean
    eigenvalue, or None if all eigenvalues are equal."""
    n = len(a)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    if n == 1 or spread <= 4 * EPS * np.linalg.norm(a):
        return None
    # The mean always has eigenvalues on both sides. Should one lie on it, move a little.
    for step in (0, 1, -1, 2, -2, 3, -3):
        upper = (polar_factor(a - (mean + step * spread / (8 * n)) * np.eye(n)) + np.eye(n)) / 2
        rank = round(np.trace(upper))
        if 0 < rank < n and np.linalg.norm(upper @ upper - upper) < 1e-10 * n:
            basis = np.random.default_rng(rank).standard_normal((n, rank))
            for _ in range(3):
                basis, _ = np.linalg.qr(upper @ basis)
            full, _ = np.linalg.qr(basis, mode="complete")
            return basis, full[:, rank:]
    return None


def leading_components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit
    eigenvectors as columns (all of them if there are fewer)."""

    def largest(part: np.ndarray, wanted: int) -> np.ndarray:
        bases = split_spectrum(part)
        if bases is None:
            return np.eye(len(part))[:, :wanted]
        found = []
        for basis in bases:
            if wanted > 0:
                inner = basis.T @ part @ basis
                found.append(basis @ largest((inner + inner.T) / 2, min(wanted, basis.shape[1])))
                wanted -= found[-1].shape[1]
        return np.hstack(found)

    if not len(a) or not np.linalg.norm(a):
        return np.zeros(min(count, len(a))), np.eye(len(a))[:, :count]
    vectors = largest(a, min(count, len(a)))
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
