"""Least-squares building blocks."""

import numpy as np


def centre_masked(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Centre each row on its mean over the positions where ``mask`` is true, and set the rest to 0.

    Subtracting the first selected value beforehand makes a constant row exactly 0, whatever its magnitude.
    """
    values = np.broadcast_to(values, mask.shape)
    first = np.take_along_axis(values, mask.argmax(axis=1, keepdims=True), axis=1)
    shifted = np.subtract(values, first, out=np.zeros(mask.shape), where=mask)
    mean = shifted.sum(axis=1, keepdims=True) / np.maximum(
        np.count_nonzero(mask, axis=1, keepdims=True), 1
    )
    return np.subtract(shifted, mean, out=shifted, where=mask)


def ridge_path(
    x: np.ndarray, y: np.ndarray, alphas: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ridge regression for all alphas with one SVD; return intercepts and (features, alphas) coefficients."""
    x_mean = x.mean(axis=0)
    u, s, vt = np.linalg.svd(x - x_mean, full_matrices=False)
    shrunk = (s * (u.T @ (y - y.mean())))[:, None] / (s[:, None] ** 2 + alphas)
    coefficients = vt.T @ shrunk
    coefficients[np.ptp(x, axis=0) == 0] = 0
    return y.mean() - x_mean @ coefficients, coefficients
