"""Brute-force reference implementations of the statistics, following their textbook definitions."""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import count
from statistics import NormalDist

import numpy as np


def least_squares(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the OLS coefficients (intercept last) and residuals."""
    x_mean = x.mean(axis=0)
    slopes = np.linalg.lstsq(x - x_mean, y - y.mean(), rcond=None)[0]
    return (
        np.append(slopes, y.mean() - x_mean @ slopes),
        y - y.mean() - (x - x_mean) @ slopes,
    )


def ridge(x: np.ndarray, y: np.ndarray, alpha: float) -> np.ndarray:
    """Return the ridge coefficients (intercept last), using OLS augmented with one row per penalized coefficient."""
    penalty = math.sqrt(alpha) * np.eye(x.shape[1], x.shape[1] + 1)
    design = np.vstack([np.column_stack([x, np.ones(len(x))]), penalty])
    return np.linalg.lstsq(design, np.append(y, np.zeros(len(penalty))), rcond=None)[0]


def ridge_validation_error(x: np.ndarray, y: np.ndarray, alpha: float) -> float:
    fold_size, errors = len(y) // 6, []
    for start in range(len(y) - 5 * fold_size, len(y), fold_size):
        *slopes, intercept = ridge(x[:start], y[:start], alpha)
        errors.append(
            np.mean(
                (
                    y[start : start + fold_size]
                    - x[start : start + fold_size] @ slopes
                    - intercept
                )
                ** 2
            )
        )
    return float(np.mean(errors))


def variance_inflation_factor(x: np.ndarray, feature_index: int) -> float | None:
    feature = x[:, feature_index]
    if np.ptp(feature) == 0:
        return None
    unexplained_ratio = (
        least_squares(np.delete(x, feature_index, axis=1), feature)[1].var()
        / feature.var()
    )
    return 1 / unexplained_ratio if unexplained_ratio >= 1e-10 else None


def dickey_fuller(x: np.ndarray, constant: bool) -> tuple[int | None, float | None]:
    """Return the AIC-selected lag order and its t-statistic, fitting one regression per lag order."""
    diffs = np.diff(x)
    max_lags = math.ceil(12 * (len(x) / 100) ** 0.25)

    def fit(lags: int, start: int) -> tuple[float, float] | None:
        rows = np.arange(start, len(diffs))
        design = np.column_stack(
            [x[rows], *(diffs[rows - lag] for lag in range(1, lags + 1))]
        )
        if constant:
            design = np.column_stack([design, np.ones(len(rows))])
        pseudoinverse = np.linalg.pinv(design)
        coefficients = pseudoinverse @ diffs[rows]
        rss = np.sum((diffs[rows] - design @ coefficients) ** 2)
        if np.linalg.matrix_rank(design) < design.shape[1] or rss <= 1e-18 * np.sum(
            diffs**2
        ):
            return None
        standard_error = math.sqrt(
            rss / (len(rows) - design.shape[1]) * (pseudoinverse[0] @ pseudoinverse[0])
        )
        return (
            len(rows) * math.log(rss / len(rows)) + 2 * lags,
            coefficients[0] / standard_error,
        )

    fits = [fit(lags, max_lags) for lags in range(max_lags + 1)]
    if None in fits:
        return None, None
    best_lags = int(np.argmin([aic for aic, _ in fits]))
    return best_lags, fit(best_lags, best_lags)[1]


def adf(x: np.ndarray) -> tuple:
    """Return the lag order, t-statistic and p-value of the augmented Dickey-Fuller test."""
    lags, t = (
        dickey_fuller(x, constant=True) if len(x) >= 30 and np.ptp(x) else (None, None)
    )
    if t is None:
        return None, None, None
    z_small_p = 2.1659 + 1.4412 * t + 0.038269 * t**2
    z_large_p = 1.7339 + 0.93202 * t - 0.12745 * t**2 - 0.010368 * t**3
    return (
        lags,
        t,
        (
            0.0
            if t < -18.83
            else (
                1.0
                if t > 2.74
                else NormalDist().cdf(z_small_p if t <= -1.61 else z_large_p)
            )
        ),
    )


def engle_granger(target: np.ndarray, regressor: np.ndarray) -> tuple:
    """Return the lag order, t-statistic and p-value of the Engle-Granger cointegration test."""
    if len(target) < 30 or np.ptp(target) == 0 or np.ptp(regressor) == 0:
        return None, None, None
    residuals = least_squares(regressor[:, None], target)[1]
    if residuals.var() / target.var() <= 1.49e-6:
        return None, None, 0.0
    lags, t = dickey_fuller(residuals, constant=False)
    if t is None:
        return None, None, None
    z_small_p = 2.92 + 1.5012 * t + 0.039796 * t**2
    z_large_p = 2.1945 + 0.64695 * t - 0.29198 * t**2 - 0.042377 * t**3
    return (
        lags,
        t,
        (
            0.0
            if t < -18.86
            else (
                1.0
                if t > 0.92
                else NormalDist().cdf(z_small_p if t <= -2.62 else z_large_p)
            )
        ),
    )


def chain(
    root: str,
    stocks: Sequence[str],
    series: Sequence[str],
    p_value: Callable[[str, str], float | None],
    max_out_degree: int,
    max_layers: int | None,
) -> dict[tuple[str, str], int]:
    """Return the layer of each edge, using a breadth-first search that tests one pair at a time."""
    candidates = [*sorted(stocks), *sorted(series)]

    def is_significant(src: str, dst: str, alpha: float) -> bool:
        return src != dst and (p := p_value(src, dst)) is not None and p < alpha

    edges = {(root, dst): 1 for dst in candidates if is_significant(root, dst, 0.05)}
    out_degree = defaultdict(int)
    for layer in count(2):
        frontier = dict.fromkeys(
            dst
            for (_, dst), edge_layer in edges.items()
            if edge_layer == layer - 1 and dst in stocks
        )
        if not frontier or (max_layers and layer > max_layers):
            break
        for src in frontier:
            for dst in candidates:
                is_new = (src, dst) not in edges and (dst, src) not in edges
                if (
                    out_degree[src] < max_out_degree
                    and is_new
                    and is_significant(src, dst, 0.01)
                ):
                    edges[src, dst] = layer
                    out_degree[src] += 1
    return edges


def shortest_path_lengths(
    start: str, edges: Sequence[tuple[str, str]]
) -> dict[str, int]:
    """Return the hop count from ``start`` to every reachable node of an undirected graph."""
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in [b if a == node else a for a, b in edges if node in (a, b)]:
            if neighbor not in hops:
                hops[neighbor] = hops[node] + 1
                queue.append(neighbor)
    return hops


def mutual_information(x: np.ndarray, y: np.ndarray) -> float:
    """Return the Kraskov (KSG) nearest-neighbor estimate with k=3, computed from all pairwise distances."""
    if np.ptp(x) == 0 or np.ptp(y) == 0:
        return 0.0
    noise = np.random.default_rng(0).normal(scale=1e-10, size=(2, len(x)))
    points = np.stack([x / x.std(), y / y.std()]) + noise
    psi = (
        np.concatenate([[math.nan, 0], np.cumsum(1 / np.arange(1, len(x)))])
        - np.euler_gamma
    )
    total = 0.0
    for point in points.T:
        distances = abs(points - point[:, None])
        radius = np.partition(distances.max(axis=0), 3)[3]
        total += psi[np.sum(distances < radius, axis=1)].sum()
    return max(0.0, psi[len(x)] + psi[3] - total / len(x))


def fit_regression_tree(
    x: np.ndarray, y: np.ndarray, depth: int, min_split: int, min_leaf: int
) -> Callable[[np.ndarray], float]:
    """Fit a regression tree by exhaustive split search and return a function that predicts one row."""
    candidate_splits = []
    if depth and len(y) >= min_split and np.ptp(y):
        for feature, values in enumerate(x.T):
            distinct = np.unique(values)
            for threshold in (distinct[1:] + distinct[:-1]) / 2:
                left = y[values <= threshold]
                right = y[values > threshold]
                if min(len(left), len(right)) >= min_leaf:
                    candidate_splits.append(
                        (
                            left.var() * len(left) + right.var() * len(right),
                            feature,
                            threshold,
                        )
                    )
    if not candidate_splits:
        return lambda row: y.mean()
    _, feature, threshold = min(candidate_splits)
    left_mask = x[:, feature] <= threshold
    predict_left, predict_right = (
        fit_regression_tree(x[mask], y[mask], depth - 1, min_split, min_leaf)
        for mask in (left_mask, ~left_mask)
    )
    return lambda row: (
        predict_left(row) if row[feature] <= threshold else predict_right(row)
    )


def density(values: np.ndarray, grid: np.ndarray) -> np.ndarray:
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2)
    return kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))


def student_t_two_sided(t: float, dof: int) -> float:
    """Return the two-sided p-value by quadrature. With t = sqrt(dof) * tan(angle), the density is a power of cosine."""
    nodes, weights = np.polynomial.legendre.leggauss(400)

    def integrate_tail(angle: float) -> float:
        half_width = (math.pi / 2 - angle) / 2
        return (
            half_width * weights @ np.cos(angle + half_width * (nodes + 1)) ** (dof - 1)
        )

    return integrate_tail(math.atan(abs(t) / math.sqrt(dof))) / integrate_tail(0)
