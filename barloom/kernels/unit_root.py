"""Vectorised Dickey-Fuller and Engle-Granger statistics for batches of series."""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from barloom.kernels.regression import centre_masked

MIN_OBSERVATIONS = 30
# A pair is treated as perfectly collinear if its unexplained variance ratio (1 - R^2) is at most this.
PERFECT_FIT_TOLERANCE = 1.49e-6
# A regression is singular, or a perfect fit, if at most this fraction of a variable's sum of squares is
# unexplained by the preceding variables.
SINGULAR_TOLERANCE = 1e-12

# MacKinnon (1994) response surfaces, keyed by number of series: the valid range of t, the cutoff between
# the two polynomials, and the coefficients below and above the cutoff, in order of increasing degree.
P_VALUE_SURFACES = {
    1: (
        (-18.83, 2.74),
        -1.61,
        (2.1659, 1.4412, 0.038269),
        (1.7339, 0.93202, -0.12745, -0.010368),
    ),
    2: (
        (-18.86, 0.92),
        -2.62,
        (2.92, 1.5012, 0.039796),
        (2.1945, 0.64695, -0.29198, -0.042377),
    ),
}


def unit_root_p_values(t: np.ndarray, n_series: int) -> np.ndarray:
    """Return approximate p-values for unit-root statistics, propagating NaN."""
    (t_min, t_max), cutoff, lower_coefs, upper_coefs = P_VALUE_SURFACES[n_series]
    z_scores = np.where(
        t <= cutoff, np.polyval(lower_coefs[::-1], t), np.polyval(upper_coefs[::-1], t)
    )
    p_values = np.array([math.erfc(-z / math.sqrt(2)) / 2 for z in z_scores])
    return np.select([t < t_min, t > t_max], [0.0, 1.0], p_values)


def adf_test(values: np.ndarray) -> tuple[float, float, float]:
    """Run the augmented Dickey-Fuller test with a constant; return lags, t and p-value, or NaN if untestable."""
    if len(values) < MIN_OBSERVATIONS or np.ptp(values) == 0:
        return math.nan, math.nan, math.nan
    lags, t = batch_adf_statistics(
        (values - values.mean())[None], np.array([len(values)]), constant=True
    )
    return lags[0], t[0], unit_root_p_values(t, 1)[0]


def engle_granger_test(target: np.ndarray, partners: np.ndarray) -> np.ndarray:
    """Test ``target`` for cointegration with each row of ``partners``, using positions where neither is NaN.

    Returns four rows: observation count, lags, t and p-value, with NaN where a value cannot be computed.
    """
    valid_mask = ~np.isnan(partners) & ~np.isnan(target)
    n = np.count_nonzero(valid_mask, axis=1)
    if len(target) < MIN_OBSERVATIONS:
        return np.vstack([n, np.full((3, len(n)), np.nan)])
    x = centre_masked(partners, valid_mask)
    y = centre_masked(target, valid_mask)
    sxx, syy = np.vecdot(x, x), np.vecdot(y, y)
    testable = (n >= MIN_OBSERVATIONS) & (sxx > 0) & (syy > 0)
    x *= (np.vecdot(x, y) / np.where(testable, sxx, 1))[:, None]
    residuals = np.subtract(y, x, out=y)
    collinear = testable & (
        np.vecdot(residuals, residuals) <= PERFECT_FIT_TOLERANCE * syy
    )

    lags, t = np.full((2, len(n)), np.nan)
    if (to_test := testable & ~collinear).any():
        compacted = np.zeros((to_test.sum(), n[to_test].max()))
        compacted[np.arange(compacted.shape[1]) < n[to_test, None]] = residuals[
            valid_mask & to_test[:, None]
        ]
        lags[to_test], t[to_test] = batch_adf_statistics(
            compacted, n[to_test], constant=False
        )
    return np.stack([n, lags, t, np.where(collinear, 0.0, unit_root_p_values(t, 2))])


def batch_adf_statistics(
    levels: np.ndarray, n: np.ndarray, constant: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the AIC-selected lag order and the level's t-statistic for the first ``n`` values of each row.

    The design matrix is never materialised. Cross-products of lagged differences are autocovariances minus a
    few rows at each end, and one Cholesky factor gives the residual sum of squares of every nested lag order.
    """
    max_lags = np.ceil(12 * np.sqrt(np.sqrt(n / 100))).astype(int)
    k = max_lags.max()
    n_diffs = levels.shape[1] - 1
    n_base = 1 + constant
    valid_mask = np.arange(n_diffs) < (n - 1)[:, None]

    # Variable order: the constant (if any), the level, the first difference, and its lags 1..k.
    base_vars = np.zeros((len(n), n_base, n_diffs + k))
    base_vars[:, :-1, :n_diffs] = valid_mask[:, None]
    np.copyto(base_vars[:, -1, :n_diffs], levels[:, :-1], where=valid_mask)
    diffs = np.zeros((len(n), n_diffs + 2 * k))
    np.subtract(levels[:, 1:], levels[:, :-1], out=diffs[:, k:-k], where=valid_mask)
    lagged_diffs = sliding_window_view(diffs, n_diffs + k, axis=1)[:, ::-1]

    lag_range = np.arange(k + 1)
    tail_rows = lagged_diffs[
        np.arange(len(n))[:, None], :, (n - 1)[:, None] + lag_range[:-1]
    ]
    diff_products = np.vecdot(lagged_diffs, lagged_diffs[:, :1])[
        :, abs(lag_range - lag_range[:, None])
    ]
    cross_products = np.vecdot(base_vars[:, :, None], lagged_diffs[:, None])
    full_gram = np.block(
        [[base_vars @ base_vars.mT, cross_products], [cross_products.mT, diff_products]]
    )
    sum_sq = np.diagonal(full_gram, axis1=1, axis2=2).copy()
    full_gram[:, n_base:, n_base:] -= tail_rows.mT @ tail_rows
    head_rows = np.concatenate([base_vars[:, :, :k], lagged_diffs[:, :, :k]], axis=1)

    def fit_lag_model(lags: np.ndarray, order: list[int]) -> np.ndarray:
        """Fit ``lags`` lags on all complete rows, masking unused lags, and return the Cholesky factor's last row."""
        dropped_rows = head_rows * (lag_range[:-1] < lags[:, None])[:, None]
        used = np.arange(-n_base, k + 1) <= lags[:, None]
        diagonal_fill = sum_sq[:, None] * np.eye(len(order))
        gram = np.where(
            used[:, None] & used[:, :, None],
            full_gram - dropped_rows @ head_rows.mT,
            diagonal_fill,
        )
        factor = _cholesky(gram[:, order][:, :, order])
        full_rank = (
            np.diagonal(factor, axis1=1, axis2=2) ** 2
            > SINGULAR_TOLERANCE * sum_sq[:, order]
        ).all(axis=1)
        return np.where(full_rank[:, None], factor[:, -1], np.nan)

    *const_indices, level_idx, diff_idx = range(n_base + 1)
    lag_indices = range(diff_idx + 1, diff_idx + 1 + k)
    full_fit = fit_lag_model(
        max_lags, [*const_indices, level_idx, *lag_indices, diff_idx]
    )
    rss = np.cumsum(full_fit[:, : n_base - 1 : -1] ** 2, axis=1)[:, ::-1]
    best_lags = np.argmin(
        (n - 1 - max_lags)[:, None] * np.log(rss) + 2 * lag_range, axis=1
    )

    refit = fit_lag_model(
        best_lags, [*const_indices, *lag_indices, level_idx, diff_idx]
    )
    t = refit[:, -2] / refit[:, -1] * np.sqrt(n - 1 - 2 * best_lags - n_base)
    failed = np.isnan(t) | np.isnan(rss[:, 0])
    return np.where(failed, np.nan, best_lags), np.where(failed, np.nan, t)


def _cholesky(matrices: np.ndarray) -> np.ndarray:
    """Return the Cholesky factors, with NaN for matrices that are not positive definite."""
    try:
        return np.linalg.cholesky(matrices)
    except np.linalg.LinAlgError:
        if len(matrices) == 1:
            return np.full_like(matrices, np.nan)
        return np.concatenate([_cholesky(half) for half in np.array_split(matrices, 2)])
