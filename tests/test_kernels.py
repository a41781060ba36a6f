"""Tests comparing the NumPy kernels with brute-force implementations on edge-case inputs."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose, assert_array_equal

from barloom.kernels import regression, unit_root
from tests import brute_force
from tests.market import random_walk

seeds = st.integers(0, 2**32 - 1)
hypothesis_settings = settings(
    max_examples=25, deadline=None, derandomize=True, database=None
)


def as_floats(result: tuple) -> list[float]:
    return [np.nan if value is None else value for value in result]


@hypothesis_settings
@given(seeds, st.integers(0, 400))
def test_engle_granger_matches_explicit_regressions(seed, length):
    rng = np.random.default_rng(seed)
    target = random_walk(seed, length)
    autocorrelated_noise = np.convolve(
        rng.normal(size=length + 6), [1, 0.9, -0.7, 0.5, 0.4, 0.3]
    )[5 : length + 5]
    outlier_walk = random_walk(seed + 2, length) * np.where(
        rng.random(length) < 0.01, 100, 1
    )
    candidates = np.stack(
        [
            random_walk(seed + 1, length),
            2 * target + autocorrelated_noise,
            3 * target + 1,
            np.full(length, 7.1),
            outlier_walk,
        ]
    )
    candidates[rng.random(candidates.shape) < rng.random((5, 1)) * 0.5] = np.nan
    target = np.append(target, np.nan)
    candidates = np.column_stack([candidates, np.ones(5)])

    for candidate, actual in zip(
        candidates, unit_root.engle_granger_test(target, candidates).T, strict=True
    ):
        valid_mask = ~np.isnan(candidate + target)
        expected = [
            valid_mask.sum(),
            *as_floats(
                brute_force.engle_granger(target[valid_mask], candidate[valid_mask])
            ),
        ]
        assert_allclose(actual, expected, rtol=1e-8, atol=1e-10)


@hypothesis_settings
@given(seeds, st.integers(25, 400))
def test_adf_matches_explicit_regressions(seed, length):
    values = random_walk(seed, length)
    assert_allclose(
        unit_root.adf_test(values), as_floats(brute_force.adf(values)), rtol=1e-8
    )


@pytest.mark.parametrize(
    "values",
    [
        np.arange(80.0),
        np.tile([1.0, 2.0], 40),
        np.append(np.ones(79), 2.0),
        np.append(random_walk(0, 4), np.ones(76)),
    ],
    ids=["ramp", "alternating", "moves at the end", "halts early"],
)
def test_adf_returns_nan_for_singular_or_perfect_fit(values):
    assert brute_force.adf(values) == (None, None, None)
    assert np.isnan(unit_root.adf_test(values)).all()


def test_singular_pair_does_not_affect_rest_of_batch():
    target = np.append(np.ones(99), 2.0)
    candidates = np.stack([np.append(2.0, np.ones(99)), random_walk(1, 100)])
    singular, nonsingular = unit_root.engle_granger_test(target, candidates).T
    assert np.isnan(singular[1:]).all()
    assert_allclose(
        nonsingular[1:], brute_force.engle_granger(target, candidates[1]), rtol=1e-8
    )


def test_false_positive_rate_on_independent_walks_is_near_nominal():
    walks = np.random.default_rng(0).normal(size=(1500, 2, 300)).cumsum(axis=2)
    p_values = np.array(
        [
            unit_root.engle_granger_test(target, candidate[None])[3, 0]
            for target, candidate in walks
        ]
    )
    assert 0.035 < np.mean(p_values < 0.05) < 0.075


@hypothesis_settings
@given(seeds, st.integers(1, 60))
def test_ridge_path_matches_separate_fit_per_alpha(seed, length):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(length, 6))
    y = rng.normal(size=length)
    alphas = np.array([1e-3, 1.0, 1e3])
    x[:, 4], x[:, 5] = 0.1, x[:, 0]
    intercepts, coefficients = regression.ridge_path(x, y, alphas)
    assert_allclose(
        np.vstack([coefficients, intercepts]).T,
        [brute_force.ridge(x, y, a) for a in alphas],
        atol=1e-9,
    )
    assert not coefficients[4].any()
