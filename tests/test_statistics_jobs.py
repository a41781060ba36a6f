"""Tests comparing trend lines, density estimates and approximate quantiles with direct computation."""

import math
from datetime import date

import numpy as np
import pytest
from numpy.testing import assert_allclose

from barloom.plans import profiling_sql
from tests import brute_force


def test_log_bar_density_matches_brute_force(market):
    values_by_column = (
        market.sql(profiling_sql.LOG_TRANSFORMED_CELLS)
        .dropna()
        .groupby("column_name")["value"]
    )
    curves = (
        market.frame("log_bar_density").sort_values("point_no").groupby("column_name")
    )
    for name, values in values_by_column:
        grid = np.linspace(values.min(), values.max(), 200)
        curve = curves.get_group(name)
        expected = brute_force.density(values.to_numpy(), grid)
        assert_allclose(curve["grid_value"], grid, atol=1e-10)
        assert_allclose(curve["density"], expected, atol=0.001 * expected.max())
