"""Check the regression results against a least-squares fit on the full design matrix."""

import math

import numpy as np
import pandas as pd
import pytest

from orderlens.errors import SingularDesignError
from orderlens.operators import least_squares
from orderlens.operators.moments import Moments
from tests import brute_force
from tests.support import to_pandas

TOLERANCES = {"rtol": 1e-6, "atol": 1e-9}


def compute_r_squared(y, x):
    return brute_force.r_squared(y, x @ np.linalg.lstsq(x, y)[0])


def compute_moments(**variables):
    values = np.column_stack(list(variables.values())).astype(float)
    centred = values - values.mean(axis=0)
    return Moments(
        tuple(variables), len(values), values.mean(axis=0), centred.T @ centred
    )


def test_omnibus_matches_published_cholesterol_example():
    assert least_squares.ResidualDiagnostics(
        62, 1.02355, 1.57739, 0, np.zeros(0)
    ).omnibus == pytest.approx(14.752, abs=0.005)


def test_singular_design_raises_and_collinear_features_have_nan_vif():
    a, b, independent, y = np.random.default_rng(3).normal(size=(4, 50))
    features = {
        "a": a,
        "b": b * 1e6,
        "both": a + b,
        "flat": np.ones(50),
        "free": independent,
    }
    with pytest.raises(SingularDesignError, match="a, b, both, flat$"):
        least_squares.fit_least_squares(compute_moments(**features, y=y))
    expected_vif = 1 / (
        1 - compute_r_squared(independent, np.column_stack([np.ones(50), a, b]))
    )
    np.testing.assert_allclose(
        least_squares.variance_inflation(compute_moments(**features)),
        [np.nan] * 4 + [expected_vif],
    )
