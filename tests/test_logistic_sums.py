"""Tests for the loss, gradient and Hessian sums computed in one pass for multiple logistic fits."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa

from orderlens.operators import logistic


def terms(batch):
    return np.column_stack([np.ones(len(batch)), batch["x"].to_numpy()])


def test_fits_with_equal_coefficients_reuse_sums():
    keys = np.arange(300)
    part_ids, labels = keys % 3, keys % 2
    batch = pa.record_batch({"x": 4 * np.sin(keys), "part": part_ids, "actual": labels})
    trials = [
        ([0, 1, 2], np.array([0.5, -1.0])),
        ([0, 2], np.array([0.5, -1.0])),
        ([1, 7], np.array([0.0, 2.0])),
    ]
    with patch.object(logistic, "_run_sums", wraps=logistic._run_sums) as run_sums_spy:
        trial_sums = logistic._class_sums(terms, trials)(batch)
    assert run_sums_spy.call_count == 8
    for sums_by_class, (parts, coefficients) in zip(trial_sums, trials):
        for label in (0, 1):
            design_matrix = terms(batch)[np.isin(part_ids, parts) & (labels == label)]
            p = 1 / (1 + np.exp(-design_matrix @ coefficients))
            loss = -np.log(p if label else 1 - p).sum()
            hessian = (design_matrix.T * p * (1 - p)) @ design_matrix
            expected = np.r_[
                len(design_matrix), loss, (p - label) @ design_matrix, hessian.ravel()
            ]
            np.testing.assert_allclose(sums_by_class[label], expected, rtol=1e-10)
