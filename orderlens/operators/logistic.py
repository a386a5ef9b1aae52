"""Logistic regression using Newton's method, fitting multiple models in each pass over the data.

With a few dozen features, Newton's method converges in a few passes where a gradient method needs
a hundred or more, and it also produces the information matrix. Weighted, resampled and
cross-validation fits differ only in which subsets of the rows (`part` values) they aggregate.
"""

import math
import warnings
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.errors import ConvergenceWarning, DataError
from orderlens.operators.moments import (
    BatchFunction,
    Moments,
    batch_column,
    sum_over_batches,
)

MAX_PASSES = 40


@dataclass(frozen=True)
class LogisticSpec:
    """Configuration for a fit that minimises total log-loss over `parts` plus `ridge / 2` times the squared slopes.

    A `balanced` fit weights each row by `n / (2 * class count)`. The fit stops at the first step
    smaller than `last_step`. Convergence is quadratic, so the remaining error is about that step squared.
    """

    parts: Collection[int]
    start: np.ndarray
    balanced: bool = False
    ridge: float = 1.0
    last_step: float = 1e-4


@dataclass(frozen=True)
class LogisticFit:
    """A fitted logistic regression model. The first coefficient is the intercept."""

    coefficients: np.ndarray
    covariance: np.ndarray
    log_likelihood: float
    class_rows: tuple[int, int]
    converged: bool

    @property
    def standard_errors(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance))

    @property
    def null_log_likelihood(self) -> float:
        """The unweighted log-likelihood of the intercept-only model."""
        return sum(
            count * math.log(count / sum(self.class_rows)) for count in self.class_rows
        )


def probability(log_odds: str) -> str:
    """Return a SQL expression that applies the logistic function to `log_odds`."""
    return f"(1 / (1 + exp(-{log_odds})))"


def initial_coefficients(moments: Moments, balanced: bool = False) -> np.ndarray:
    """Compute the first Newton step from the base rate. The last variable in `moments` must be the target."""
    base_rate = moments.means[-1]
    if not 0 < base_rate < 1:
        raise DataError("the target must hold both 0 and 1 in the training rows")
    hessian = base_rate * (1 - base_rate) * moments.scatter[:-1, :-1] + np.eye(
        len(moments.names) - 1
    )
    slopes = np.linalg.solve(hessian, moments.scatter[:-1, -1])
    log_odds = 0.0 if balanced else math.log(base_rate / (1 - base_rate))
    return np.r_[log_odds - moments.means[:-1] @ slopes, slopes]


def fit_logistic(
    sources: Sequence[tuple[DataFrame, BatchFunction]],
    specs: Mapping[str, LogisticSpec],
    max_passes: int = MAX_PASSES,
) -> dict[str, LogisticFit]:
    """Fit one model per spec, emitting a `ConvergenceWarning` for each fit that does not converge.

    Each source pairs a DataFrame containing `actual` (0/1) and `part` columns with a function that
    builds a batch's design matrix. The DataFrames are scanned once per pass and should be cached.
    """
    solvers = {name: _NewtonSolver(spec) for name, spec in specs.items()}
    for _ in range(max_passes):
        active = [solver for solver in solvers.values() if not solver.converged]
        if not active:
            break
        trials = [(list(solver.spec.parts), solver.trial) for solver in active]
        num_terms = len(active[0].trial)
        kernels = [
            (df, _class_sums(design_matrix_fn, trials))
            for df, design_matrix_fn in sources
        ]
        for solver, sums in zip(
            active,
            sum_over_batches(
                kernels, (len(active), 2, 2 + num_terms + num_terms * num_terms)
            ),
        ):
            solver.advance(sums)
    for name, solver in solvers.items():
        if not solver.converged:
            warnings.warn(
                f"the logistic fit '{name}' did not converge in {max_passes} passes",
                ConvergenceWarning,
            )
    return {name: solver.fit for name, solver in solvers.items()}


class _NewtonSolver:
    """Solver state for one fit across passes. Backtracks by halving any step that increases the objective."""

    def __init__(self, spec: LogisticSpec):
        self.spec = spec
        self.trial = self.accepted = spec.start
        self.lowest = math.inf
        self.fit: LogisticFit | None = None

    @property
    def converged(self) -> bool:
        return self.fit is not None and self.fit.converged

    def advance(self, class_sums: np.ndarray) -> None:
        class_counts = class_sums[:, 0]
        num_terms = len(self.trial)
        if not class_counts.all():
            raise DataError("a logistic fit needs rows of both classes")
        class_weights = (
            class_counts.sum() / (2 * class_counts)
            if self.spec.balanced
            else np.ones(2)
        )
        (_, loss), gradient, hessian = np.split(
            class_weights @ class_sums, [2, 2 + num_terms]
        )
        ridge = np.r_[0.0, np.full(num_terms - 1, self.spec.ridge)]

        objective = loss + ridge @ self.trial**2 / 2
        if objective > self.lowest * (1 + 1e-12):
            self.trial = (self.trial + self.accepted) / 2
            return
        covariance = _scaled_inverse(
            hessian.reshape(num_terms, num_terms) + np.diag(ridge)
        )
        step = -covariance @ (gradient + ridge * self.trial)
        self.lowest, self.accepted, self.trial = (
            objective,
            self.trial,
            self.trial + step,
        )
        converged = bool(np.abs(step).max() < self.spec.last_step)
        self.fit = LogisticFit(
            self.trial,
            covariance,
            -float(loss),
            (int(class_counts[0]), int(class_counts[1])),
            converged,
        )


def _scaled_inverse(matrix: np.ndarray) -> np.ndarray:
    """Invert a matrix, scaling it to a unit diagonal for numerical stability with rare categories and large values."""
    norms = np.sqrt(np.diag(matrix)).clip(min=1e-100)
    return np.linalg.pinv(matrix / np.outer(norms, norms), hermitian=True) / np.outer(
        norms, norms
    )


def _class_sums(
    design_matrix_fn: BatchFunction, trials: Sequence[tuple[list[int], np.ndarray]]
) -> BatchFunction:
    """Build a function that computes a batch's row count, log-loss, gradient and Hessian per trial and class.

    Each batch is sorted once into (part, class) groups. Trials with equal coefficients reuse each group's sums.
    """

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        group_ids = 2 * batch_column(batch, "part") + batch_column(
            batch, "actual"
        ).astype(int)
        sort_indices = np.argsort(group_ids, kind="stable")
        unique_ids, offsets = np.unique(group_ids[sort_indices], return_index=True)
        design_matrix = design_matrix_fn(batch.take(sort_indices))
        result = np.zeros(
            (len(trials), 2, 2 + design_matrix.shape[1] + design_matrix.shape[1] ** 2)
        )
        for group_id, rows in zip(
            unique_ids.tolist(), np.split(design_matrix, offsets[1:])
        ):
            (part, label), cache = divmod(group_id, 2), {}
            for class_sums, (parts, coefficients) in zip(result, trials):
                if part in parts:
                    if (cache_key := coefficients.tobytes()) not in cache:
                        cache[cache_key] = _run_sums(
                            rows, 2.0 * label - 1, coefficients
                        )
                    class_sums[label] += cache[cache_key]
        return result

    return aggregate_batch


def _run_sums(rows: np.ndarray, sign: float, coefficients: np.ndarray) -> np.ndarray:
    margin = sign * (rows @ coefficients)
    sqrt_odds = np.exp(-np.abs(margin) / 2)
    odds = sqrt_odds * sqrt_odds
    loss = np.log1p(odds).sum() - np.minimum(margin, 0).sum()
    error_prob = np.where(margin > 0, odds, 1.0) / (1 + odds)
    weighted_rows = rows * (sqrt_odds / (1 + odds))[:, None]
    return np.concatenate(
        [
            [len(rows), loss],
            -sign * (error_prob @ rows),
            (weighted_rows.T @ weighted_rows).ravel(),
        ]
    )
