"""Ordinary least squares with classical and robust inference, and regression diagnostics.

Fitting needs only the moments of the features and response, so one pass covers every response.
A second pass computes the statistics that depend on the residuals.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.errors import SingularDesignError
from orderlens.operators.frames import (
    with_columns,
    aggregate_per_column,
    project,
    summarise,
)
from orderlens.operators.moments import (
    BatchFunction,
    Moments,
    batch_column,
    sum_over_batches,
)

# A feature is collinear if the others leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-10
_FULL_LEVERAGE = 1 - 1e-9
_ROWS_PER_BUCKET = 100_000
_MAX_PREFIX_DIGITS = 5


@dataclass(frozen=True)
class LinearFit:
    """A least-squares fit. The intercept comes first in the coefficients, as in the design matrix."""

    features: Moments
    response: str
    response_mean: float
    slopes: np.ndarray
    inverse_scatter: np.ndarray
    total_squares: float
    residual_squares: float

    @property
    def n(self) -> int:
        return self.features.n

    @property
    def k(self) -> int:
        return len(self.slopes) + 1

    @property
    def coefficients(self) -> np.ndarray:
        return np.r_[
            self.response_mean - self.features.means @ self.slopes, self.slopes
        ]

    @property
    def r2(self) -> float:
        return 1 - _ratio_or_nan(self.residual_squares, self.total_squares)

    @property
    def adjusted_r2(self) -> float:
        return 1 - (1 - self.r2) * (self.n - 1) / (self.n - self.k)

    @property
    def residual_variance(self) -> float:
        return self.residual_squares / (self.n - self.k)

    @property
    def f_statistic(self) -> float:
        """The F statistic for the null hypothesis that all slopes are zero."""
        return _ratio_or_nan(
            self.total_squares - self.residual_squares,
            (self.k - 1) * self.residual_variance,
        )

    @property
    def log_likelihood(self) -> float:
        """The Gaussian log-likelihood, or NaN for a perfect fit."""
        return (
            -self.n
            * (math.log(2 * math.pi * self.residual_squares / self.n or math.nan) + 1)
            / 2
        )

    @property
    def condition_number(self) -> float:
        """The condition number of the uncentred design matrix, including the intercept.

        Computed from a triangular factor with the same singular values.
        """
        factor = np.zeros((self.k, self.k))
        factor[0] = math.sqrt(self.n) * np.r_[1.0, self.features.means]
        factor[1:, 1:] = np.linalg.cholesky(self.features.scatter).T
        return float(np.linalg.cond(factor))

    @property
    def centred_inverse(self) -> np.ndarray:
        """The inverse of X'X, where X holds the intercept and the centred features."""
        inverse = np.zeros((self.k, self.k))
        inverse[0, 0], inverse[1:, 1:] = 1 / self.n, self.inverse_scatter
        return inverse

    def standard_errors(self, robust_products: np.ndarray | None = None) -> np.ndarray:
        """Return classical standard errors, or sandwich estimates given `robust_products` from the residual pass."""
        xtx_inverse = self.centred_inverse
        centred_cov = (
            xtx_inverse * self.residual_variance
            if robust_products is None
            else xtx_inverse @ robust_products @ xtx_inverse
        )
        uncentring_matrix = np.eye(self.k)
        uncentring_matrix[0, 1:] = -self.features.means
        return np.sqrt(
            np.diag(uncentring_matrix @ centred_cov @ uncentring_matrix.T).clip(min=0)
        )


@dataclass(frozen=True)
class ResidualDiagnostics:
    """Training residual statistics for diagnostic tests. Skewness and kurtosis are not bias-corrected."""

    n: int
    skewness: float
    excess_kurtosis: float
    breusch_pagan: float
    robust_products: np.ndarray

    @property
    def jarque_bera(self) -> float:
        return self.n * (self.skewness**2 + self.excess_kurtosis**2 / 4) / 6

    @property
    def omnibus(self) -> float:
        """The K-squared statistic of D'Agostino, Belanger and D'Agostino (1990), or NaN below eight rows."""
        if self.n < 8:
            return math.nan
        return (
            _skewness_z(self.skewness, self.n) ** 2
            + _kurtosis_z(self.excess_kurtosis + 3, self.n) ** 2
        )


def fit_least_squares(moments: Moments) -> LinearFit:
    """Regress the last variable in `moments` on the others and an intercept."""
    features = moments.of(moments.names[:-1])
    require_full_rank(features)
    if moments.n <= len(moments.names):
        raise SingularDesignError(
            f"{moments.n} rows are too few for {len(moments.names)} terms"
        )
    scale = np.outer(features.deviations, features.deviations)
    inverse_scatter = np.linalg.inv(features.scatter / scale) / scale
    cross_products = moments.scatter[:-1, -1]
    ss_total = float(moments.scatter[-1, -1])
    slopes = inverse_scatter @ cross_products
    ss_residual = max(ss_total - float(slopes @ cross_products), 0.0)
    return LinearFit(
        features,
        moments.names[-1],
        float(moments.means[-1]),
        slopes,
        inverse_scatter,
        ss_total,
        ss_residual,
    )


def require_full_rank(features: Moments) -> None:
    """Raise `SingularDesignError` listing any constant or collinear features."""
    redundant = [
        name
        for name, vif in zip(features.names, variance_inflation(features))
        if math.isnan(vif)
    ]
    if redundant:
        raise SingularDesignError(
            f"constant or collinear features: {', '.join(redundant)}"
        )


def variance_inflation(features: Moments) -> np.ndarray:
    """Return each feature's variance inflation factor, or NaN if it is constant or perfectly collinear."""
    vifs = np.full(len(features.names), np.nan)
    non_constant = np.flatnonzero(features.deviations > 0)
    norms = np.sqrt(np.diag(features.scatter)[non_constant])
    eigenvalues, eigenvectors = np.linalg.eigh(
        features.scatter[np.ix_(non_constant, non_constant)] / np.outer(norms, norms)
    )
    is_nonzero = eigenvalues > COLLINEARITY_TOLERANCE
    is_collinear = (eigenvectors[:, ~is_nonzero] ** 2).sum(
        axis=1
    ) > COLLINEARITY_TOLERANCE
    inverse_diagonal = (eigenvectors[:, is_nonzero] ** 2 / eigenvalues[is_nonzero]).sum(
        axis=1
    )
    vifs[non_constant] = np.where(is_collinear, np.nan, inverse_diagonal.clip(min=1.0))
    return vifs


def compute_residual_diagnostics(
    train_df: DataFrame,
    build_design_matrix: BatchFunction,
    fits: Mapping[str, LinearFit],
) -> dict[str, ResidualDiagnostics]:
    """Compute residual moments, Breusch-Pagan statistics and HC3 sums in one pass, for fits sharing a design matrix."""
    first_fit = next(iter(fits.values()))
    centres = np.r_[0.0, first_fit.features.means]
    xtx_inverse = first_fit.centred_inverse
    k = first_fit.k
    response_coefficients = [
        (fit.response, np.r_[fit.response_mean, fit.slopes]) for fit in fits.values()
    ]

    def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
        centred = build_design_matrix(batch) - centres
        leverage = np.einsum("ij,ij->i", centred @ xtx_inverse, centred)
        hc3_scale = np.divide(
            1,
            1 - leverage,
            out=np.zeros_like(leverage),
            where=leverage < _FULL_LEVERAGE,
        )
        fit_sums = []
        for response, coefficients in response_coefficients:
            residual = batch_column(batch, response) - centred @ coefficients
            squared = residual**2
            weighted = centred * (residual * hc3_scale)[:, None]
            power_sums = [squared @ residual, squared @ squared]
            fit_sums.append(
                np.r_[power_sums, squared @ centred, (weighted.T @ weighted).ravel()]
            )
        return np.array(fit_sums)

    totals = sum_over_batches(
        [(train_df, compute_batch_sums)], (len(fits), 2 + k + k * k)
    )
    return {
        name: _build_diagnostics(fit, residual_sums)
        for (name, fit), residual_sums in zip(fits.items(), totals)
    }


def durbin_watson(
    df: DataFrame,
    key: str,
    digest_expr: str,
    residuals: Mapping[str, str],
    row_count: int,
) -> DataFrame:
    """Compute the Durbin-Watson statistic of each named residual, ordered by a hexadecimal digest of the key.

    Rows that share a key are duplicates and add nothing to the differences, so they are deduplicated
    first. Rows are then bucketed by digest prefix and sorted within each bucket. Only the endpoints
    of the buckets (at most 16^5 buckets) are shuffled to a single task.
    """
    aliases = {name: f"e{index}" for index, name in enumerate(residuals)}

    def expand_per_residual(**templates: str) -> dict[str, str]:
        return {
            f"{alias}_{suffix}": sql.format(e=alias)
            for alias in aliases.values()
            for suffix, sql in templates.items()
        }

    prefix_length = min(
        max(math.ceil(math.log(max(row_count / _ROWS_PER_BUCKET, 1), 16)), 2),
        _MAX_PREFIX_DIGITS,
    )
    deduplicated_df = summarise(
        df,
        [key],
        copies="count(*)",
        **{aliases[name]: f"min({sql})" for name, sql in residuals.items()},
    )
    bucketed_df = project(
        with_columns(deduplicated_df, _digest=digest_expr),
        "copies",
        *aliases.values(),
        stretch=f"left(_digest, {prefix_length})",
        place="unhex(_digest)",
    )
    diffs_df = with_columns(
        bucketed_df,
        **expand_per_residual(
            step="{e} - lag({e}) OVER (PARTITION BY stretch ORDER BY place)"
        ),
    )
    bucket_aggregates = expand_per_residual(
        head="min(IF({e}_step IS NULL, {e}, NULL))",
        rise="coalesce(sum({e}_step), 0D)",
        steps="coalesce(sum({e}_step * {e}_step), 0D)",
        squares="sum(copies * {e} * {e})",
    )
    boundary_diffs = expand_per_residual(
        seam="{e}_head - lag({e}_head + {e}_rise) OVER (PARTITION BY length(stretch) ORDER BY stretch)"
    )
    statistic_template = "try_divide(sum({e}_steps + coalesce({e}_seam * {e}_seam, 0D)), sum({e}_squares))"
    bucket_stats_df = with_columns(
        summarise(diffs_df, ["stretch"], **bucket_aggregates), **boundary_diffs
    )
    return aggregate_per_column(
        bucket_stats_df,
        {
            name: {"durbin_watson": statistic_template.format(e=alias)}
            for name, alias in aliases.items()
        },
    )


def _build_diagnostics(
    fit: LinearFit, residual_sums: np.ndarray
) -> ResidualDiagnostics:
    (sum_cubes, sum_fourth_powers, sum_squares), cross_products, robust_products = (
        np.split(residual_sums, [3, 2 + fit.k])
    )
    variance = sum_squares / fit.n
    ss_explained = cross_products @ fit.inverse_scatter @ cross_products
    return ResidualDiagnostics(
        n=fit.n,
        skewness=_ratio_or_nan(sum_cubes / fit.n, variance**1.5),
        excess_kurtosis=_ratio_or_nan(sum_fourth_powers / fit.n, variance**2) - 3,
        breusch_pagan=fit.n
        * _ratio_or_nan(ss_explained, sum_fourth_powers - sum_squares * variance),
        robust_products=robust_products.reshape(fit.k, fit.k),
    )


def _skewness_z(skewness: float, n: int) -> float:
    standardised = skewness * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    # Integer arithmetic preserves the precision of this small excess for any n.
    denominator = (n - 2) * (n + 5) * (n + 7) * (n + 9)
    excess = (
        3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) - 3 * denominator
    ) / denominator
    w2_minus_one = 2 * excess / (math.sqrt(4 + 2 * excess) + 2)
    return math.asinh(standardised * math.sqrt(w2_minus_one / 2)) / math.sqrt(
        math.log1p(w2_minus_one) / 2
    )


def _kurtosis_z(kurtosis: float, n: int) -> float:
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standardised = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    sqrt_beta1 = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    dof = 6 + 8 / sqrt_beta1 * (2 / sqrt_beta1 + math.sqrt(1 + 4 / sqrt_beta1**2))
    cube_root = math.cbrt(
        _ratio_or_nan(1 - 2 / dof, 1 + standardised * math.sqrt(2 / (dof - 4)))
    )
    return (1 - 2 / (9 * dof) - cube_root) / math.sqrt(2 / (9 * dof))


def _ratio_or_nan(numerator: float, denominator: float) -> float:
    return float(numerator / denominator) if denominator else math.nan
