"""Brute-force NumPy reference implementations of the statistics, sharing no code with the library."""

import hashlib
import math

import numpy as np
import pandas as pd

LOSS_NUMERIC_FEATURES = [
    "order_item_product_price",
    "order_item_quantity",
    "order_item_discount_rate",
    "order_month",
    "order_weekday",
]
LOSS_CATEGORICAL_FEATURES = [
    "shipping_mode",
    "market",
    "customer_segment",
    "payment_type",
    "category_name_grouped",
]
LATE_NUMERIC_FEATURES = [
    "order_item_quantity",
    "sales_amount",
    "order_item_discount_rate",
]
LATE_CATEGORICAL_FEATURES = [
    "shipping_mode",
    "market",
    "order_region",
    "customer_segment",
    "payment_type",
    "category_name_grouped",
]


def upper_tail(log_density, start: float) -> float:
    """Integrate a density from `start` to infinity using the trapezoid rule on a logarithmic grid."""
    log_grid = np.linspace(-45, 45, 90_001)
    tail = float(
        np.trapezoid(np.exp(log_density(start + np.exp(log_grid)) + log_grid), log_grid)
    )
    return tail if tail >= 1e-300 else 0.0


def chi_squared_tail(statistic: float, dof: float) -> float:
    shape = dof / 2
    return upper_tail(
        lambda x: (shape - 1) * np.log(x)
        - x / 2
        - shape * math.log(2)
        - math.lgamma(shape),
        statistic,
    )


def f_tail(statistic: float, dof1: float, dof2: float) -> float:
    a, b = dof1 / 2, dof2 / 2
    log_normalizer = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(a / b)
    )
    return upper_tail(
        lambda x: log_normalizer + (a - 1) * np.log(x) - (a + b) * np.log1p(a * x / b),
        statistic,
    )


def t_two_sided(statistic: float, dof: float) -> float:
    return f_tail(statistic**2, 1, dof)


def normal_two_sided(statistic: float) -> float:
    tail = math.erfc(abs(statistic) / math.sqrt(2))
    return tail if tail >= 1e-300 else 0.0


def effect_size_label(effect_size: float, thresholds: tuple) -> str:
    return ("negligible", "small", "medium", "large")[
        sum(abs(effect_size) >= threshold for threshold in thresholds)
    ]


def roc_auc(y_true, y_score) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    positives = np.asarray(y_score)[np.asarray(y_true) == 1]
    negatives = np.asarray(y_score)[np.asarray(y_true) == 0]
    if not (len(positives) and len(negatives)):
        return math.nan
    return float(
        np.mean(
            [
                (score > negatives).mean() + (score == negatives).mean() / 2
                for score in positives
            ]
        )
    )


def average_precision(y_true, y_score) -> float:
    y_true, y_score = np.asarray(y_true), np.asarray(y_score)
    return float(
        np.mean(
            [y_true[y_score >= threshold].mean() for threshold in y_score[y_true == 1]]
        )
    )


def confusion_counts(y_true, y_pred) -> dict[str, int]:
    counts = np.bincount(2 * np.asarray(y_true) + np.asarray(y_pred), minlength=4)
    return dict(zip(("tn", "fp", "fn", "tp"), counts.tolist()))


def r_squared(y_true, y_pred) -> float:
    return float(1 - np.mean((y_true - y_pred) ** 2) / np.var(y_true))


def digest(key: int) -> str:
    return hashlib.md5(f"42:{key}".encode()).hexdigest()


def is_test(lines: pd.DataFrame, target: str) -> np.ndarray:
    test_keys = set()
    for _, keys in lines.groupby(target).order_item_id:
        sorted_keys = sorted(set(keys), key=digest)
        test_keys.update(sorted_keys[: round(len(sorted_keys) / 5)])
    return lines.order_item_id.isin(test_keys).to_numpy()


def design(
    lines: pd.DataFrame,
    train_mask: np.ndarray,
    numeric_columns: list,
    categorical_columns: list,
    standardize: bool,
    of=None,
) -> pd.DataFrame:
    """Fit a design matrix (intercept, numeric and one-hot features) on `lines` and build it for `of` (default: `lines`)."""
    df = lines if of is None else of
    features = {"const": np.ones(len(df))}
    for name in numeric_columns:
        train_values = lines[name][train_mask]
        features[name] = (
            (df[name] - train_values.mean()) / train_values.std(ddof=0)
            if standardize
            else df[name]
        )
    for column in categorical_columns:
        reference_level = lines[column].value_counts().sort_index().idxmax()
        features |= {
            f"{column}_{label}": df[column] == label
            for label in sorted(set(lines[column][train_mask]) - {reference_level})
        }
    return pd.DataFrame(features).astype(float)


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-np.asarray(log_odds)))


def logistic(
    features, y_true, ridge: float = 1.0, balanced: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return logistic regression coefficients and their covariance, using ample Newton iterations to converge."""
    features = np.asarray(features)
    y_true = np.asarray(y_true)
    weights = (
        (len(y_true) / (2 * np.bincount(y_true)))[y_true]
        if balanced
        else np.ones(len(y_true))
    )
    penalty = np.diag([0.0] + [ridge] * (features.shape[1] - 1))
    coefficients = np.zeros(features.shape[1])
    for _ in range(20):
        probs = sigmoid(features @ coefficients)
        hessian = (features.T * (weights * probs * (1 - probs))) @ features + penalty
        coefficients += np.linalg.solve(
            hessian, features.T @ (weights * (y_true - probs)) - penalty @ coefficients
        )
    return coefficients, np.linalg.inv(hessian)


def ks_distance(sample, population) -> float:
    """Return the Kolmogorov-Smirnov distance between a sample and its population."""
    sample, population = np.sort(sample), np.sort(population)
    ecdfs = [
        np.searchsorted(values, population, side="right") / len(values)
        for values in (sample, population)
    ]
    return float(np.abs(ecdfs[0] - ecdfs[1]).max())
