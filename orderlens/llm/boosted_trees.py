"""Gradient-boosted trees with isotonic calibration, for a bounded sample of dense feature rows."""

from dataclasses import dataclass

import numpy as np

ROUNDS = 60
DEPTH = 3
LEARNING_RATE = 0.15
BINS = 64
L2_PENALTY = 1.0
FEATURE_FRACTION = 0.5

# Weight of the raw probability in the final score, used to break ties introduced by calibration.
_TIE_BREAK = 1e-3


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row. Node `n` routes values above its threshold to `2n + 2`, else `2n + 1`."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    intercept: float

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        trees = np.arange(len(self.leaves))
        nodes = np.zeros((len(rows), len(self.leaves)), np.int64)
        for _ in range(DEPTH):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.intercept
            + self.leaves[trees, nodes - self.features.shape[1]].sum(axis=1)
        )


@dataclass(frozen=True)
class CalibratedForests:
    """One forest per fold, plus an isotonic curve mapping raw probabilities to observed positive rates."""

    forests: tuple[Forest, ...]
    raw: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, folds: np.ndarray, n_folds: int
    ) -> "CalibratedForests":
        """Fit each forest with one fold held out, then calibrate on the out-of-fold predictions."""
        forests = tuple(
            fit_forest(rows[folds != fold], labels[folds != fold], fold)
            for fold in range(n_folds)
        )
        out_of_fold_probs = np.zeros(len(rows))
        for fold, forest in enumerate(forests):
            out_of_fold_probs[folds == fold] = forest.probabilities(rows[folds == fold])
        return cls(forests, *fit_isotonic_curve(out_of_fold_probs, labels))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        raw_probs = np.column_stack(
            [forest.probabilities(rows) for forest in self.forests]
        )
        return (
            (1 - _TIE_BREAK) * np.interp(raw_probs, self.raw, self.rates)
            + _TIE_BREAK * raw_probs
        ).mean(axis=1)


def fit_forest(rows: np.ndarray, labels: np.ndarray, seed: int) -> Forest:
    """Fit trees on binned features by Newton boosting with logistic loss, subsampling features per tree."""
    n_rows, n_features = rows.shape
    edges = np.array([_bin_edges(values) for values in rows.T])
    binned = np.column_stack(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, rows.T)
        ]
    )
    intercept = float(np.log((labels.sum() + 0.5) / (n_rows - labels.sum() + 0.5)))
    margins = np.full(n_rows, intercept)
    rng = np.random.default_rng(seed)
    trees = []
    for _ in range(ROUNDS):
        sampled_cols = rng.permutation(n_features)[
            : int(np.ceil(FEATURE_FRACTION * n_features))
        ]
        probs = _sigmoid(margins)
        features, bins, leaves, leaf_indices = _fit_tree(
            binned[:, sampled_cols], labels - probs, probs * (1 - probs)
        )
        trees.append(
            (
                sampled_cols[features],
                edges[sampled_cols[features], bins],
                LEARNING_RATE * leaves,
            )
        )
        margins += LEARNING_RATE * leaves[leaf_indices]
    return Forest(*map(np.array, zip(*trees)), intercept)


def fit_isotonic_curve(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the knots of an isotonic regression of labels on scores, using pool adjacent violators (PAVA)."""
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    pools: list[tuple[float, float, float, int]] = []
    for high, total, size in zip(
        unique_scores, np.bincount(inverse, labels), np.bincount(inverse)
    ):
        low = high
        while pools and pools[-1][2] * size >= total * pools[-1][3]:
            low, _, prev_total, prev_size = pools.pop()
            total, size = total + prev_total, size + prev_size
        pools.append((low, high, total, size))
    knots = {
        score: total / size for low, high, total, size in pools for score in (low, high)
    } or {0.0: 0.0}
    return np.array(list(knots)), np.array(list(knots.values()))


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return `BINS` upper bin edges, sampled evenly from the midpoints between consecutive distinct values."""
    unique_values = np.unique(values)
    midpoints = np.append((unique_values[1:] + unique_values[:-1]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, BINS).round().astype(int)]


def _fit_tree(
    binned: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each node's split feature and highest left-child bin, the leaf values, and each row's leaf index."""
    n_rows, n_features = binned.shape
    nodes, splits = np.zeros(n_rows, np.int64), []
    for level in range(DEPTH):
        flat_bins = (
            (nodes[:, None] * n_features + np.arange(n_features)) * BINS + binned
        ).ravel()
        sums = (
            np.bincount(
                flat_bins, np.repeat(x, n_features), 2**level * n_features * BINS
            )
            for x in (gradients, hessians)
        )
        grad, hess = (
            histogram.reshape(-1, n_features, BINS).cumsum(axis=2) for histogram in sums
        )
        gain = grad**2 / (hess + L2_PENALTY) + (grad[..., -1:] - grad) ** 2 / (
            hess[..., -1:] - hess + L2_PENALTY
        )
        features, bins = np.divmod(gain.reshape(2**level, -1).argmax(axis=1), BINS)
        splits.append((features, bins))
        nodes = 2 * nodes + (binned[np.arange(n_rows), features[nodes]] > bins[nodes])
    leaves = np.bincount(nodes, gradients, 2**DEPTH) / (
        np.bincount(nodes, hessians, 2**DEPTH) + L2_PENALTY
    )
    return *map(np.concatenate, zip(*splits)), leaves, nodes


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))
