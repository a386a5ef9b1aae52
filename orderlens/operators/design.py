"""Design matrix specification: encoding table columns as model features.

In Spark, encoded rows stay compact: one double per numeric feature and one small integer code per
categorical feature. One-hot expansion only happens per batch inside tasks, and scoring does not need it.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

from orderlens.functions.sql import literal, quote_identifier
from orderlens.operators.encoding import Vocabulary
from orderlens.operators.moments import BatchFunction, Moments, batch_column

INTERCEPT = "const"

_SCALE_DIGITS = 12


@dataclass(frozen=True)
class Number:
    """A numeric feature, computed as `(coalesce(column, fill) - centre) / scale`."""

    column: str
    fill: float | None = None
    centre: float = 0.0
    scale: float = 1.0

    def standardised(self, mean: float, stddev: float) -> "Number":
        """Return a standardised copy of this feature. A constant feature is only centred.

        The statistics are rounded to twelve digits so that results do not depend on summation order.
        """
        if stddev == 0:
            return replace(self, centre=mean, scale=1.0)
        decimals = _SCALE_DIGITS - math.ceil(math.log10(stddev))
        return replace(
            self, centre=round(mean, decimals), scale=round(stddev, decimals)
        )

    def scaled(self) -> str:
        """Return a SQL expression over encoded rows for the scaled feature value."""
        return f"(({quote_identifier(self.column)} - {literal(self.centre)}) / {literal(self.scale)})"


@dataclass(frozen=True)
class Category:
    """A categorical feature. Labels in `indicators` are one-hot encoded; any other label encodes as all zeros."""

    vocabulary: Vocabulary
    indicators: Sequence[str]

    @classmethod
    def against_commonest(cls, vocabulary: Vocabulary) -> "Category":
        """Use the most frequent label as the reference level, so that coefficients are relative to it."""
        return cls(
            vocabulary,
            [label for label in vocabulary.labels if label != vocabulary.commonest],
        )

    @property
    def code_column(self) -> str:
        return f"{self.vocabulary.column}_code"

    @property
    def codes(self) -> list[int]:
        """The integer code of each label in `indicators`."""
        return [self.vocabulary.labels.index(label) + 1 for label in self.indicators]

    @property
    def feature_names(self) -> list[str]:
        return [self.vocabulary.indicator_name(label) for label in self.indicators]


@dataclass(frozen=True)
class Design:
    """A model's feature specification: numeric features, followed by the indicators of each categorical feature."""

    numbers: Sequence[Number]
    categories: Sequence[Category]

    @property
    def feature_names(self) -> list[str]:
        indicators = [
            name for category in self.categories for name in category.feature_names
        ]
        return [*(number.column for number in self.numbers), *indicators]

    @property
    def terms(self) -> list[str]:
        """The coefficient names: the intercept, followed by the features."""
        return [INTERCEPT, *self.feature_names]

    def encoding(self) -> dict[str, str]:
        """Return the SQL expression for each encoded column. Missing labels must already be filled."""
        numeric_exprs = {
            n.column: f"coalesce(double({quote_identifier(n.column)}), {literal(n.fill)})"
            for n in self.numbers
        }
        return numeric_exprs | {
            category.code_column: category.vocabulary.code()
            for category in self.categories
        }

    def seen_in(self, moments: Moments) -> "Design":
        """Return a copy without the indicators that are always zero in the data summarised by `moments`."""
        means = dict(zip(moments.names, moments.means))
        categories = [
            replace(
                c,
                indicators=[
                    label
                    for label, name in zip(c.indicators, c.feature_names)
                    if means[name] > 0
                ],
            )
            for c in self.categories
        ]
        return replace(self, categories=categories)

    def standardised(self, moments: Moments) -> "Design":
        """Return a copy that scales numeric features to mean 0 and population standard deviation 1 using `moments`."""
        numeric_moments = moments.of([number.column for number in self.numbers])
        numbers = map(
            Number.standardised,
            self.numbers,
            numeric_moments.means.tolist(),
            numeric_moments.deviations.tolist(),
        )
        return replace(self, numbers=list(numbers))

    def scale_moments(self, moments: Moments) -> Moments:
        """Apply this design's centring and scaling to moments computed on unscaled variables."""
        features_by_column = {number.column: number for number in self.numbers}
        features = [
            features_by_column.get(name, Number(name)) for name in moments.names
        ]
        return moments.rescaled(
            np.array([n.centre for n in features]),
            np.array([n.scale for n in features]),
        )

    def matrix(self) -> BatchFunction:
        """Return a function that expands a batch of encoded rows into a design matrix with columns `terms`."""
        scaling_params = [
            (number.column, number.centre, number.scale) for number in self.numbers
        ]
        n_terms, lookups = 1 + len(scaling_params), {}
        for category in self.categories:
            # Labels without an indicator map to the intercept column, which is always 1.
            column_indices = np.zeros(
                len(category.vocabulary.labels) + 1, dtype=np.intp
            )
            column_indices[category.codes] = n_terms + np.arange(len(category.codes))
            lookups[category.code_column] = column_indices
            n_terms += len(category.codes)

        def build_matrix(batch: pa.RecordBatch) -> np.ndarray:
            design_matrix = np.zeros((batch.num_rows, n_terms))
            rows = np.arange(batch.num_rows)
            design_matrix[:, 0] = 1.0
            for i, (column, centre, scale) in enumerate(scaling_params, start=1):
                design_matrix[:, i] = (batch_column(batch, column) - centre) / scale
            for column, lookup in lookups.items():
                design_matrix[rows, lookup[batch_column(batch, column)]] = 1.0
            return design_matrix

        return build_matrix

    def feature_array(self) -> str:
        """Return a SQL expression over encoded rows that assembles all features into an array of doubles."""
        indicator_exprs = [
            f"double({quote_identifier(c.code_column)} = {code})"
            for c in self.categories
            for code in c.codes
        ]
        return f"array({', '.join([*(number.scaled() for number in self.numbers), *indicator_exprs])})"

    def linear_predictor(
        self, coefficients: ArrayLike, model_index: str | None = None
    ) -> str:
        """Return a SQL expression over encoded rows for the dot product of `terms` and their coefficients.

        Given coefficients for several models, the integer SQL expression `model_index` selects one for each row.
        """
        weights = dict(
            zip(self.terms, np.asarray(coefficients, dtype=float).T, strict=True)
        )
        subscript = f"[{model_index}]" if model_index else ""
        zero_effect = np.zeros_like(weights[INTERCEPT]).tolist()
        term_exprs = [f"{literal(weights[INTERCEPT])}{subscript}"]
        term_exprs += [
            f"{literal(weights[number.column])}{subscript} * {number.scaled()}"
            for number in self.numbers
        ]
        for category in self.categories:
            features = map(
                category.vocabulary.indicator_name, category.vocabulary.labels
            )
            effects = [
                zero_effect,
                *(weights.get(feature, zero_effect) for feature in features),
            ]
            term_exprs.append(
                f"{literal(effects)}[{quote_identifier(category.code_column)}]{subscript}"
            )
        return f"({' + '.join(term_exprs)})"

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Design":
        payload = json.loads(text)
        categories = [
            Category(Vocabulary(**spec["vocabulary"]), spec["indicators"])
            for spec in payload["categories"]
        ]
        return cls([Number(**spec) for spec in payload["numbers"]], categories)
