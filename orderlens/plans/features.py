"""Feature specifications, feature encoding and train/test splits for each model."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderlens import schema
from orderlens.errors import DataError, LeakageError
from orderlens.operators.design import Category, Design, Number
from orderlens.operators.encoding import fit_vocabularies
from orderlens.operators.frames import with_columns, create_local_dataframe, project
from orderlens.operators.moments import Moments, batch_column, collect_moments
from orderlens.operators.ordering import count_duplicates
from orderlens.operators.quantiles import column_medians
from orderlens.operators.sampling import Split, fit_splits, split_name
from orderlens.plans.lines import apply_stateless_cleaning
from orderlens.schema import (
    DISCOUNT_RATE,
    LINE_KEY,
    PRICE,
    PROFIT,
    QUANTITY,
    ROW_ID,
    SALES,
    TARGETS,
)
from orderlens.session import run_concurrently
from orderlens.sources.tables import read_table

# Columns that must not be used as features, mapped to the reason.
FORBIDDEN_FEATURES = {
    **dict.fromkeys((*TARGETS, "late_delivery_risk", PROFIT), "is a target"),
    **dict.fromkeys(
        ("benefit_signed_log", *schema.DROP_GROUPS["profit_leak"]), "restates profit"
    ),
    **dict.fromkeys(
        ("order_status", *schema.DROP_GROUPS["late_leak"]),
        "is known only after the order",
    ),
    "scheduled_days": "restates the shipping mode",
}


@dataclass(frozen=True)
class ModelSpec:
    """A model's features and the binary `target` used to stratify its split.

    Columns in `categories` keep all their labels, while those in `grouped` keep only the most frequent.
    A forbidden feature raises `LeakageError` unless it is listed in `tolerated`.
    """

    name: str
    target: str
    numbers: tuple[str, ...]
    categories: tuple[str, ...] = ()
    grouped: tuple[str, ...] = ()
    responses: tuple[str, ...] = ()
    tolerated: Collection[str] = ()

    def __post_init__(self):
        forbidden = [
            name
            for name in self.features
            if name in FORBIDDEN_FEATURES and name not in self.tolerated
        ]
        if forbidden:
            raise LeakageError(
                "; ".join(
                    f"{name} cannot be a feature, as it {FORBIDDEN_FEATURES[name]}"
                    for name in forbidden
                )
            )

    @property
    def features(self) -> tuple[str, ...]:
        return *self.numbers, *self.categories, *self.grouped

    @property
    def columns(self) -> tuple[str, ...]:
        """All cleaned columns that the model reads."""
        return LINE_KEY, self.target, *self.responses, *self.features

    def learn_categories(self, lines: DataFrame) -> list[Category]:
        """Fit each categorical feature's vocabulary and reference label on all input lines."""
        vocabularies = fit_vocabularies(lines, self.categories, self.grouped)
        if empty_columns := [
            vocabulary.column for vocabulary in vocabularies if not vocabulary.labels
        ]:
            raise DataError(f"there are no labels in {', '.join(empty_columns)}")
        return [Category.against_commonest(vocabulary) for vocabulary in vocabularies]

    def learn_encoder(self, lines: DataFrame) -> Design:
        """Fit the categorical vocabularies and the medians used to impute numeric features."""
        categories, medians = run_concurrently(
            lines.sparkSession,
            lambda: self.learn_categories(lines),
            lambda: column_medians(
                lines,
                [name for name in self.numbers if name in schema.OPTIONAL_MEASURES],
            ),
        )
        return Design(
            [Number(name, medians.get(name)) for name in self.numbers], categories
        )


LOSS_MODEL = ModelSpec(
    name="profit_loss",
    target="loss",
    numbers=(PRICE, QUANTITY, DISCOUNT_RATE, "order_month", "order_weekday"),
    categories=("shipping_mode", "market", "customer_segment", "payment_type"),
    grouped=("category_name",),
)
PROFIT_MODEL = replace(LOSS_MODEL, responses=(PROFIT, "benefit_signed_log"))
LATE_MODEL = ModelSpec(
    name="late",
    target="late",
    numbers=(QUANTITY, SALES, DISCOUNT_RATE),
    categories=(
        "shipping_mode",
        "market",
        "order_region",
        "customer_segment",
        "payment_type",
    ),
    grouped=("category_name",),
)


@dataclass(frozen=True)
class ModelData:
    """A model's compactly encoded dataset: key, `actual` class, responses, features, `is_test` and `part`.

    Means, standard deviations and indicator selection are computed lazily, in one pass, from the training set only.
    """

    spec: ModelSpec
    split: Split | None
    encoder: Design
    rows: DataFrame

    @classmethod
    def prepare(
        cls, lines: DataFrame, spec: ModelSpec, extra_columns: Sequence[str] = ()
    ) -> "ModelData":
        """Randomly split lines whose null labels are already filled. Medians and vocabularies are fitted on all lines."""
        (split,), encoder = run_concurrently(
            lines.sparkSession,
            lambda: fit_splits(lines, LINE_KEY, [spec.target]),
            lambda: spec.learn_encoder(lines),
        )
        return cls(
            spec,
            split,
            encoder,
            _select_model_columns(split.assign(lines), spec, encoder, extra_columns),
        )

    @classmethod
    def held_apart(cls, lines: DataFrame, spec: ModelSpec, is_test: str) -> "ModelData":
        """Hold out lines matching `is_test`. Medians and vocabularies are also fitted on the training set only."""
        split_lines = with_columns(lines, is_test=is_test, part="0")
        encoder = spec.learn_encoder(split_lines.filter("NOT is_test"))
        return cls(
            spec, None, encoder, _select_model_columns(split_lines, spec, encoder)
        )

    @classmethod
    def from_extract(
        cls, spark: SparkSession, data_dir: str, spec: ModelSpec
    ) -> "ModelData":
        return cls.prepare(
            apply_stateless_cleaning(read_table(spark, data_dir), spec.columns), spec
        )

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a row in a predictions table."""
        return _key_columns(self.rows)

    @property
    def lines(self) -> int:
        """The row count, derived from the label counts when available to avoid a scan."""
        row_counts = (
            sum(category.vocabulary.lines.values())
            for category in self.encoder.categories
        )
        return next(row_counts, None) or self.rows.count()

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("NOT is_test")

    @property
    def train_inputs(self) -> DataFrame:
        """The training set, pruned to the columns that logistic regression reads on each iteration."""
        return project(self.train, "actual", "part", *self.encoder.encoding())

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("is_test")

    @cached_property
    def moments(self) -> Moments:
        """Training-set moments of the unscaled features, the responses and the class."""
        to_design_matrix = self.encoder.matrix()
        outcomes = [*self.spec.responses, "actual"]

        # Filter out test rows only at this stage, so an invalid test row still fails the job.
        def build_train_matrix(batch: pa.RecordBatch) -> np.ndarray:
            matrix = np.column_stack(
                [
                    to_design_matrix(batch)[:, 1:],
                    *(batch_column(batch, name) for name in outcomes),
                ]
            )
            return matrix[~batch_column(batch, "is_test")]

        rows = self.rows.drop(*self.keys, "part")
        return collect_moments(
            rows, build_train_matrix, [*self.encoder.feature_names, *outcomes]
        )

    @cached_property
    def design(self) -> Design:
        """Unscaled numeric features, plus indicators for the labels present in the training set."""
        return self.encoder.seen_in(self.moments)

    @cached_property
    def scaled_design(self) -> Design:
        """The design with numeric features standardised using training-set statistics."""
        return self.design.standardised(self.moments)

    def moments_with(self, outcome: str) -> Moments:
        """Return training-set moments of the unscaled features, followed by a response or the `actual` class."""
        return self.moments.of([*self.design.feature_names, outcome])

    def feature_plan(self) -> DataFrame:
        return build_feature_plan(
            self.rows.sparkSession, {self.spec.name: self.encoder.categories}
        )


def build_feature_plan(
    spark: SparkSession, categories_by_model: dict[str, Collection[Category]]
) -> DataFrame:
    """List each model's categorical labels, flagging reference labels and mapping the rest to feature names."""
    rows = []
    for model_name, categories in categories_by_model.items():
        for category in categories:
            features = dict(zip(category.indicators, category.feature_names))
            for label, count in category.vocabulary.lines.items():
                is_reference = label not in features
                rows.append(
                    (
                        model_name,
                        category.vocabulary.column,
                        label,
                        count,
                        is_reference,
                        features.get(label),
                    )
                )
    schema_ddl = "model string, group_column string, label string, lines bigint, is_reference boolean, feature string"
    return create_local_dataframe(spark, schema_ddl, rows)


def model_feature_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicator features and reference labels of both linear models."""
    specs = (LOSS_MODEL, LATE_MODEL)
    combined_spec = replace(
        LATE_MODEL,
        categories=tuple(
            dict.fromkeys(name for spec in specs for name in spec.categories)
        ),
    )
    categories = combined_spec.learn_categories(
        apply_stateless_cleaning(read_table(spark, data_dir), combined_spec.columns)
    )
    categories_by_model = {
        spec.name: [cat for cat in categories if cat.vocabulary.source in spec.features]
        for spec in specs
    }
    return build_feature_plan(spark, categories_by_model)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each distinct line to train or test (80/20) for each target. Duplicates stay in the same split."""
    lines = apply_stateless_cleaning(read_table(spark, data_dir), [LINE_KEY, *TARGETS])
    split_exprs = {
        f"{split.target}_split": split.name()
        for split in fit_splits(lines, LINE_KEY, TARGETS)
    }
    return project(count_duplicates(lines), LINE_KEY, "copies", *TARGETS, **split_exprs)


def train_only_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the loss model's numeric features for all lines using training-set statistics."""
    data = ModelData.from_extract(
        spark, data_dir, replace(LOSS_MODEL, categories=(), grouped=())
    )
    names = ("z_price", "z_quantity", "z_discount_rate", "z_month", "z_weekday")
    scaled_exprs = {
        name: feature.scaled()
        for name, feature in zip(names, data.scaled_design.numbers, strict=True)
    }
    return project(data.rows, LINE_KEY, split=split_name(), **scaled_exprs)


def _key_columns(lines: DataFrame) -> list[str]:
    return [name for name in (ROW_ID, LINE_KEY) if name in lines.columns]


def _select_model_columns(
    split_lines: DataFrame,
    spec: ModelSpec,
    encoder: Design,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    model_exprs = {"actual": spec.target, **encoder.encoding()}
    return project(
        split_lines,
        *_key_columns(split_lines),
        "is_test",
        "part",
        *extra_columns,
        *spec.responses,
        **model_exprs,
    )
