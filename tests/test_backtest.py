"""Compare the backtest with in-memory reference models trained only on data before each test year."""

import numpy as np
import pandas as pd
import pytest

from orderlens.plans.backtest import time_based_backtest
from tests import brute_force
from tests.support import assert_same_rows, make_order_line, write_table


def build_design_matrix(raw_pdf, train_mask, numeric_features, categorical_features):
    """Encode all rows using imputation values, top categories and reference levels from the training rows."""
    fill_values = dict.fromkeys(
        [*brute_force.LATE_CATEGORICAL_FEATURES, "category_name"], "Unknown"
    )
    lines_pdf = raw_pdf.fillna(
        fill_values
        | {
            "order_item_discount_rate": raw_pdf.order_item_discount_rate[
                train_mask
            ].median()
        }
    )
    counts = lines_pdf.category_name[train_mask].value_counts()
    top_categories = sorted(
        counts.index, key=lambda category: (-counts[category], category)
    )[:10]
    lines_pdf["category_name_grouped"] = lines_pdf.category_name.where(
        lines_pdf.category_name.isin(top_categories), "Other"
    )
    return brute_force.design(
        lines_pdf[train_mask],
        train_mask[train_mask],
        numeric_features,
        categorical_features,
        True,
        of=lines_pdf,
    ).to_numpy()


def test_predicts_each_year_from_prior_years(spark, awkward_dir):
    raw_pdf = pd.read_parquet(f"{awkward_dir}/order_lines.parquet")
    order_dates = pd.to_datetime(raw_pdf.order_date, format="%m/%d/%Y %H:%M").dt
    raw_pdf, profit, expected = (
        raw_pdf.assign(
            order_month=order_dates.month, order_weekday=order_dates.weekday
        ),
        raw_pdf.benefit_per_order,
        [],
    )
    for year in sorted(set(order_dates.year))[1:]:
        train_mask, test_mask = (order_dates.year < year).to_numpy(), (
            order_dates.year == year
        ).to_numpy()
        split_info = {
            "test_year": year,
            "n_train": train_mask.sum(),
            "n_test": test_mask.sum(),
        }
        x_late = build_design_matrix(
            raw_pdf,
            train_mask,
            brute_force.LATE_NUMERIC_FEATURES,
            brute_force.LATE_CATEGORICAL_FEATURES,
        )
        x_loss = build_design_matrix(
            raw_pdf,
            train_mask,
            brute_force.LOSS_NUMERIC_FEATURES,
            brute_force.LOSS_CATEGORICAL_FEATURES,
        )
        for model, x, y in [
            ("late", x_late, raw_pdf.late_delivery_risk.to_numpy()),
            ("loss", x_loss, 1 * (profit < 0).values),
        ]:
            coefficients, _ = brute_force.logistic(
                x[train_mask], y[train_mask], balanced=model == "loss"
            )
            auc = brute_force.roc_auc(
                y[test_mask], (x[test_mask] * coefficients).sum(axis=1)
            )
            expected.append(split_info | {"model": model, "roc_auc": auc})
        predicted_profit = (
            x_loss[test_mask]
            @ np.linalg.lstsq(x_loss[train_mask], profit[train_mask])[0]
        )
        predictions = {
            "rmse": predicted_profit,
            "baseline_rmse": profit[train_mask].mean(),
        }
        errors = {
            name: np.sqrt(((profit[test_mask] - predicted) ** 2).mean())
            for name, predicted in predictions.items()
        }
        expected.append(split_info | {"model": "profit"} | errors)
    assert_same_rows(time_based_backtest(spark, awkward_dir), expected, rtol=1e-5)


def test_reports_only_baseline_for_single_class_and_singular_training_data(
    spark, tmp_path
):
    train_lines = [make_order_line(key, order_date="1/1/2022 0:00") for key in (2, 4)]
    write_table(tmp_path, [*train_lines, make_order_line(1), make_order_line(5)])
    assert sorted(time_based_backtest(spark, str(tmp_path)).collect()) == [
        (2023, "late", 2, 2, None, None, None),
        (2023, "loss", 2, 2, None, None, None),
        (
            2023,
            "profit",
            2,
            2,
            None,
            None,
            pytest.approx(np.hypot(25, 37.5) / np.sqrt(2)),
        ),
    ]
