"""Check the hypothesis tests against textbook formulas, known results and degenerate groups."""

import math

import numpy as np
import pandas as pd
import pytest
from orderlens.operators import hypothesis
from orderlens.operators.frames import create_local_dataframe
from tests import brute_force
from tests.support import to_pandas, write_table

PROFIT_COLUMN = "benefit_per_order"
DISCOUNT_COLUMN = "order_item_discount_rate"
TOLERANCES = {"rtol": 1e-6, "atol": 0}


def compute_chi_squared(lines_pdf, column, target):
    observed = pd.crosstab(lines_pdf[column], lines_pdf[target]).to_numpy()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(lines_pdf)
    dof = len(observed) - 1
    chi2 = (
        (np.abs(observed - expected) - 0.5 * (dof == 1)).clip(min=0) ** 2 / expected
    ).sum()
    p_value = brute_force.chi_squared_tail(chi2, dof)
    cramers_v = math.sqrt(chi2 / len(lines_pdf))
    return {
        "chi2": chi2,
        "df": dof,
        "p_value": p_value,
        "reject": p_value < 0.05,
        "cramers_v": cramers_v,
        "effect_label": brute_force.effect_size_label(cramers_v, (0.1, 0.3, 0.5)),
        "min_expected": expected.min(),
        "cells_below_five": (expected < 5).sum(),
    }


def compute_anova(values, labels):
    means = values.groupby(labels).transform("mean")
    ss_between = ((means - values.mean()) ** 2).sum()
    ss_within = ((values - means) ** 2).sum()
    num_groups = labels.nunique()
    dof = (num_groups - 1, len(values) - num_groups)
    f_statistic = ss_between / dof[0] / (ss_within / dof[1])
    eta_squared = ss_between / (ss_between + ss_within)
    return {
        "ss_between": ss_between,
        "ss_within": ss_within,
        "df_between": dof[0],
        "df_within": dof[1],
        "f_statistic": f_statistic,
        "p_value": brute_force.f_tail(f_statistic, *dof),
        "eta_squared": eta_squared,
        "effect_label": brute_force.effect_size_label(eta_squared, (0.01, 0.06, 0.14)),
    }


def compute_welch_t_test(lines_pdf, measure, target):
    samples = {
        label: lines_pdf[measure][lines_pdf[target] == label] for label in (1, 0)
    }
    squared_std_errors = [values.var() / len(values) for values in samples.values()]
    mean_diff = samples[1].mean() - samples[0].mean()
    dof = sum(squared_std_errors) ** 2 / sum(
        se_squared**2 / (len(values) - 1)
        for se_squared, values in zip(squared_std_errors, samples.values())
    )
    cohens_d = mean_diff / math.sqrt(
        sum(values.var() * (len(values) - 1) for values in samples.values())
        / (len(lines_pdf) - 2)
    )
    aggregations = {"n": "count", "mean": "mean", "var": "var", "skew": "skew"}
    return {
        **{
            f"{name}{label}": values.agg(agg_func)
            for name, agg_func in aggregations.items()
            for label, values in samples.items()
        },
        "t_statistic": mean_diff / math.sqrt(sum(squared_std_errors)),
        "df": dof,
        "p_value": brute_force.t_two_sided(
            mean_diff / math.sqrt(sum(squared_std_errors)), dof
        ),
        "cohens_d": cohens_d,
        "effect_label": brute_force.effect_size_label(cohens_d, (0.2, 0.5, 0.8)),
    }


def test_chi_squared_on_tables_with_known_results(spark):
    # Each contingency table holds one (negatives, positives) pair of counts per label.
    tables = {
        "strong": [(1301, 26513), (5283, 4454), (8229, 26987), (66729, 41023)],
        "weak": [
            (5274, 6340),
            (22509, 27743),
            (23550, 28044),
            (18548, 22712),
            (11661, 14138),
        ],
        "two_by_two": [(10, 20), (30, 40)],
        "one_class": [(3, 0), (4, 0)],
    }
    rows = [
        ("y", name, str(i), negatives + positives, positives)
        for name, table in tables.items()
        for i, (negatives, positives) in enumerate(table)
    ]
    counts_df = create_local_dataframe(
        spark,
        "target_name string, column_name string, label string, lines long, positives long",
        rows,
    )
    results = to_pandas(
        hypothesis.chi_squared_tests(hypothesis.contingency_cells(counts_df))
    ).set_index("column_name")
    statistics = results[["chi2", "df", "p_value", "cramers_v"]]
    assert list(statistics.loc["strong"]) == pytest.approx(
        [37716.042505, 3, 0, 0.457090], abs=1e-6
    )
    assert list(statistics.loc["weak"]) == pytest.approx(
        [8.650714, 4, 0.070448, 0.006923], abs=1e-6
    )
    assert statistics.chi2["two_by_two"] == pytest.approx(
        100 * (200 - 50) ** 2 / (30 * 70 * 40 * 60)
    )
    assert (
        results.loc[
            "one_class", ["chi2", "p_value", "reject", "cramers_v", "effect_label"]
        ]
        .isna()
        .all()
    )
    assert list(
        results.loc["one_class", ["df", "min_expected", "cells_below_five"]]
    ) == [0, 3, 2]


def test_anova_is_stable_with_large_offset_and_null_when_undefined(spark):
    rows = [
        (str(i % 2), "same", str(i), 1e12 + value)
        for i, value in enumerate([1, 4, 2, 6, 3, 8])
    ]
    df = create_local_dataframe(
        spark, "halves string, single string, each string, x double", rows
    )
    results = to_pandas(
        hypothesis.one_way_anova(df, ["halves", "single", "each"], "x")
    ).set_index("column_name")
    two_group_stats = results.loc["halves", ["ss_between", "ss_within", "f_statistic"]]
    assert list(two_group_stats) == pytest.approx([24, 10, 9.6], rel=1e-4)
    assert (
        results.loc[["single", "each"], ["f_statistic", "p_value"]]
        .isna()
        .all(axis=None)
    )
    assert list(results.eta_squared[["single", "each"]]) == [0, 1]


def test_statistics_are_null_with_zero_variance(spark):
    pairs_df = create_local_dataframe(
        spark, "g string, x double", [("a", 0.1), ("a", 0.7), ("b", 1.3), ("b", 9.1)]
    )
    assert hypothesis.levene_test(pairs_df, "g", "x").first() == (
        4,
        1,
        2,
        None,
        None,
        None,
    )
    constant_df = create_local_dataframe(
        spark,
        "g string, y long, x double",
        [("a", 0, 0.0), ("a", 1, -0.0), ("b", 0, 0.0), ("b", 1, 0.0)],
    )
    kruskal_rows = hypothesis.kruskal_wallis(constant_df, "g", "x").collect()
    assert {(row.mean_rank, row.h_statistic) for row in kruskal_rows} == {(2.5, None)}
    welch_row = hypothesis.welch_tests(constant_df, [("x", "y")]).first()
    assert (
        welch_row.t_statistic,
        welch_row.df,
        welch_row.p_value,
        welch_row.cohens_d,
    ) == (None, None, None, 0)
