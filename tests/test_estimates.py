"""Check that density estimates, sketches and samples stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from orderlens.operators.charts import density_curves
from orderlens.operators.evaluation import approx_auc
from orderlens.operators.frames import create_local_dataframe
from orderlens.plans import exploration, profiling, scorers
from tests import brute_force
from tests.support import run_statement, to_pandas


@pytest.fixture(scope="module")
def answer(ask):
    return ask(
        exploration.profit_violin_density,
        exploration.class_density_overlays,
        exploration.discount_profit_sample,
        exploration.approx_quantile_summary,
        profiling.approx_distinct_profile,
        scorers.approx_score_auc,
    )


def assert_density_close(curve_pdf, values, points, overhang, bandwidth_scale=1.0):
    curve_pdf = curve_pdf.sort_values("grid_index")
    values = np.asarray(values, dtype=float)
    bandwidth = bandwidth_scale * values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(
        values.min() - overhang * bandwidth, values.max() + overhang * bandwidth, points
    )
    exact_density = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2).mean(
        axis=1
    ) / (bandwidth * np.sqrt(2 * np.pi))
    assert list(curve_pdf.grid_index) == list(range(points))
    assert set(curve_pdf.lines) == {len(values)}
    np.testing.assert_allclose(curve_pdf.bandwidth, bandwidth)
    np.testing.assert_allclose(curve_pdf.x, grid, atol=1e-9)
    np.testing.assert_allclose(
        curve_pdf.density, exact_density, atol=0.001 * exact_density.max()
    )


def test_density_handles_extreme_outlier_and_skips_constant_groups(spark):
    values = [*np.linspace(0, 1, 3000), 1e4]
    df = create_local_dataframe(
        spark,
        "g string, x double",
        [*(("gap", value) for value in values), ("flat", 1.0), ("flat", 1.0)],
    )
    curves_pdf = to_pandas(density_curves(df, ["g"], "x", points=100, overhang=0))
    assert set(curves_pdf.g) == {"gap"}
    assert_density_close(curves_pdf, values, points=100, overhang=0)


def test_approx_percentiles_are_within_rank_error(answer, awkward_dir):
    raw_pdf = pd.read_parquet(f"{awkward_dir}/order_lines.parquet").fillna(
        {"market": "Unknown"}
    )
    estimates_pdf = answer(exploration.approx_quantile_summary)
    assert len(estimates_pdf) == 6 * (raw_pdf.market.nunique() + 1) * 5
    for row in estimates_pdf.itertuples():
        values = (
            raw_pdf if row.market is None else raw_pdf[raw_pdf.market == row.market]
        )[row.column_name].dropna()
        assert row.n == len(values)
        assert (values < row.estimate).sum() <= (row.percent / 100 + 0.001) * row.n + 1
        assert (values <= row.estimate).sum() >= (row.percent / 100 - 0.001) * row.n - 1


def test_approx_distinct_counts_are_within_tolerance(answer, awkward_dir):
    raw_pdf = pd.read_parquet(f"{awkward_dir}/order_lines.parquet")
    estimates_pdf = (
        answer(profiling.approx_distinct_profile)
        .set_index("column_name")
        .loc[raw_pdf.columns]
    )
    assert list(estimates_pdf.filled_rows) == list(raw_pdf.count())
    np.testing.assert_allclose(
        estimates_pdf.distinct_estimate, raw_pdf.nunique(), rtol=0.03
    )


def test_approx_auc_is_within_tolerance(answer, awkward_dir):
    scores_pdf = run_statement("labelled_scores", awkward_dir)
    group_keys = ["model_name", "target_name", "split_name", "shipping_mode"]
    groups = pd.concat([scores_pdf, scores_pdf.assign(shipping_mode="any")]).groupby(
        group_keys
    )
    estimates_pdf = (
        answer(scorers.approx_score_auc)
        .fillna({"shipping_mode": "any"})
        .set_index(group_keys)
    )
    assert len(estimates_pdf) == len(groups)
    for key, group in groups:
        expected = [
            len(group),
            group.positive.sum(),
            brute_force.roc_auc(group.positive, group.score),
        ]
        np.testing.assert_allclose(estimates_pdf.loc[key], expected, rtol=0, atol=0.003)


def test_approx_auc_handles_tightly_clustered_scores(spark):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 20_000)
    scores = 0.5 + 1e-9 * (rng.normal(size=len(labels)) + labels)
    estimate = approx_auc(
        create_local_dataframe(spark, "actual long, score double", zip(labels, scores)),
        [],
    ).first()
    assert estimate.roc_auc == pytest.approx(
        brute_force.roc_auc(labels, scores), abs=0.003
    )
