"""Build the dataset for the dashboard's model page from the outputs of the three model jobs."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.sql import literal
from orderlens.operators.evaluation import RATIO_METRICS
from orderlens.operators.frames import (
    identity_exprs,
    with_columns,
    melt,
    project,
    union_all,
)
from orderlens.plans.features import PROFIT_MODEL
from orderlens.plans.late_model import LATE_COLUMNS, run_late_model
from orderlens.plans.lines import stage_cleaned
from orderlens.plans.loss_model import UNPENALISED, run_loss_classification
from orderlens.plans.profit_regression import run_profit_regression
from orderlens.schema import LINE_KEY
from orderlens.session import run_concurrently
from orderlens.sources.files import join_path
from orderlens.sources.tables import ResultFolder, read_stored_table

PAGE_COLUMNS = (
    "chart",
    "target_name",
    "model",
    "label",
    "value",
    "ci_low",
    "ci_high",
    "actual",
    "position",
)


def run_model_page(
    spark: SparkSession,
    profit_path: str,
    loss_path: str,
    late_path: str,
    output_path: str,
) -> DataFrame:
    """Write and return the model page dataset, built from the result folders of the profit, loss and late jobs.

    Each row is one data point on a `chart`: a `comparison` metric, an `odds_ratio`, a profit
    `coefficient`, or a sampled test row in `actual_vs_predicted`.
    """
    results = ResultFolder.apart_from(
        spark, output_path, profit_path, loss_path, late_path
    )
    model_paths = {"profit": profit_path, "loss": loss_path, "late": late_path}

    def read_chart_data(target: str, table: str, chart: str) -> DataFrame:
        return with_columns(
            read_stored_table(spark, join_path(model_paths[target], table)),
            chart=literal(chart),
            target_name=literal(target),
        )

    def unpivot_metrics(df: DataFrame, *metric_names: str) -> DataFrame:
        return melt(
            df,
            identity_exprs(metric_names),
            ["label", "value"],
            keep=["chart", "target_name", "model"],
        )

    odds_ratio_exprs = {"label": "feature", "value": "odds_ratio"}
    coefficients = read_chart_data(
        "profit", "robust_coefficients", "coefficient"
    ).filter("position IS NOT NULL")
    test_samples = read_chart_data(
        "profit", "diagnostic_samples", "actual_vs_predicted"
    ).filter("split = 'test'")
    chart_dfs = [
        unpivot_metrics(
            read_chart_data("profit", "comparison", "comparison"),
            "r2_train",
            "r2_test",
            "rmse_test",
        ),
        unpivot_metrics(
            read_chart_data("loss", "comparison", "comparison"),
            *RATIO_METRICS,
            "roc_auc",
            "pr_auc",
        ),
        unpivot_metrics(
            with_columns(
                read_chart_data("late", "metrics", "comparison"), model="'plain'"
            ),
            *RATIO_METRICS,
            "roc_auc",
        ),
        with_columns(
            read_chart_data("loss", "odds_ratios", "odds_ratio"),
            model=literal(UNPENALISED),
            **odds_ratio_exprs,
        ),
        with_columns(
            read_chart_data("late", "odds_ratios", "odds_ratio"),
            model="'plain'",
            **odds_ratio_exprs,
        ),
        with_columns(coefficients, model="'raw_hc3'", label="term", value="coef"),
        with_columns(test_samples, label=f"string({LINE_KEY})", value="fitted"),
    ]
    return results.write("model_results", project(union_all(chart_dfs), *PAGE_COLUMNS))


def dashboard_model_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three model jobs for the tables the model page needs, and return the page's dataset."""
    cleaned_path, output_path = stage_cleaned(
        spark, data_dir, [*PROFIT_MODEL.columns, *LATE_COLUMNS]
    )
    profit_path, loss_path, late_path, page_path = (
        join_path(output_path, name) for name in ("profit", "loss", "late", "page")
    )
    run_concurrently(
        spark,
        lambda: run_loss_classification(
            spark, cleaned_path, loss_path, only=["odds_ratios"]
        ),
        lambda: run_profit_regression(
            spark,
            cleaned_path,
            profit_path,
            only=["robust_coefficients", "diagnostic_samples"],
        ),
        lambda: run_late_model(spark, cleaned_path, late_path, only=["odds_ratios"]),
    )
    return run_model_page(spark, profit_path, loss_path, late_path, page_path)
