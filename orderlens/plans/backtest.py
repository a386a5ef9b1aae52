"""Expanding-window backtest: evaluate each year with models trained on all prior years.

A random split cannot measure performance on future orders. Imputation values, vocabularies and
scaling are fitted on the prior years only, as they would be in production.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlens.errors import SingularDesignError
from orderlens.functions.sql import literal
from orderlens.operators import evaluation
from orderlens.operators.frames import create_local_dataframe, project, summarise
from orderlens.operators.least_squares import fit_least_squares
from orderlens.plans.features import LATE_MODEL, LOSS_MODEL, PROFIT_MODEL, ModelData
from orderlens.plans.late_model import LateModel
from orderlens.plans.lines import apply_stateless_cleaning
from orderlens.plans.loss_model import LossModels
from orderlens.schema import PROFIT
from orderlens.session import cached, run_concurrently
from orderlens.sources.tables import ResultFolder, read_raw, table_path
from orderlens.sources.workspace import new_run_folder

MODELS = {"late": LATE_MODEL, "loss": LOSS_MODEL, "profit": PROFIT_MODEL}

_METRICS = ("roc_auc", "rmse", "baseline_rmse")


def run_backtest(spark: SparkSession, raw_path: str, output_path: str) -> DataFrame:
    """Write and return test metrics, with one row per model for each year after the first.

    `roc_auc` is null if the train or test set lacks a class. `rmse` is null if the training design matrix is singular.
    """
    results = ResultFolder.apart_from(spark, output_path, raw_path)
    columns = [
        *dict.fromkeys(name for spec in MODELS.values() for name in spec.columns),
        "order_year",
    ]
    with cached(apply_stateless_cleaning(read_raw(spark, raw_path), columns)) as lines:
        counts_by_year = dict(
            summarise(lines, ["order_year"], lines="count(*)").collect()
        )

        def evaluate_fold(year: int, model_name: str) -> tuple:
            fold_lines = lines.filter(f"order_year <= {year}")
            data = ModelData.held_apart(
                fold_lines, MODELS[model_name], is_test=f"order_year = {year}"
            )
            metrics = (
                _evaluate_profit_model(data)
                if model_name == "profit"
                else _evaluate_classifier(data, model_name)
            )
            n_train = sum(
                count
                for order_year, count in counts_by_year.items()
                if order_year < year
            )
            return (
                year,
                model_name,
                n_train,
                counts_by_year[year],
                *map(metrics.get, _METRICS),
            )

        rows = run_concurrently(
            spark,
            *(
                partial(evaluate_fold, year, name)
                for year in sorted(counts_by_year)[1:]
                for name in MODELS
            ),
        )
    metrics_ddl = ", ".join(f"{name} double" for name in _METRICS)
    metrics_df = create_local_dataframe(
        spark,
        f"test_year bigint, model string, n_train bigint, n_test bigint, {metrics_ddl}",
        rows,
    )
    return results.write("backtest", metrics_df)


def time_based_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the late, loss and profit models on each year after training on all prior years."""
    return run_backtest(spark, table_path(data_dir), new_run_folder(spark, "backtest"))


def _evaluate_classifier(data: ModelData, model_name: str) -> dict[str, float | None]:
    if not 0 < data.moments.of(["actual"]).means[0] < 1:
        return {}
    if model_name == "late":
        score = LateModel.fit(data).outputs()["late_probability"]
    else:
        score = LossModels(data, ["balanced"]).score("balanced")
    counts = evaluation.score_counts(project(data.test, "actual", score=score), [])
    return {"roc_auc": evaluation.ranking_metrics(counts, []).first().roc_auc}


def _evaluate_profit_model(data: ModelData) -> dict[str, float | None]:
    moments = data.moments_with(PROFIT)
    try:
        prediction_expr = data.design.linear_predictor(
            fit_least_squares(moments).coefficients
        )
    except SingularDesignError:
        prediction_expr = "NULL"
    predictions = {"rmse": prediction_expr, "baseline_rmse": literal(moments.means[-1])}
    rmse_exprs = {
        name: f"sqrt(avg(pow({PROFIT} - ({predicted}), 2)))"
        for name, predicted in predictions.items()
    }
    return summarise(data.test, **rmse_exprs).first().asDict()
