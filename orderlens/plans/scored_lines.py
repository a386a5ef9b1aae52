"""Join the cleaned order lines to their late, loss and profit predictions on the stored `row_id`."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.errors import DataError
from orderlens.operators.frames import project, summarise, union_all
from orderlens.plans.cleaning import run_cleaning
from orderlens.plans.late_model import run_late_model
from orderlens.plans.lines import CLEANED_TABLE
from orderlens.plans.loss_model import run_loss_classification
from orderlens.plans.profit_regression import run_profit_regression
from orderlens.schema import LINE_KEY, PROFIT, ROW_ID, TARGETS
from orderlens.session import run_concurrently, with_shuffle_cleanup
from orderlens.sources.files import join_path
from orderlens.sources.tables import (
    ResultFolder,
    read_cleaned,
    read_stored_table,
    table_path,
)
from orderlens.sources.workspace import new_run_folder

LINE_COLUMNS = (
    LINE_KEY,
    "market",
    "shipping_mode",
    "customer_segment",
    PROFIT,
    *TARGETS,
)

# Model -> (predictions table, columns to publish).
PREDICTIONS = {
    "late": ("predictions", ("split", "late_probability", "late_prediction")),
    "loss": (
        "predictions",
        (
            "split",
            "loss_prob",
            "threshold_f1",
            "threshold_recall",
            "pred_f1",
            "pred_recall",
        ),
    ),
    "profit": ("test_predictions", ("pred_raw", "pred_signed_log")),
}

# Failure conditions on the per-table counts of each row_id. Profit is predicted only for the loss model's test split.
_ROW_ID_CHECKS = {
    "repeated": "greatest(cleaned, late, loss, profit) > 1",
    "unknown": f"cleaned = 0 OR {ROW_ID} IS NULL OR profit > held_out",
    "without a prediction": "cleaned > 0 AND (late = 0 OR loss = 0 OR profit < held_out)",
}


def run_scored_lines(
    spark: SparkSession,
    cleaned_path: str,
    late_path: str,
    loss_path: str,
    profit_path: str,
    output_path: str,
) -> DataFrame:
    """Write and return the scored lines, built from the result folders of the three model jobs. No model is fitted.

    Fails before writing if a `row_id` is duplicated or unknown, or a line is missing a prediction.
    """
    model_paths = {"late": late_path, "loss": loss_path, "profit": profit_path}
    results = ResultFolder.apart_from(
        spark, output_path, cleaned_path, *model_paths.values()
    )
    session = with_shuffle_cleanup(spark)
    scored_df = read_cleaned(session, cleaned_path, [ROW_ID, *LINE_COLUMNS])
    predictions = {}
    for model, (table, columns) in PREDICTIONS.items():
        predictions_df = read_stored_table(
            session, join_path(model_paths[model], table), [ROW_ID, *columns]
        )
        predictions[model] = predictions_df.withColumnRenamed("split", f"{model}_split")
    _require_matching_rows(
        cleaned=scored_df,
        held_out=predictions["loss"].filter("loss_split = 'test'"),
        **predictions,
    )
    for table in predictions.values():
        scored_df = scored_df.join(table, ROW_ID, "left")
    return results.write("scored_lines", scored_df)


def scored_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the order lines, run the three model jobs on the cleaned table, and publish the lines with predictions."""
    run_dir = new_run_folder(spark, "scored-lines")
    cleaning_dir, late_path, loss_path, profit_path, output_path = (
        join_path(run_dir, name) for name in ("clean", *PREDICTIONS, "scored")
    )
    run_cleaning(spark, table_path(data_dir), cleaning_dir)
    cleaned_path = join_path(cleaning_dir, CLEANED_TABLE)
    run_concurrently(
        spark,
        lambda: run_loss_classification(
            spark, cleaned_path, loss_path, only=["predictions"]
        ),
        lambda: run_late_model(spark, cleaned_path, late_path, only=["predictions"]),
        lambda: run_profit_regression(
            spark, cleaned_path, profit_path, only=["test_predictions"]
        ),
    )
    return run_scored_lines(
        spark, cleaned_path, late_path, loss_path, profit_path, output_path
    )


def _require_matching_rows(**tables: DataFrame) -> None:
    row_ids = union_all(
        project(df, ROW_ID, held_by=f"'{name}'") for name, df in tables.items()
    )
    counts = summarise(
        row_ids, [ROW_ID], **{name: f"count_if(held_by = '{name}')" for name in tables}
    )
    violations = summarise(
        counts,
        **{
            check: f"count_if({condition})"
            for check, condition in _ROW_ID_CHECKS.items()
        },
    ).first()
    if any(violations):
        raise DataError(
            "; ".join(
                f"{count} row ids are {check}"
                for check, count in zip(_ROW_ID_CHECKS, violations)
                if count
            )
        )
