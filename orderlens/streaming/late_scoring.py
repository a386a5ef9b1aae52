"""Score streaming order lines for late delivery using a saved model. The stream never updates the model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.frames import project
from orderlens.plans.features import LATE_MODEL
from orderlens.plans.late_model import LateModel
from orderlens.schema import LINE_KEY
from orderlens.session import run_concurrently
from orderlens.sources.tables import ResultFolder
from orderlens.streaming.microbatch import append_deduplicated, prepare_replay_stream

_KEYS = ("change_id", LINE_KEY)
_INPUT_COLUMNS = (*_KEYS, *LATE_MODEL.features)


def run_scoring_stream(
    changes_df: DataFrame, model_path: str, folder: str
) -> DataFrame:
    """Score deduplicated changes, append the scores to the output table, and return that table."""
    score_fn = partial(
        LateModel.load(changes_df.sparkSession, model_path).score, keep=_KEYS
    )
    return append_deduplicated(
        project(changes_df, *_INPUT_COLUMNS),
        "change_id",
        score_fn,
        folder,
        "late_scores",
    ).read()


def stream_late_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the extract and save it, then replay the changes through the scoring stream."""
    model, (changes_df, folder) = run_concurrently(
        spark,
        lambda: LateModel.from_extract(spark, data_dir),
        lambda: prepare_replay_stream(
            spark, data_dir, "order_line_changes", _INPUT_COLUMNS
        ),
    )
    results = ResultFolder(spark, folder)
    results.write("model", model.as_table(spark))
    return run_scoring_stream(changes_df, results.path("model"), folder)
