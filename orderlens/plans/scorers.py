"""Evaluate deployed scorers from their logged scores."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.numeric import ratio_or_zero
from orderlens.functions.sql import is_in
from orderlens.operators import evaluation
from orderlens.operators.frames import with_columns, project, summarise, union_all
from orderlens.operators.joins import join_lookup, skew_safe_join
from orderlens.plans.lines import load_analysis_lines, apply_stateless_cleaning
from orderlens.schema import LINE_KEY, TABLES, TARGETS
from orderlens.sources.tables import (
    ResultFolder,
    read_raw,
    read_stored_table,
    read_table,
)
from orderlens.sources.workspace import checkpointed

SCORER_KEYS = ("model_name", "target_name")
SCORE_SET_KEYS = (*SCORER_KEYS, "split_name")


def label_scores(scores: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each distinct valid score to its order line and add the `actual` class of its target.

    Both sides are deduplicated before the join. Deduplication uses more columns than the join key, so
    each side enters the join through a plain shuffle, whose partitions can be split if a key is skewed.
    """
    valid_scores = scores.filter(
        f"score IS NOT NULL AND {is_in('target_name', TARGETS)}"
    ).distinct()
    joined = skew_safe_join(
        valid_scores, lines.distinct(), [LINE_KEY], spread_by="score_id"
    )
    return with_columns(joined, actual="IF(target_name = 'late', late, loss)")


def operating_points(counts: DataFrame) -> DataFrame:
    """Tune two thresholds per scorer on the train split and compute their confusion counts on the test split."""
    thresholds = checkpointed(
        evaluation.choose_thresholds(counts.filter("split_name = 'train'"), SCORER_KEYS)
    )
    group_keys = [*SCORER_KEYS, "rule", "threshold"]
    test_counts = join_lookup(
        counts.filter("split_name = 'test'"),
        project(thresholds, *group_keys),
        SCORER_KEYS,
        spread_by="score",
    )
    return summarise(
        union_all(
            [with_columns(thresholds, positives="0L", negatives="0L"), test_counts]
        ),
        group_keys,
        **{
            f"train_{metric}": f"max({metric})"
            for metric in ("precision", "recall", "f1")
        },
        **{
            f"test_{cell}": expr
            for cell, expr in evaluation.confusion_sums("threshold").items()
        },
    )


def threshold_metrics(counts: DataFrame) -> DataFrame:
    """Compute the confusion matrix and ratio metrics for each score set at a threshold of 0.5."""
    confusion = summarise(counts, SCORE_SET_KEYS, **evaluation.confusion_sums())
    return with_columns(
        confusion,
        **evaluation.RATIO_METRICS,
        baseline_accuracy=ratio_or_zero("tn + fp", "tn + fp + fn + tp"),
    )


def run_scorer_evaluation(
    spark: SparkSession, scores_path: str, raw_path: str, output_path: str
) -> DataFrame:
    """Write the metrics, curves and tuned thresholds of every scorer in a score log, and return the ranking metrics."""
    results = ResultFolder.apart_from(spark, output_path, scores_path, raw_path)
    scores = read_stored_table(spark, scores_path, TABLES["risk_scores"])
    raw = read_raw(spark, raw_path)
    counts = evaluation.score_counts(
        label_scores(scores, apply_stateless_cleaning(raw, [LINE_KEY, *TARGETS])),
        SCORE_SET_KEYS,
    )
    table_builders = {
        "ranking_metrics": lambda: evaluation.ranking_metrics(counts, SCORE_SET_KEYS),
        "threshold_metrics": lambda: threshold_metrics(counts),
        "curves": lambda: evaluation.curve_points(counts, SCORE_SET_KEYS),
        "operating_points": lambda: operating_points(counts),
    }
    return results.write_all(table_builders)["ranking_metrics"]


def score_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's confusion matrix and ratio metrics at 0.5, with the all-negative baseline accuracy."""
    return threshold_metrics(
        evaluation.to_unit_counts(_load_labelled_scores(spark, data_dir))
    )


def score_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's exact ROC-AUC and average precision."""
    metrics = evaluation.ranking_metrics(
        evaluation.score_counts(_load_labelled_scores(spark, data_dir), SCORE_SET_KEYS),
        SCORE_SET_KEYS,
    )
    with_base_rate = with_columns(metrics, base_rate="positives / n")
    return project(
        with_base_rate,
        *SCORE_SET_KEYS,
        "n",
        "positives",
        "base_rate",
        "roc_auc",
        "average_precision",
    )


def score_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each scorer's ROC and precision-recall curves."""
    return evaluation.curve_points(
        evaluation.score_counts(_load_labelled_scores(spark, data_dir), SCORE_SET_KEYS),
        SCORE_SET_KEYS,
    )


def score_threshold_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune thresholds on out-of-fold train scores and evaluate them on the test scores."""
    return operating_points(
        evaluation.score_counts(_load_labelled_scores(spark, data_dir), SCORE_SET_KEYS)
    )


def approx_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC overall and per shipping mode, to show performance after controlling for the mode."""
    labelled_scores = _load_labelled_scores(spark, data_dir, "shipping_mode")
    exploded_scores = project(
        labelled_scores,
        *SCORE_SET_KEYS,
        "score",
        "actual",
        shipping_mode="explode(array(shipping_mode, NULL))",
    )
    return evaluation.approx_auc(exploded_scores, [*SCORE_SET_KEYS, "shipping_mode"])


def _load_labelled_scores(
    spark: SparkSession, data_dir: str, *line_columns: str
) -> DataFrame:
    lines = load_analysis_lines(spark, data_dir, [LINE_KEY, *TARGETS, *line_columns])
    return label_scores(read_table(spark, data_dir, "risk_scores"), lines)
