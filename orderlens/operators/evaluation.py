"""Binary classification metrics: confusion matrices, ROC and precision-recall curves, AUC and thresholds.

The input has a `score`, a 0/1 `actual`, and key columns that identify each model.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderlens.functions.numeric import ratio_or_zero
from orderlens.functions.sql import literal, quote_identifier, stack
from orderlens.operators.frames import with_columns, project, summarise
from orderlens.operators.ordering import assign_range_partitions, add_running_totals
from orderlens.operators.quantiles import estimate_quantiles

DEFAULT_THRESHOLD = 0.5
TARGET_RECALL = 0.5

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")
RATIO_METRICS = {
    "accuracy": ratio_or_zero("tp + tn", "tn + fp + fn + tp"),
    "precision": ratio_or_zero("tp", "tp + fp"),
    "recall": ratio_or_zero("tp", "tp + fn"),
    "f1": ratio_or_zero("2 * tp", "2 * tp + fp + fn"),
}

_SKETCH_POINTS = 500


def to_unit_counts(scored_df: DataFrame) -> DataFrame:
    """Add per-row counts in the `score_counts` format, for aggregations that need no ordering."""
    return with_columns(scored_df, positives="bigint(actual)", negatives="1L - actual")


def score_counts(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count `positives` and `negatives` per model and distinct score, then range-partition and checkpoint."""
    counts_df = summarise(
        scored_df,
        [*keys, "score"],
        positives="count_if(actual = 1)",
        negatives="count_if(actual = 0)",
    )
    return assign_range_partitions(counts_df, keys, "score")


def confusion_sums(threshold: str = literal(DEFAULT_THRESHOLD)) -> dict[str, str]:
    """Return confusion matrix aggregates over score counts. Scores at or above the threshold predict positive."""
    predicted_positive = f"score >= {threshold}"
    return {
        "tn": f"sum(IF({predicted_positive}, 0, negatives))",
        "fp": f"sum(IF({predicted_positive}, negatives, 0))",
        "fn": f"sum(IF({predicted_positive}, 0, positives))",
        "tp": f"sum(IF({predicted_positive}, positives, 0))",
    }


def confusion_cells(metrics_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts to one row per `actual` and `predicted` class, ready for a heat map."""
    cells = [
        ("0L", "0L", "tn"),
        ("0L", "1L", "fp"),
        ("1L", "0L", "fn"),
        ("1L", "1L", "tp"),
    ]
    return metrics_df.selectExpr(
        *map(quote_identifier, keys), stack(["actual", "predicted", "lines"], cells)
    )


def curve_points(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ROC and precision-recall curve points, one per distinct score in `score_counts`."""
    return project(
        _cumulative_class_counts(counts_df, keys),
        *keys,
        threshold="score",
        tp="positives_through",
        fp="negatives_through",
        precision="tp / (tp + fp)",
        recall="try_divide(tp, positives_total)",
        false_positive_rate="try_divide(fp, negatives_total)",
    )


def ranking_metrics(
    counts_df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Compute exact `roc_auc` (ties count half), step-wise `average_precision` and any extra aggregates."""
    concordant_pairs = "sum(negatives * (positives_through - positives / 2))"
    precision_sum = (
        "sum(positives * (positives_through / (positives_through + negatives_through)))"
    )
    return summarise(
        _cumulative_class_counts(counts_df, keys),
        keys,
        n="sum(positives + negatives)",
        positives="sum(positives)",
        roc_auc=f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives))",
        average_precision=f"try_divide({precision_sum}, sum(positives))",
        **aggregates,
    )


def choose_thresholds(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select two operating points per model, each with its `threshold`, `precision`, `recall` and `f1`.

    The `f1_max` rule selects the score with the best F1, the lowest on a tie. `recall_half` selects
    the highest score with a recall of at least 0.5, falling back to `f1_max` if there are no positives.
    """
    points_df = with_columns(
        _cumulative_class_counts(counts_df, keys),
        threshold="score",
        tp="positives_through",
        fp="negatives_through",
        fn="positives_total - tp",
        **{name: RATIO_METRICS[name] for name in ("precision", "recall", "f1")},
    )
    point_expr = "struct(threshold, precision, recall, f1)"
    best_points_df = summarise(
        points_df,
        keys,
        by_f1=f"max_by({point_expr}, struct(f1, -threshold))",
        by_recall=f"max(IF(recall >= {literal(TARGET_RECALL)}, {point_expr}, NULL))",
    )
    rules = [("'f1_max'", "by_f1"), ("'recall_half'", "coalesce(by_recall, by_f1)")]
    quoted_keys = list(map(quote_identifier, keys))
    return best_points_df.selectExpr(
        *quoted_keys, stack(["rule", "point"], rules)
    ).selectExpr(*quoted_keys, "rule", "point.*")


def approx_auc(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Approximate ROC-AUC from evenly spaced quantiles of each class, in one pass and without sorting the input.

    Each quantile sketch matches its class's distribution within 0.00175, so the result is within
    0.0035 of the exact AUC regardless of clustered or tied scores.
    """
    probabilities = [(index + 0.5) / _SKETCH_POINTS for index in range(_SKETCH_POINTS)]
    sketches_df = summarise(
        estimate_quantiles(scored_df, [*keys, "actual"], "score", probabilities),
        keys,
        n="sum(n)",
        positives="sum(IF(actual = 1, n, 0))",
        hits="max(IF(actual = 1, quantiles, NULL))",
        others="max(IF(actual = 0, quantiles, NULL))",
    )

    def build_rank_sum(tie_order: int) -> str:
        positives = (
            f"transform(hits, s -> named_struct('score', s, 'hit', {tie_order}))"
        )
        negatives = "transform(others, s -> named_struct('score', s, 'hit', 0))"
        ranks = f"transform(sort_array(concat({positives}, {negatives})), (point, place) -> abs(point.hit) * place)"
        return f"aggregate({ranks}, 0, (total, place) -> total + place)"

    # Ranking the positives once before and once after their ties makes each tie count half.
    concordant_pairs = f"({build_rank_sum(-1)} + {build_rank_sum(1)} - {_SKETCH_POINTS * (_SKETCH_POINTS - 1)}) / 2"
    return project(
        sketches_df,
        *keys,
        "n",
        "positives",
        roc_auc=f"{concordant_pairs} / {_SKETCH_POINTS**2}",
    )


def _cumulative_class_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return add_running_totals(
        counts_df, keys, "score", ["positives", "negatives"], descending=True
    )
