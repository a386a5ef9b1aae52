WITH steps AS (
    SELECT
        *,
        lag(recall, 1, 0) OVER from_the_top AS recall_before,
        lag(false_positive_rate, 1, 0) OVER from_the_top AS rate_before
    FROM {score_curves}
    WINDOW from_the_top AS (PARTITION BY model_name, target_name, split_name ORDER BY threshold DESC)
)
SELECT
    model_name, target_name, split_name,
    max(tp + fp) AS n,
    max(tp) AS positives,
    positives / n AS base_rate,
    sum((false_positive_rate - rate_before) * (recall + recall_before) / 2) AS roc_auc,
    sum((recall - recall_before) * "precision") AS average_precision
FROM steps
GROUP BY model_name, target_name, split_name
