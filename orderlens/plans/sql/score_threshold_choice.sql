WITH points AS (
    SELECT *, 2 * tp / (tp + fp + max(tp) OVER (PARTITION BY model_name, target_name)) AS f1
    FROM {score_curves}
    WHERE split_name = 'train'
),
best AS (
    SELECT
        model_name, target_name,
        first(threshold ORDER BY f1 DESC, threshold) AS by_f1,
        max(threshold) FILTER (recall >= 0.5) AS by_recall
    FROM points
    GROUP BY ALL
),
rules AS (
    SELECT *, unnest(['f1_max', 'recall_half']) AS rule, unnest([by_f1, coalesce(by_recall, by_f1)]) AS threshold FROM best
)
SELECT
    model_name, target_name, rule, threshold,
    "precision" AS train_precision,
    coalesce(recall, 0) AS train_recall,
    f1 AS train_f1,
    count(*) FILTER (NOT positive AND score < threshold) AS test_tn,
    count(*) FILTER (NOT positive AND score >= threshold) AS test_fp,
    count(*) FILTER (positive AND score < threshold) AS test_fn,
    count(*) FILTER (positive AND score >= threshold) AS test_tp
FROM rules
JOIN points USING (model_name, target_name, threshold)
LEFT JOIN (SELECT * FROM {labelled_scores} WHERE split_name = 'test') USING (model_name, target_name)
GROUP BY ALL
