SELECT DISTINCT
    model_name, target_name, split_name,
    score AS threshold,
    count(*) FILTER (positive) OVER (score_set ORDER BY score DESC) AS tp,
    count(*) FILTER (NOT positive) OVER (score_set ORDER BY score DESC) AS fp,
    tp / (tp + fp) AS "precision",
    tp / nullif(count(*) FILTER (positive) OVER score_set, 0) AS recall,
    fp / nullif(count(*) FILTER (NOT positive) OVER score_set, 0) AS false_positive_rate
FROM {labelled_scores}
WINDOW score_set AS (PARTITION BY model_name, target_name, split_name)
