SELECT
    model_name, target_name, split_name,
    count(*) FILTER (NOT positive AND score < 0.5) AS tn,
    count(*) FILTER (NOT positive AND score >= 0.5) AS fp,
    count(*) FILTER (positive AND score < 0.5) AS fn,
    count(*) FILTER (positive AND score >= 0.5) AS tp,
    (tp + tn) / count(*) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    (tn + fp) / count(*) AS baseline_accuracy
FROM {labelled_scores}
GROUP BY model_name, target_name, split_name
