-- Each usable score once, with the class of its line.
SELECT DISTINCT
    score_id, model_name, target_name, split_name, score, shipping_mode,
    if(target_name = 'late', late_delivery_risk = 1, benefit_per_order < 0) AS positive
FROM risk_scores JOIN order_lines USING (order_item_id)
WHERE score IS NOT NULL AND target_name IN ('late', 'loss')
