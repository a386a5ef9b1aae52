WITH tested AS (
    SELECT test_id, label, lines, if(test_id = 'T3', loss_lines, late_lines) AS positives
    FROM {ranked_labels}
    JOIN (VALUES ('T1', 'shipping_mode'), ('T2', 'market'), ('T3', 'customer_segment')) AS tests (test_id, column_name)
        USING (column_name)
),
cells AS (SELECT *, unnest([0, 1])::BIGINT AS class_value, unnest([lines - positives, positives]) AS observed FROM tested),
expectations AS (
    SELECT *, lines * sum(observed) OVER (PARTITION BY test_id, class_value) / (SELECT count(*) FROM order_lines) AS expected
    FROM cells
)
SELECT test_id, label, class_value, observed, expected, expected < 5 AS below_five
FROM expectations
WHERE expected > 0
