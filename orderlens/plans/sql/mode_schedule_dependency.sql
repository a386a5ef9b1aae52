WITH expected (shipping_mode, expected_days) AS (
    VALUES ('Same Day', 0::BIGINT), ('First Class', 1), ('Second Class', 2), ('Standard Class', 4)
),
lines AS (
    SELECT 'order_lines' AS source_table, shipping_mode, scheduled_days FROM order_lines
    UNION ALL SELECT 'order_line_changes', shipping_mode, scheduled_days FROM order_line_changes
    UNION ALL SELECT unnest(['order_lines', 'order_line_changes']), shipping_mode, NULL FROM expected
)
SELECT
    source_table,
    shipping_mode,
    count(scheduled_days) AS lines,
    expected_days,
    list_sort(list_distinct(list(scheduled_days))) AS observed_days,
    if(expected_days IS NULL, NULL, count(*) FILTER (scheduled_days != expected_days)) AS violating_lines,
    if(expected_days IS NULL, NULL, observed_days = [expected_days]) AS holds
FROM lines LEFT JOIN expected USING (shipping_mode)
GROUP BY source_table, shipping_mode, expected_days
