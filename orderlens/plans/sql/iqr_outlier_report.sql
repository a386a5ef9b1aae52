WITH fenced AS (
    SELECT
        *,
        q3 - q1 AS iqr,
        q1 - 1.5 * iqr AS lower_fence,
        q3 + 1.5 * iqr AS upper_fence,
        x < lower_fence - 1e-9 OR x > upper_fence + 1e-9 AS outside
    FROM {focus_values} JOIN {numeric_summary_stats} USING (column_name)
    WHERE column_name IN ('sales_amount', 'benefit_per_order', 'order_item_quantity')
)
SELECT
    column_name, q1, q3, iqr, lower_fence, upper_fence,
    count(*) FILTER (outside) AS outliers,
    100 * avg(outside::INT) AS outlier_pct,
    count(*) FILTER (outside AND x < 0) AS negative_outliers,
    min_value, max_value, skewness
FROM fenced
GROUP BY ALL
