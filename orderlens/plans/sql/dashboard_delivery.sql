WITH marks AS (
    SELECT
        *,
        unnest(['total', 'region', 'month', 'scheduled_days']) AS chart,
        unnest(['all', order_region, order_date[:7], scheduled_days::VARCHAR]) AS label
    FROM {filled_lines}
)
SELECT
    shipping_mode, chart, label,
    count(*) AS lines,
    sum(late)::BIGINT AS late_lines,
    avg(late) AS late_rate,
    avg(scheduled_days) AS mean_scheduled_days
FROM marks
GROUP BY ROLLUP (shipping_mode), chart, label
