WITH labels AS (
    SELECT
        unnest(['order_status', 'delivery_status', 'days_for_shipping_real']) AS column_name,
        unnest([order_status, delivery_status, days_for_shipping_real::VARCHAR]) AS given,
        late_delivery_risk
    FROM order_lines
),
counts AS (
    SELECT column_name, coalesce(given, 'Unknown') AS label, count(*) AS lines, sum(late_delivery_risk)::BIGINT AS late_lines
    FROM labels
    GROUP BY ALL
)
SELECT
    *,
    late_lines / lines AS late_rate,
    late_lines IN (0, lines) AS pure,
    sum(greatest(late_lines, lines - late_lines)) OVER by_column / sum(lines) OVER by_column AS column_accuracy,
    column_accuracy > 0.9 AS suspect
FROM counts
WINDOW by_column AS (PARTITION BY column_name)
