WITH months AS (
    SELECT
        order_date[:7] AS order_period,
        count(*) AS lines,
        avg(late) AS late_rate,
        avg(loss) AS loss_rate,
        min(order_date) AS first_order,
        max(order_date) AS last_order
    FROM {filled_lines}
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER (ORDER BY lines DESC, order_period) = 1 AS is_busiest,
    row_number() OVER (ORDER BY late_rate DESC, order_period) = 1 AS is_most_late
FROM months
