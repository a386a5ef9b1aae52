WITH marks AS (
    SELECT *, unnest(['total', 'category', 'market']) AS chart, unnest(['all', category_name, market]) AS label
    FROM {filled_lines}
)
SELECT
    customer_segment, chart, label,
    count(*) AS lines,
    sum(loss)::BIGINT AS loss_lines,
    avg(loss) AS loss_rate,
    sum(sales_amount) AS total_sales,
    sum(benefit_per_order) AS total_profit
FROM marks
GROUP BY ROLLUP (customer_segment), chart, label
