-- Each label of the nine encoded columns, with its counts and its place by frequency.
SELECT
    column_name,
    label,
    count(*) AS lines,
    sum(late)::BIGINT AS late_lines,
    sum(loss)::BIGINT AS loss_lines,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, label) AS place,
    column_name IN ('category_name', 'order_state', 'order_country') AS is_grouped
FROM {filled_lines} UNPIVOT (label FOR column_name IN (
    shipping_mode, market, customer_segment, payment_type, department_name, order_region,
    category_name, order_state, order_country
))
GROUP BY column_name, label
