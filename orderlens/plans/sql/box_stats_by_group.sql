WITH filled AS {filled_lines},
boxed (measure_name, group_column, label, x) AS (
    SELECT 'benefit_per_order', group_column, label, benefit_per_order
    FROM filled UNPIVOT (label FOR group_column IN (shipping_mode, market, customer_segment))
    UNION ALL SELECT 'benefit_per_order', 'late', if(late = 1, 'Late', 'On time'), benefit_per_order FROM filled
    UNION ALL SELECT 'order_item_discount_rate', 'loss', if(loss = 1, 'Loss', 'Not loss'), order_item_discount_rate FROM filled
    UNION ALL SELECT measure, 'all', 'all', x
    FROM filled UNPIVOT (x FOR measure IN (sales_amount, benefit_per_order, order_item_quantity))
),
quartiles AS (
    SELECT
        measure_name, group_column, label,
        count(*) AS lines,
        quantile_cont(x, 0.25) AS q1,
        quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) - 1e-9 AS lowest,
        q3 + 1.5 * (q3 - q1) + 1e-9 AS highest
    FROM boxed
    GROUP BY measure_name, group_column, label
)
SELECT
    measure_name, group_column, label, lines, q1, median, q3,
    least(min(x) FILTER (x >= lowest), q1) AS whisker_low,
    greatest(max(x) FILTER (x <= highest), q3) AS whisker_high,
    count(*) FILTER (x < lowest) AS low_outliers,
    count(*) FILTER (x > highest) AS high_outliers
FROM boxed JOIN quartiles USING (measure_name, group_column, label)
GROUP BY measure_name, group_column, label, lines, q1, median, q3
