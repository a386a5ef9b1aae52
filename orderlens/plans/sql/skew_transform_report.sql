SELECT
    column_name AS source_column,
    new_column,
    skewness(x) AS skew_before,
    skewness(sign(x) * ln(1 + abs(x))) AS skew_after,
    new_column != 'quantity_log' OR (abs(skew_before) > 1) IS TRUE AS added,
    (abs(skew_after) < abs(skew_before)) IS TRUE AS helped
FROM {measure_values}
JOIN (VALUES
    ('sales_amount', 'sales_log'), ('benefit_per_order', 'benefit_signed_log'), ('order_item_quantity', 'quantity_log')
) AS transforms (column_name, new_column) USING (column_name)
GROUP BY column_name, new_column
