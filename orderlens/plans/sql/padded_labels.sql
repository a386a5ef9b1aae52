SELECT
    column_name,
    label,
    regexp_replace(label, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped_label,
    count(*) AS lines
FROM order_lines UNPIVOT (label FOR column_name IN (
    shipping_mode, market, customer_segment, payment_type, department_name, order_region, category_name, order_state,
    order_country, order_status, product_name, customer_city, customer_state, customer_country, order_city
))
GROUP BY column_name, label
HAVING stripped_label != label
