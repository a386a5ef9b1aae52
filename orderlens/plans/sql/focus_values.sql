-- The values of the six focus measures.
SELECT column_name, x
FROM {measure_values}
WHERE column_name NOT IN ('order_item_product_price', 'order_item_total', 'latitude', 'longitude', 'late', 'loss')
