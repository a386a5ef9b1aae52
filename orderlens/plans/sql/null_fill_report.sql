WITH cells AS (
    SELECT *, column_type = 'VARCHAR' OR column_name = 'customer_zipcode' AS is_text
    FROM {raw_cells} ANTI JOIN {listed_drops} USING (column_name)
    WHERE column_name NOT IN ('sales_per_customer', 'product_price')
)
SELECT
    column_name,
    count(*) - count(cell) AS filled_rows,
    100 * (count(*) - count(cell)) / count(*) AS filled_pct,
    if(is_text, 'Unknown', NULL) AS fill_text,
    median(if(is_text, NULL, cell)::DOUBLE) AS fill_number
FROM cells
GROUP BY column_name, is_text
HAVING count(cell) < count(*)
