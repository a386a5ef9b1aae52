WITH parsed AS (SELECT *, row_number() OVER () AS row_no, strptime(order_date, '%m/%d/%Y %H:%M') AS order_time FROM order_lines),
cells AS MATERIALIZED (
    SELECT
        row_no,
        unnest(range(15)) AS place,
        unnest([
            'scheduled_days', 'benefit_per_order', 'late_delivery_risk', 'customer_zipcode', 'latitude', 'longitude',
            'order_item_discount', 'order_item_discount_rate', 'order_item_product_price', 'order_item_quantity',
            'sales_amount', 'order_item_total', 'order_year', 'order_month', 'order_weekday'
        ]) AS name,
        unnest([
            scheduled_days, benefit_per_order, late_delivery_risk, customer_zipcode, latitude, longitude,
            order_item_discount, order_item_discount_rate, order_item_product_price, order_item_quantity,
            sales_amount, order_item_total, year(order_time), month(order_time), isodow(order_time) - 1
        ]) AS x
    FROM parsed
),
pairs AS (
    SELECT a.name AS left_column, b.name AS right_column, count(a.x * b.x) AS pair_rows, corr(a.x, b.x) AS r
    FROM cells AS a JOIN cells AS b ON a.row_no = b.row_no AND a.place < b.place
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY abs(r) DESC, left_column, right_column) AS position
FROM pairs
WHERE isfinite(r) AND abs(r) > 0.95
