-- Each line's filled measures and targets, one row per value.
SELECT row_no, column_name, x
FROM (SELECT *, row_number() OVER () AS row_no FROM {filled_lines}) UNPIVOT (x FOR column_name IN (
    sales_amount, benefit_per_order, order_item_discount, order_item_discount_rate, scheduled_days,
    order_item_quantity, order_item_product_price, order_item_total, latitude, longitude, late, loss
))
