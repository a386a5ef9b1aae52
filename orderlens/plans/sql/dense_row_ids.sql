SELECT
    row_number() OVER (ORDER BY order_item_id) - 1 AS row_id,
    order_item_id,
    row_id - rank() OVER (ORDER BY order_item_id) + 2 AS copy_no,
    sales_amount,
    benefit_per_order
FROM order_lines
