WITH current_lines AS (
    SELECT *, if(order_item_id IN (SELECT order_item_id FROM order_lines), 'updated', 'inserted') AS origin
    FROM {newest_changes}
    UNION ALL BY NAME
    SELECT DISTINCT *, 'kept' AS origin
    FROM order_lines ANTI JOIN order_line_changes USING (order_item_id)
)
SELECT
    order_item_id, origin, change_id, order_status, days_for_shipping_real, late_delivery_risk,
    order_item_quantity, sales_amount, benefit_per_order
FROM current_lines
