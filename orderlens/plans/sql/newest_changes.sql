-- Each changed line's winning version.
SELECT *
FROM order_line_changes
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY exported_at DESC, change_id DESC) = 1
