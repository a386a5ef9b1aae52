-- The kept, cleaned columns without the line's key.
SELECT * EXCLUDE (order_item_id, order_year, order_month, order_weekday, late, loss) FROM {filled_lines}
