SELECT order_item_id, list_transform(names, lambda name: list_contains(hot_columns, name)::BIGINT) AS indicators
FROM {clean_order_lines}, {indicator_names}
