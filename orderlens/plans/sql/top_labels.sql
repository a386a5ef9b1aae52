-- One row with the ten commonest labels of each grouped column.
SELECT
    list(label) FILTER (column_name = 'category_name') AS top_categories,
    list(label) FILTER (column_name = 'order_state') AS top_states,
    list(label) FILTER (column_name = 'order_country') AS top_countries
FROM {ranked_labels}
WHERE place <= 10
