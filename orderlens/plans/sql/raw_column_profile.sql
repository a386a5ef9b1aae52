SELECT
    column_name,
    list_position((SELECT list(column_name) FROM (DESCRIBE order_lines)), column_name)::BIGINT AS position,
    CASE column_type WHEN 'BIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'float' ELSE 'other' END AS type_class,
    count(*) AS total_rows,
    count(*) - count(cell) AS null_rows,
    100 * (count(*) - count(cell)) / count(*) AS null_pct,
    count(DISTINCT cell) + (count(cell) < count(*))::BIGINT AS distinct_values
FROM {raw_cells}
GROUP BY column_name, column_type
