SELECT
    column_name,
    count(*) AS rows_read,
    count(DISTINCT if(column_type = 'DOUBLE' AND cell = '-0.0', '0.0', cell)) AS distinct_values,
    sum(length(if(column_type = 'VARCHAR', cell, NULL)))::BIGINT AS total_chars,
    sum(abs(if(column_type = 'VARCHAR', NULL, cell)::DOUBLE)) AS total_abs,
    0::BIGINT AS mismatches
FROM (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM {kept_values}) UNPIVOT (cell FOR column_name IN (COLUMNS(*))))
JOIN (DESCRIBE SELECT * FROM {kept_values}) USING (column_name)
GROUP BY column_name
