-- Every cell of the extract as text, nulls included. A double's negative zero is written as zero.
SELECT column_name, column_type, if(column_type = 'DOUBLE' AND cell = '-0.0', '0.0', cell) AS cell
FROM (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_lines) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
JOIN (DESCRIBE order_lines) USING (column_name)
