WITH classes AS (
    SELECT target_name, class_value, count(*) AS lines, count(*) FILTER (benefit_per_order = 0) AS zero_profit_lines
    FROM {filled_lines} UNPIVOT (class_value FOR target_name IN (late, loss))
    GROUP BY ALL
)
SELECT
    target_name,
    class_value::BIGINT AS class_value,
    coalesce(lines, 0) AS lines,
    100 * coalesce(lines, 0) / (SELECT count(*) FROM order_lines) AS pct,
    coalesce(zero_profit_lines, 0) AS zero_profit_lines
FROM (VALUES ('late', 0), ('late', 1), ('loss', 0), ('loss', 1)) AS wanted (target_name, class_value)
LEFT JOIN classes USING (target_name, class_value)
