WITH sizes AS (
    SELECT 'raw' AS scope, copies FROM (SELECT *, count(*) AS copies FROM order_lines GROUP BY ALL)
    UNION ALL
    SELECT 'cleaned', copies FROM (SELECT *, count(*) AS copies FROM {kept_values} GROUP BY ALL)
)
SELECT
    scope,
    sum(copies)::BIGINT AS total_rows,
    count(*) AS distinct_rows,
    sum(copies - 1)::BIGINT AS duplicate_rows,
    max(copies) AS largest_group
FROM sizes
GROUP BY scope
