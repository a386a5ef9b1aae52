WITH labels AS (SELECT *, NOT is_grouped OR place <= 10 AS kept FROM {ranked_labels})
SELECT
    column_name,
    if(is_grouped, 'top10', 'all') AS method,
    count(*) AS distinct_labels,
    count(DISTINCT if(kept, label, 'Other')) AS levels,
    list(label ORDER BY place) FILTER (kept) AS kept_labels,
    (sum(lines) FILTER (kept))::BIGINT AS covered_lines,
    100 * sum(lines) FILTER (kept) / sum(lines) AS coverage_pct,
    is_grouped AND count(*) > 10 AND bool_or(label = 'Other') AS other_collision
FROM labels
GROUP BY column_name, is_grouped
