SELECT column_name, label, lines, lines / (SELECT count(*) FROM order_lines) AS share, place AS position
FROM {ranked_labels}
WHERE NOT is_grouped
