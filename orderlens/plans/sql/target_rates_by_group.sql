WITH charted AS (
    SELECT column_name, label, lines, if(column_name = 'customer_segment', loss_lines, late_lines) AS positives
    FROM {ranked_labels}
    WHERE column_name IN ('shipping_mode', 'market', 'order_region', 'customer_segment')
),
ranked AS (
    SELECT *, positives / lines AS rate, row_number() OVER (PARTITION BY column_name ORDER BY positives / lines DESC, label) AS place
    FROM charted
),
modes AS (
    SELECT 'shipping_mode' AS column_name, *
    FROM (VALUES ('First Class', 1), ('Second Class', 2), ('Same Day', 3), ('Standard Class', 4)) AS listed (label, display_order)
)
SELECT
    column_name,
    label,
    if(column_name = 'customer_segment', 'loss', 'late') AS target_name,
    coalesce(lines, 0) AS lines,
    coalesce(positives, 0) AS positives,
    rate,
    place AS position,
    display_order::BIGINT AS display_order
FROM ranked FULL JOIN modes USING (column_name, label)
