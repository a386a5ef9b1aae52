WITH measures AS (
    SELECT * FROM {focus_values}
    UNION ALL SELECT 'sales_log', ln(1 + sales_amount) FROM order_lines
    UNION ALL SELECT 'benefit_signed_log', sign(benefit_per_order) * ln(1 + abs(benefit_per_order)) FROM order_lines
),
ranges AS (
    SELECT column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM measures
    GROUP BY column_name
),
counts AS (
    SELECT column_name, least(floor(((x - lo) * 40) / (hi - lo)), 39)::BIGINT AS bin, count(*) AS lines
    FROM measures JOIN ranges USING (column_name)
    GROUP BY ALL
)
SELECT
    column_name,
    bin,
    lo + bin * (hi - lo) / 40 AS bin_low,
    lo + (bin + 1) * (hi - lo) / 40 AS bin_high,
    coalesce(lines, 0) AS lines
FROM (SELECT *, unnest(range(40)) AS bin FROM ranges) LEFT JOIN counts USING (column_name, bin)
