WITH labels AS (
    SELECT
        column_name || if(is_grouped, '_grouped', '') AS group_column,
        if(is_grouped AND place > 10, 'Other', label) AS label,
        sum(lines)::BIGINT AS lines
    FROM {ranked_labels}
    WHERE column_name NOT IN ('department_name', 'order_state', 'order_country')
    GROUP BY 1, 2
),
chosen AS (SELECT *, row_number() OVER (PARTITION BY group_column ORDER BY lines DESC, label) = 1 AS is_reference FROM labels)
SELECT model, chosen.*, if(is_reference, NULL, group_column || '_' || label) AS feature
FROM chosen
JOIN (VALUES ('profit_loss'), ('late')) AS models (model) ON model = 'late' OR group_column != 'order_region'
