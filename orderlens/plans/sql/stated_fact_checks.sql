WITH measured AS (
    SELECT
        count(*) AS all_rows,
        100 * avg(late) AS late_pct,
        100 * avg(loss) AS loss_pct,
        100 * avg((benefit_per_order = 0)::INT) AS zero_profit_pct,
        strftime(min(order_date)::TIMESTAMP, '%Y%m%d')::DOUBLE AS first_day,
        strftime(max(order_date)::TIMESTAMP, '%Y%m%d')::DOUBLE AS last_day
    FROM {filled_lines}
),
answered AS (
    SELECT
        stated_facts.*,
        CASE measure_name
            WHEN 'rows' THEN all_rows
            WHEN 'duplicate_rows' THEN all_rows - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines))
            WHEN 'late_pct' THEN late_pct
            WHEN 'loss_pct' THEN loss_pct
            WHEN 'zero_profit_pct' THEN zero_profit_pct
            WHEN 'first_day' THEN first_day
            WHEN 'last_day' THEN last_day
            WHEN 'null_rows' THEN null_rows
            WHEN 'null_pct' THEN null_pct
        END AS actual
    FROM stated_facts LEFT JOIN {raw_column_profile} USING (column_name), measured
)
SELECT fact_id, measure_name, column_name, claimed, actual, if(abs(actual - claimed) <= slack, 'PASS', 'DISCREPANCY') AS verdict
FROM answered
