WITH before AS (
    SELECT DISTINCT order_item_id, column_name, was
    FROM order_lines UNPIVOT (was FOR column_name IN (sales_amount, benefit_per_order, order_item_quantity))
),
after AS (
    SELECT order_item_id, column_name, became
    FROM {newest_changes} UNPIVOT (became FOR column_name IN (sales_amount, benefit_per_order, order_item_quantity))
)
SELECT
    column_name,
    count(was - became) AS compared_lines,
    count(*) - count(became) AS only_old,
    count(*) - count(was) AS only_new,
    count(*) FILTER (was != became) AS differing_lines,
    coalesce(max(abs(was - became)), 0) AS max_gap,
    count(became) FILTER (was < 0) AS negative_old,
    count(was) FILTER (became < 0) AS negative_new,
    differing_lines = 0 AS preserved
FROM before FULL JOIN after USING (order_item_id, column_name)
GROUP BY column_name
