WITH lines AS (
    SELECT order_item_id, count(*) AS copies, late_delivery_risk AS late, (benefit_per_order < 0)::BIGINT AS loss
    FROM order_lines
    GROUP BY ALL
)
SELECT
    *,
    if(row_number() OVER (by_late ORDER BY md5('42:' || order_item_id)) <= round(count(*) OVER by_late / 5), 'test', 'train')
        AS late_split,
    if(row_number() OVER (by_loss ORDER BY md5('42:' || order_item_id)) <= round(count(*) OVER by_loss / 5), 'test', 'train')
        AS loss_split
FROM lines
WINDOW by_late AS (PARTITION BY late), by_loss AS (PARTITION BY loss)
