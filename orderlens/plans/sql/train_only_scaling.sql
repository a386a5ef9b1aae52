WITH numbers AS (
    SELECT
        order_item_id,
        loss_split AS split,
        order_item_product_price AS z_price,
        order_item_quantity AS z_quantity,
        order_item_discount_rate AS z_discount_rate,
        order_month AS z_month,
        order_weekday AS z_weekday
    FROM {filled_lines} JOIN {stratified_split} USING (order_item_id)
)
SELECT
    order_item_id,
    split,
    (COLUMNS('^z_') - avg(if(split = 'train', COLUMNS('^z_'), NULL)) OVER ())
        / coalesce(nullif(stddev_pop(if(split = 'train', COLUMNS('^z_'), NULL)) OVER (), 0), 1)
FROM numbers
