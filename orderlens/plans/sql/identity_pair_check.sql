WITH compared AS (
    SELECT
        unnest([
            'benefit_per_order', 'sales_per_customer', 'order_item_product_price',
            'customer_id', 'category_id', 'product_card_id'
        ]) AS left_column,
        unnest([
            'order_profit_per_order', 'order_item_total', 'product_price',
            'order_customer_id', 'product_category_id', 'order_item_cardprod_id'
        ]) AS right_column,
        unnest([
            list_count([benefit_per_order, order_profit_per_order]),
            list_count([sales_per_customer, order_item_total]),
            list_count([order_item_product_price, product_price]),
            list_count([customer_id, order_customer_id]),
            list_count([category_id, product_category_id]),
            list_count([product_card_id, order_item_cardprod_id])
        ]) AS filled_sides,
        unnest([
            benefit_per_order - order_profit_per_order,
            sales_per_customer - order_item_total,
            order_item_product_price - product_price,
            customer_id - order_customer_id,
            category_id - product_category_id,
            product_card_id - order_item_cardprod_id
        ]) AS gap
    FROM order_lines
)
SELECT
    left_column,
    right_column,
    count(*) FILTER (filled_sides = 1) AS null_mismatches,
    count(*) FILTER (filled_sides = 1 OR abs(gap) > 1e-9) AS differing_rows,
    coalesce(max(abs(gap)), 0) AS max_gap,
    differing_rows = 0 AS identical
FROM compared
GROUP BY left_column, right_column
