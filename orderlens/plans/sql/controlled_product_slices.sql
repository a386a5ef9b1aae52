SELECT
    product_name,
    count(*) AS lines,
    count(DISTINCT order_item_product_price) AS distinct_prices,
    sum(loss)::BIGINT AS losses,
    sum(1 - loss)::BIGINT AS non_losses,
    avg(loss) AS loss_rate,
    quantile_cont(benefit_per_order, 0.05) AS p05,
    quantile_cont(benefit_per_order, 0.5) AS p50,
    quantile_cont(benefit_per_order, 0.95) AS p95
FROM {filled_lines}
WHERE order_item_quantity = 1 AND order_item_discount_rate <= 0.05
GROUP BY product_name
