SELECT
    strftime(strptime(order_date, '%m/%d/%Y %H:%M'), '%Y-%m') AS order_period,
    shipping_mode,
    count(*) AS lines,
    avg(late_delivery_risk) AS late_rate,
    avg((benefit_per_order < 0)::INT) AS loss_rate,
    round(sum(sales_amount), 2) AS total_sales,
    round(sum(benefit_per_order), 2) AS total_profit
FROM {newest_changes}
GROUP BY ALL
