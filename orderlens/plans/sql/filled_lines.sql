-- The kept columns with gaps filled and the order time parsed, followed by date parts and targets.
WITH parsed AS (SELECT *, strptime(order_date, '%m/%d/%Y %H:%M') AS order_time FROM order_lines)
SELECT
    order_item_id,
    coalesce(payment_type, 'Unknown') AS payment_type,
    scheduled_days,
    benefit_per_order,
    late_delivery_risk,
    coalesce(category_name, 'Unknown') AS category_name,
    coalesce(customer_city, 'Unknown') AS customer_city,
    coalesce(customer_country, 'Unknown') AS customer_country,
    coalesce(customer_segment, 'Unknown') AS customer_segment,
    coalesce(customer_state, 'Unknown') AS customer_state,
    coalesce(customer_zipcode::BIGINT::VARCHAR, 'Unknown') AS customer_zipcode,
    coalesce(department_name, 'Unknown') AS department_name,
    coalesce(latitude, (SELECT median(latitude) FROM order_lines)) AS latitude,
    coalesce(longitude, (SELECT median(longitude) FROM order_lines)) AS longitude,
    coalesce(market, 'Unknown') AS market,
    coalesce(order_city, 'Unknown') AS order_city,
    coalesce(order_country, 'Unknown') AS order_country,
    strftime(order_time, '%Y-%m-%d %H:%M:%S') AS order_date,
    coalesce(order_item_discount, (SELECT median(order_item_discount) FROM order_lines)) AS order_item_discount,
    coalesce(order_item_discount_rate, (SELECT median(order_item_discount_rate) FROM order_lines))
        AS order_item_discount_rate,
    order_item_product_price,
    order_item_quantity,
    sales_amount,
    order_item_total,
    coalesce(order_region, 'Unknown') AS order_region,
    coalesce(order_state, 'Unknown') AS order_state,
    coalesce(order_status, 'Unknown') AS order_status,
    coalesce(product_name, 'Unknown') AS product_name,
    shipping_mode,
    year(order_time) AS order_year,
    month(order_time) AS order_month,
    isodow(order_time) - 1 AS order_weekday,
    late_delivery_risk AS late,
    (benefit_per_order < 0)::BIGINT AS loss
FROM parsed
