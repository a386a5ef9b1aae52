WITH changes AS (SELECT DISTINCT *, strptime(order_date, '%m/%d/%Y %H:%M') AS order_time FROM order_line_changes),
seen AS (SELECT list(column_name || '=' || label) AS known FROM {ranked_labels} WHERE NOT is_grouped)
SELECT
    change_id,
    order_item_id,
    strftime(order_time, '%Y-%m-%d %H:%M:%S') AS order_date,
    isodow(order_time) - 1 AS order_weekday,
    coalesce(customer_zipcode::BIGINT::VARCHAR, 'Unknown') AS customer_zipcode,
    coalesce(order_item_discount_rate, (SELECT median(order_item_discount_rate) FROM order_lines))
        AS order_item_discount_rate,
    coalesce(latitude, (SELECT median(latitude) FROM order_lines)) AS latitude,
    ln(1 + sales_amount) AS sales_log,
    sign(benefit_per_order) * ln(1 + abs(benefit_per_order)) AS benefit_signed_log,
    coalesce(list_intersect(top_categories, [coalesce(category_name, 'Unknown')])[1], 'Other') AS category_name_grouped,
    coalesce(list_intersect(top_states, [coalesce(order_state, 'Unknown')])[1], 'Other') AS order_state_grouped,
    coalesce(list_intersect(top_countries, [coalesce(order_country, 'Unknown')])[1], 'Other') AS order_country_grouped,
    6 - len(list_intersect(known, [
        'shipping_mode=' || shipping_mode,
        'market=' || coalesce(market, 'Unknown'),
        'customer_segment=' || coalesce(customer_segment, 'Unknown'),
        'payment_type=' || coalesce(payment_type, 'Unknown'),
        'department_name=' || coalesce(department_name, 'Unknown'),
        'order_region=' || coalesce(order_region, 'Unknown')
    ])) AS unseen_labels,
    late_delivery_risk AS late,
    (benefit_per_order < 0)::BIGINT AS loss
FROM changes, seen, {top_labels}
