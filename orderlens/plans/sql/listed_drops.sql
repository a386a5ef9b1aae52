-- The columns that cleaning removes by list, with the ground for each.
SELECT drop_group, unnest(names) AS column_name
FROM (VALUES
    ('useless', ['order_zipcode', 'product_description', 'product_image', 'product_status']),
    ('personal', ['customer_email', 'customer_fname', 'customer_lname', 'customer_password', 'customer_street']),
    ('id', [
        'category_id', 'customer_id', 'department_id', 'order_customer_id', 'order_id',
        'order_item_cardprod_id', 'product_card_id', 'product_category_id'
    ]),
    ('late_leak', ['days_for_shipping_real', 'delivery_status', 'shipping_date']),
    ('profit_leak', ['order_item_profit_ratio', 'order_profit_per_order'])
) AS listed (drop_group, names)
