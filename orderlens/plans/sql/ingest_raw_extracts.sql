WITH split AS (
    SELECT
        *,
        bool_or(line_no = 1 AND body = array_to_string(names, ',')) OVER (PARTITION BY file_name) AS has_header,
        regexp_full_match(body || ',', '(("([^"]|"")*"|[^",][^,]*|),){53}') AS is_whole,
        list_transform(
            regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        ) AS fields
    FROM {record_texts}
),
named AS (SELECT *, map(names, list_resize(fields, 53)) AS given FROM split WHERE line_no > 1),
inspected AS (
    SELECT
        *,
        CASE
            WHEN has_header IS NOT TRUE THEN 'header'
            WHEN is_whole IS NOT TRUE THEN 'fields'
            WHEN list_bool_or(list_transform(fields, lambda field, place: CASE kinds[place]
                WHEN 'BIGINT' THEN field IS NOT NULL
                    AND (NOT regexp_full_match(field, '[-+]?\d+') OR try_cast(field AS BIGINT) IS NULL)
                WHEN 'DOUBLE' THEN NOT regexp_full_match(field, '[-+]?(\d+\.?\d*|\.\d+)')
            END)) THEN 'number'
            WHEN list_count([
                given['order_item_id'], given['order_date'], given['sales_amount'],
                given['benefit_per_order'], given['order_item_quantity'], given['late_delivery_risk']
            ]) < 6 THEN 'missing'
            WHEN NOT regexp_full_match(given['order_date'], '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
                OR try_strptime(given['order_date'], '%m/%d/%Y %H:%M') IS NULL THEN 'date'
            WHEN try_cast(given['customer_zipcode'] AS DOUBLE) % 1 != 0 THEN 'zipcode'
            WHEN try_cast(given['sales_amount'] AS DOUBLE) < 0 THEN 'sales'
            WHEN try_cast(given['late_delivery_risk'] AS BIGINT) NOT IN (0, 1) THEN 'target'
            ELSE 'accepted'
        END AS outcome
    FROM named
)
SELECT
    record_id, file_name, line_no, outcome,
    kept['order_item_id']::BIGINT AS order_item_id,
    strftime(strptime(kept['order_date'], '%m/%d/%Y %H:%M'), '%Y-%m-%d %H:%M:%S') AS order_date,
    kept['product_name'] AS product_name,
    kept['order_city'] AS order_city,
    kept['order_country'] AS order_country,
    kept['shipping_mode'] AS shipping_mode,
    kept['order_item_quantity']::BIGINT AS order_item_quantity,
    kept['order_item_discount_rate']::DOUBLE AS order_item_discount_rate,
    kept['sales_amount']::DOUBLE AS sales_amount,
    kept['benefit_per_order']::DOUBLE AS benefit_per_order,
    kept['late_delivery_risk']::BIGINT AS late_delivery_risk
FROM (SELECT *, if(outcome = 'accepted', given, NULL) AS kept FROM inspected)
