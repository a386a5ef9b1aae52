WITH files AS (
    SELECT
        file_name, names,
        count(*) FILTER (line_no > 1) AS records,
        coalesce(string_split(nullif(first(body ORDER BY record_id) FILTER (line_no = 1), ''), ','), []) AS named
    FROM {record_texts}
    GROUP BY ALL
)
SELECT
    file_name,
    records,
    len(named) AS named_columns,
    list_sort(list_filter(names, lambda name: NOT list_contains(named, name))) AS missing_columns,
    list_sort(list_distinct(list_filter(named, lambda name: NOT list_contains(names, name)))) AS unexpected_columns,
    list_sort(list_distinct(list_filter(named, lambda name, place: list_position(named, name) < place))) AS repeated_columns,
    named = names AS exact_match,
    list_has_all(named, names) AS passes_strict,
    list_has_all(named || dropped || ['sales_per_customer', 'product_price'], names) AS passes_lenient
FROM files, (SELECT list(column_name) AS dropped FROM {listed_drops})
