-- Each distinct record decoded from Latin-1, beside the declared column names and types.
SELECT
    record_id, file_name, line_no, names, kinds,
    array_to_string(list_transform(regexp_extract_all(hex(payload), '..'), lambda byte: chr(('0x' || byte)::INT)), '') AS body
FROM
    (SELECT DISTINCT * FROM extract_records),
    (SELECT list(column_name) AS names, list(column_type) AS kinds FROM (DESCRIBE order_lines))
