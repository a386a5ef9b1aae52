-- One row with the names of all indicators, group by group and ascending within a group.
SELECT list(name ORDER BY group_no, name) AS names
FROM (SELECT DISTINCT unnest(hot_columns) AS name, unnest(range(9)) AS group_no FROM {clean_order_lines})
