SELECT column_name, drop_group, total_rows - null_rows AS filled_rows, distinct_values = 1 AS is_constant
FROM {raw_column_profile} JOIN {listed_drops} USING (column_name)
