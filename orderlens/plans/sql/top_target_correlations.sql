SELECT
    column_a AS target_name,
    row_number() OVER (PARTITION BY column_a ORDER BY abs(r) DESC, column_b) AS position,
    column_b AS column_name,
    r
FROM {correlation_matrix}
WHERE column_a IN ('late', 'loss') AND column_a != column_b AND r IS NOT NULL
QUALIFY position <= 5
