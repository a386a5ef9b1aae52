SELECT file_name, outcome, count(*) AS records, min(line_no) AS first_line_no
FROM {ingest_raw_extracts}
GROUP BY file_name, outcome
