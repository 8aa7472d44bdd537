SELECT
    table_name,
    file_name,
    count(*) AS records,
    count(*) FILTER (regexp_matches(hex(raw_bytes), '^(..)*[89A-F]')) AS non_ascii_records,
    count(*) FILTER (invalid) AS invalid_records,
    min(record_no) FILTER (invalid) AS first_invalid_record,
    bool_or(record_no = 0 AND hex(raw_bytes) LIKE 'EFBBBF%') AS has_bom
FROM (SELECT *, try(decode(raw_bytes)) IS NULL AS invalid FROM raw_csv_records)
GROUP BY ALL
