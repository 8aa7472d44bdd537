-- uses: declared_columns, judged_records
SELECT
    table_name,
    file_name,
    count(record_no) AS records,
    count(fault) AS bad_records,
    min(record_no) FILTER (fault IS NOT NULL) AS first_bad_record,
    bad_records = 0 AS accepted,
    if(accepted, records, 0) AS staged_rows
FROM (SELECT DISTINCT table_name, file_name FROM raw_csv_records SEMI JOIN declared_columns USING (table_name))
LEFT JOIN judged_records USING (table_name, file_name)
GROUP BY table_name, file_name
