-- uses: readable_fields
SELECT record_id, table_name, file_name, record_no, column_name
FROM readable_fields
WHERE required AND raw_value IS NULL
