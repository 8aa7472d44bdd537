-- uses: declared_columns, readable_fields, judged_records
SELECT record_id, table_name, column_name, problem, raw_value
FROM readable_fields
WHERE problem IS NOT NULL
UNION ALL
SELECT record_id, table_name, '*', 'field_count', NULL
FROM judged_records
SEMI JOIN declared_columns USING (table_name)
WHERE fault = 'bad_shape'
