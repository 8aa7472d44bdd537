-- uses: declared_columns, split_records
-- One row per field of the records with the right field count, with its problem and its typed value as text.
SELECT
    record_id, file_name, record_no, declared_columns.*,
    fields[position] AS raw_value,
    CASE data_type
        WHEN 'string' THEN true
        WHEN 'int' THEN regexp_full_match(raw_value, '-?[0-9]+')
        WHEN 'timestamp_ntz' THEN
            regexp_full_match(raw_value, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND year(try_cast(raw_value AS TIMESTAMP)) > 0
        ELSE regexp_full_match(raw_value, '-?[0-9]+(\.[0-9]+)?')
    END IS TRUE AS well_formed,
    CASE
        WHEN NOT well_formed THEN NULL
        WHEN data_type = 'int' THEN try_cast(raw_value AS INT)::VARCHAR
        WHEN data_type = 'decimal(10,2)' THEN try_cast(try_cast(raw_value AS DECIMAL(38, 2)) AS DECIMAL(10, 2))::VARCHAR
        WHEN data_type = 'decimal(12,2)' THEN try_cast(try_cast(raw_value AS DECIMAL(38, 2)) AS DECIMAL(12, 2))::VARCHAR
        WHEN data_type = 'decimal(23,20)' THEN
            try_cast(try_cast(raw_value AS DECIMAL(38, 20)) AS DECIMAL(23, 20))::VARCHAR
        ELSE raw_value
    END AS typed_value,
    CASE
        WHEN raw_value IS NULL THEN NULL
        WHEN length(raw_value) > max_length THEN 'too_long'
        WHEN NOT well_formed THEN 'unparsable'
        WHEN typed_value IS NULL THEN 'overflow'
    END AS problem
FROM split_records
JOIN declared_columns USING (table_name)
WHERE len(fields) = field_count
