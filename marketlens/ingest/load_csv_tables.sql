-- uses: declared_columns, record_fates
SELECT
    table_name,
    count(fate) AS records,
    count(*) FILTER (fate = 'bad_encoding') AS bad_encoding,
    count(*) FILTER (fate = 'bad_shape') AS bad_shape,
    count(*) FILTER (fate = 'bad_type') AS bad_type,
    count(*) FILTER (fate = 'missing_required') AS missing_required,
    count(*) FILTER (fate = 'duplicate_key') AS duplicate_key,
    count(*) FILTER (fate = 'orphaned') AS orphaned,
    count(*) FILTER (fate = 'loaded') AS loaded
FROM (SELECT DISTINCT table_name FROM declared_columns)
LEFT JOIN record_fates USING (table_name)
GROUP BY ALL
