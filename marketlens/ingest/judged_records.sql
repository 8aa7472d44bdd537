-- uses: split_records, readable_fields
SELECT
    *,
    CASE
        WHEN fields IS NULL THEN 'bad_encoding'
        WHEN typed IS NULL THEN 'bad_shape'
        WHEN has_problem THEN 'bad_type'
        WHEN lacks_value THEN 'missing_required'
    END AS fault
FROM split_records
LEFT JOIN (
    SELECT
        record_id,
        list(typed_value ORDER BY position) AS typed,
        list(typed_value ORDER BY position) FILTER (in_key) AS primary_key,
        count(problem) > 0 AS has_problem,
        bool_or(required AND raw_value IS NULL) AS lacks_value
    FROM readable_fields
    GROUP BY record_id
) USING (record_id)
