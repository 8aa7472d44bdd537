-- uses: readable_fields
WITH keys AS (
    SELECT
        record_id,
        table_name,
        max(typed_value) FILTER (position = 1) AS key_text,
        (max(typed_value) FILTER (position = 2))::INT AS key_number,
        bool_or(typed_value IS NULL) AS has_null
    FROM readable_fields
    WHERE in_key
    GROUP BY ALL
)
SELECT
    table_name, key_text, key_number,
    if(has_null, 'null', 'repeated') AS problem,
    count(*) AS records,
    min(record_id) AS first_record_id
FROM keys
GROUP BY table_name, key_text, key_number, has_null
HAVING has_null OR count(*) > 1
