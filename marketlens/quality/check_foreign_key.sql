-- uses: readable_fields
SELECT table_name, column_name, raw_value AS missing_value, count(*) AS records, min(record_id) AS first_record_id
FROM readable_fields AS child
WHERE parent IS NOT NULL AND raw_value IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM readable_fields WHERE table_name = child.parent AND position = 1 AND raw_value = child.raw_value
)
GROUP BY ALL
