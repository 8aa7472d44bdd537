-- The data records with their values, which are null if the record is not valid UTF-8.
SELECT
    *,
    list_transform(
        regexp_extract_all(',' || try(decode(raw_bytes)), ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), nullif(field, ''))
    ) AS fields
FROM raw_csv_records
WHERE record_no > 0
