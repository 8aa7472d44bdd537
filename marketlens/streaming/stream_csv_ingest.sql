-- uses: judged_records
SELECT
    file_name,
    count(*) FILTER (fault IS NULL) AS accepted_rows,
    count(fault) AS rejected_rows,
    coalesce(sum(typed[6]::DECIMAL(10, 2)) FILTER (fault IS NULL), 0)::DECIMAL(21, 2) AS price_total,
    coalesce(sum(typed[7]::DECIMAL(10, 2)) FILTER (fault IS NULL), 0)::DECIMAL(21, 2) AS freight_total
FROM judged_records
WHERE table_name = 'order_items'
GROUP BY ALL
