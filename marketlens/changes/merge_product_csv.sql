-- uses: judged_records
WITH winners AS (
    SELECT
        typed[1] AS product_id, typed[2], typed[3]::INT, typed[4]::INT, typed[5]::INT,
        typed[6]::DECIMAL(12, 2), typed[7]::DECIMAL(12, 2), typed[8]::DECIMAL(12, 2), typed[9]::DECIMAL(12, 2)
    FROM judged_records
    WHERE table_name = 'products' AND fault IS NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY typed[1])
)
SELECT *, 'kept' AS merge_action FROM products ANTI JOIN winners USING (product_id)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN products USING (product_id)
UNION ALL
SELECT *, 'unchanged' FROM (FROM winners INTERSECT FROM products)
UNION ALL
SELECT *, 'updated' FROM (FROM winners SEMI JOIN products USING (product_id) EXCEPT FROM products)
