-- uses: judged_records
WITH deduplicated AS (
    SELECT
        record_id, table_name, typed,
        CASE
            WHEN fault IS NOT NULL OR primary_key IS NULL THEN fault
            WHEN row_number() OVER same_key > 1 OR count(DISTINCT typed) OVER same_key > 1 THEN 'duplicate_key'
        END AS fault
    FROM judged_records
    WINDOW same_key AS (PARTITION BY table_name, fault, primary_key)
),
parents AS (SELECT table_name AS parent, typed[1] AS id, typed[2] AS customer FROM deduplicated WHERE fault IS NULL),
loaded_orders AS (
    SELECT id
    FROM parents
    WHERE parent = 'marketplace_orders'
        AND (customer IS NULL OR customer IN (SELECT id FROM parents WHERE parent = 'customers'))
)
SELECT
    table_name,
    typed,
    coalesce(fault, if(
        CASE table_name
            WHEN 'marketplace_orders' THEN typed[1] IN (FROM loaded_orders)
            WHEN 'order_payments' THEN typed[1] IN (FROM loaded_orders)
            WHEN 'order_reviews' THEN typed[2] IS NULL OR typed[2] IN (FROM loaded_orders)
            WHEN 'order_items' THEN
                typed[1] IN (FROM loaded_orders)
                AND (typed[3] IS NULL OR typed[3] IN (SELECT id FROM parents WHERE parent = 'products'))
                AND (typed[4] IS NULL OR typed[4] IN (SELECT id FROM parents WHERE parent = 'sellers'))
            ELSE true
        END,
        'loaded',
        'orphaned'
    )) AS fate
FROM deduplicated
