-- uses: judged_records
WITH given (table_name, stored_key) AS (
    SELECT 'customers', [customer_id] FROM customers
    UNION ALL SELECT 'sellers', [seller_id] FROM sellers
    UNION ALL SELECT 'product_category_name_translation', [product_category_name] FROM product_category_name_translation
    UNION ALL SELECT 'products', [product_id] FROM products
    UNION ALL SELECT 'geolocation', NULL FROM geolocation
    UNION ALL SELECT 'marketplace_orders', [order_id] FROM marketplace_orders
    UNION ALL SELECT 'order_items', [order_id, order_item_id::VARCHAR] FROM order_items
    UNION ALL SELECT 'order_payments', [order_id, payment_sequential::VARCHAR] FROM order_payments
    UNION ALL SELECT 'order_reviews', NULL FROM order_reviews
),
keyed AS (
    SELECT
        records.table_name, typed,
        CASE
            WHEN fault IS NOT NULL THEN 'invalid'
            WHEN stored_key IS NOT NULL THEN 'existing_key'
            WHEN primary_key IS NULL THEN NULL
            WHEN row_number() OVER same_key > 1 OR count(DISTINCT typed) OVER same_key > 1 THEN 'duplicate_key'
        END AS fault
    FROM judged_records AS records
    LEFT JOIN given ON given.table_name = records.table_name AND stored_key = primary_key
    WINDOW same_key AS (PARTITION BY records.table_name, fault, primary_key)
),
parents AS (
    SELECT table_name AS parent, stored_key[1] AS id, NULL AS customer FROM given
    UNION ALL SELECT table_name, typed[1], typed[2] FROM keyed WHERE fault IS NULL
),
stored_orders AS (
    SELECT id
    FROM parents
    WHERE parent = 'marketplace_orders'
        AND (customer IS NULL OR customer IN (SELECT id FROM parents WHERE parent = 'customers'))
),
fates AS (
    SELECT
        table_name,
        coalesce(fault, if(
            CASE
                WHEN table_name IN ('marketplace_orders', 'order_payments') THEN typed[1] IN (FROM stored_orders)
                WHEN table_name = 'order_reviews' THEN typed[2] IS NULL OR typed[2] IN (FROM stored_orders)
                WHEN table_name = 'order_items' THEN
                    typed[1] IN (FROM stored_orders)
                    AND (typed[3] IS NULL OR typed[3] IN (SELECT id FROM parents WHERE parent = 'products'))
                    AND (typed[4] IS NULL OR typed[4] IN (SELECT id FROM parents WHERE parent = 'sellers'))
                ELSE true
            END,
            'appended',
            'orphaned'
        )) AS fate
    FROM keyed
    UNION ALL SELECT table_name, 'given' FROM given
)
SELECT
    table_name,
    count(*) FILTER (fate = 'given') AS rows_before,
    count(*) FILTER (fate != 'given') AS records,
    count(*) FILTER (fate = 'invalid') AS invalid,
    count(*) FILTER (fate = 'existing_key') AS existing_key,
    count(*) FILTER (fate = 'duplicate_key') AS duplicate_key,
    count(*) FILTER (fate = 'orphaned') AS orphaned,
    count(*) FILTER (fate = 'appended') AS appended,
    rows_before + appended AS rows_after
FROM (SELECT DISTINCT table_name FROM declared_columns)
LEFT JOIN fates USING (table_name)
GROUP BY table_name
