WITH candidates (candidate, keys) AS (
    SELECT 'order_reviews.review_id', list([review_id]) FROM order_reviews
    UNION ALL SELECT 'order_reviews.order_id', list([order_id]) FROM order_reviews
    UNION ALL SELECT 'order_reviews.review_id+order_id', list([review_id, order_id]) FROM order_reviews
    UNION ALL SELECT 'customers.customer_unique_id', list([customer_unique_id]) FROM customers
    UNION ALL SELECT 'marketplace_orders.customer_id', list([customer_id]) FROM marketplace_orders
    UNION ALL SELECT 'order_items.order_id', list([order_id]) FROM order_items
    UNION ALL SELECT 'order_items.order_id+order_item_id', list([order_id, order_item_id::VARCHAR]) FROM order_items
    UNION ALL SELECT 'order_payments.order_id', list([order_id]) FROM order_payments
    UNION ALL SELECT 'geolocation.geolocation_zip_code_prefix', list([geolocation_zip_code_prefix]) FROM geolocation
),
counted AS (
    SELECT candidate, list_count(key) = len(key) AS complete, count(*) AS sharing
    FROM (SELECT candidate, unnest(keys) AS key FROM candidates)
    GROUP BY candidate, key
)
SELECT
    candidate,
    coalesce(sum(sharing), 0)::BIGINT AS row_count,
    coalesce(sum(sharing) FILTER (NOT complete), 0)::BIGINT AS null_rows,
    count(*) FILTER (complete) AS distinct_keys,
    count(*) FILTER (complete AND sharing > 1) AS repeated_keys,
    coalesce(max(sharing) FILTER (complete), 0) AS max_rows_per_key,
    row_count = distinct_keys AS is_key
FROM (SELECT candidate FROM candidates)
LEFT JOIN counted USING (candidate)
GROUP BY candidate
