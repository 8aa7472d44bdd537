-- uses: timed_orders, date_dimension
WITH sides (join_name, side, join_key) AS (
    SELECT 'orders_calendar', 'left', order_month FROM timed_orders
    UNION ALL SELECT 'orders_calendar', 'right', year_month FROM date_dimension
    UNION ALL SELECT 'items_payments', 'left', order_id FROM order_items
    UNION ALL SELECT 'items_payments', 'right', order_id FROM order_payments
    UNION ALL SELECT 'orders_reviews', 'left', order_id FROM marketplace_orders
    UNION ALL SELECT 'orders_reviews', 'right', order_id FROM order_reviews
    UNION ALL SELECT 'customers_geolocation', 'left', customer_zip_code_prefix FROM customers
    UNION ALL SELECT 'customers_geolocation', 'right', geolocation_zip_code_prefix FROM geolocation
)
SELECT
    join_name,
    join_key,
    count(*) FILTER (side = 'left') AS left_rows,
    count(*) FILTER (side = 'right') AS right_rows,
    left_rows * right_rows AS joined_rows,
    left_rows * (right_rows - 1) AS extra_rows
FROM sides
WHERE join_key IS NOT NULL
GROUP BY join_name, join_key
HAVING left_rows >= 1 AND right_rows >= 2
