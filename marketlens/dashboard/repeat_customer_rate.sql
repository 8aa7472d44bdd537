SELECT
    count(*) AS buyers,
    count(*) FILTER (orders_count > 1) AS repeat_buyers,
    avg((orders_count > 1)::INT) AS repeat_customer_rate
FROM (
    SELECT count(*) AS orders_count
    FROM marketplace_orders
    JOIN customers USING (customer_id)
    GROUP BY customer_unique_id
)
