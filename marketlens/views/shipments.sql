-- uses: timed_orders
SELECT *
FROM (
    SELECT seller_id, order_id, sum(freight_value) AS freight, min(shipping_limit_date) AS deadline
    FROM order_items
    WHERE seller_id IS NOT NULL
    GROUP BY ALL
)
JOIN timed_orders USING (order_id)
