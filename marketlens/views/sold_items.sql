-- uses: timed_orders
SELECT
    *,
    if(order_delivered_customer_date > order_estimated_delivery_date, delivery_delay_days, NULL) AS late_days
FROM order_items
JOIN sellers USING (seller_id)
JOIN timed_orders USING (order_id)
