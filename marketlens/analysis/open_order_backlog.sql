-- uses: date_dimension
SELECT
    date,
    customer_state,
    count(*) AS open_orders,
    count(*) FILTER (order_estimated_delivery_date::DATE <= date) AS overdue_orders,
    max(date - order_purchase_timestamp::DATE)::INT AS oldest_open_days
FROM marketplace_orders
LEFT JOIN customers USING (customer_id)
JOIN date_dimension
    ON order_purchase_timestamp::DATE <= date AND date < ifnull(order_delivered_customer_date::DATE, 'infinity')
WHERE order_delivered_customer_date IS NOT NULL OR ifnull(order_status, '') NOT IN ('canceled', 'unavailable')
GROUP BY ALL
