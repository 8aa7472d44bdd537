-- uses: merge_order_updates
SELECT
    order_id,
    order_status,
    order_estimated_delivery_date,
    (epoch_us(clock - order_estimated_delivery_date) // 86400000000)::INT AS overdue_days
FROM (SELECT *, (SELECT max(changed_at) FROM order_updates) AS clock FROM merge_order_updates)
WHERE order_delivered_customer_date IS NULL
    AND ifnull(order_status, '') NOT IN ('canceled', 'unavailable')
    AND order_estimated_delivery_date <= clock - INTERVAL 24 HOURS
