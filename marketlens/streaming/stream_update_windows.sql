SELECT
    date_trunc('hour', changed_at) AS window_start,
    order_status,
    count(*) AS updates_count,
    count(*) FILTER (order_delivered_customer_date >= order_estimated_delivery_date + INTERVAL 24 HOURS)
        AS late_deliveries,
    max(epoch_us(sent_at - changed_at) // 1000000) AS max_lag_seconds
FROM (SELECT DISTINCT * FROM order_updates)
WHERE sent_at <= changed_at + INTERVAL 7 DAYS
GROUP BY ALL
