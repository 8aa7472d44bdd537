-- uses: shipments
SELECT
    order_id,
    seller_id,
    count(delivered_at) AS prior_deliveries,
    count(*) FILTER (is_late = 1) AS prior_late,
    count(*) FILTER (recent) AS recent_deliveries,
    count(*) FILTER (recent AND is_late = 1) AS recent_late,
    max(delivered_at) FILTER (is_late = 1) AS last_late_at
FROM (
    SELECT
        now.order_id,
        now.seller_id,
        past.is_late,
        past.order_delivered_customer_date AS delivered_at,
        delivered_at >= now.order_purchase_timestamp - INTERVAL 90 DAYS AS recent
    FROM shipments AS now
    LEFT JOIN shipments AS past
        ON past.seller_id = now.seller_id
        AND past.order_id <> now.order_id
        AND past.order_delivered_customer_date < now.order_purchase_timestamp
    WHERE now.order_purchase_timestamp IS NOT NULL
)
GROUP BY ALL
