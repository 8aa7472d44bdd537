WITH durations AS (
    SELECT
        customer_state,
        unnest(['approval', 'handling', 'transit', 'total']) AS stage,
        epoch_us(unnest([
            order_approved_at - order_purchase_timestamp,
            order_delivered_carrier_date - order_approved_at,
            order_delivered_customer_date - order_delivered_carrier_date,
            order_delivered_customer_date - order_purchase_timestamp
        ])) / 3600e6 AS hours
    FROM marketplace_orders
    LEFT JOIN customers USING (customer_id)
),
ranked AS (
    SELECT *, 100 * count(*) OVER (own ORDER BY hours) // count(*) OVER own AS covered_percent
    FROM durations
    WHERE hours >= 0
    WINDOW own AS (PARTITION BY customer_state, stage)
)
SELECT
    customer_state,
    stage,
    count(*) AS orders_count,
    avg(hours) AS mean_hours,
    min(hours) FILTER (covered_percent >= 50) AS p50_hours,
    min(hours) FILTER (covered_percent >= 90) AS p90_hours,
    min(hours) FILTER (covered_percent >= 99) AS p99_hours
FROM ranked
GROUP BY ALL
