-- uses: order_facts
WITH deliveries AS (
    SELECT
        customer_state,
        is_late,
        -- The most whole days that could come off this order's estimate without making it late.
        ceil(epoch_us(order_estimated_delivery_date - order_delivered_customer_date) / 86400e6)::INT AS slack
    FROM order_facts
    WHERE delivery_delay_days IS NOT NULL
),
ranked AS (
    SELECT *, 100 * count(*) OVER (own ORDER BY slack DESC) // count(*) OVER own AS on_time_percent
    FROM deliveries
    WINDOW own AS (PARTITION BY customer_state)
)
SELECT
    customer_state,
    count(*) AS delivered_orders,
    avg(1 - is_late) AS on_time_rate,
    avg(slack) AS avg_slack_days,
    max(slack) FILTER (on_time_percent >= 90) AS spare_days
FROM ranked
GROUP BY ALL
