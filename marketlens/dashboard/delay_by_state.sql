-- uses: order_facts
SELECT
    customer_state,
    count(is_late) AS delivered_orders,
    avg(is_late) AS late_rate,
    avg(delivery_days) AS avg_delivery_days,
    avg(delivery_delay_days) AS avg_delay_days,
    avg(delivery_delay_days) FILTER (is_late = 1) AS avg_late_delay_days
FROM order_facts
GROUP BY ALL
