-- uses: timed_orders
SELECT
    count(*) AS delivered_orders,
    count(*) FILTER (is_late = 1) AS late_by_days,
    count(*) FILTER (is_after = 1) AS late_by_timestamp,
    count(*) FILTER (is_late <> is_after) AS differing_orders,
    avg(1 - is_late) AS on_time_rate_days,
    avg(1 - is_after) AS on_time_rate_timestamp
FROM (
    SELECT is_late, if(order_delivered_customer_date > order_estimated_delivery_date, 1, 0) AS is_after
    FROM timed_orders
    WHERE order_delivered_customer_date IS NOT NULL
)
