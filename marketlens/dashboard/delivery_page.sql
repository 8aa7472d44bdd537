-- uses: facts_by_period
SELECT
    period,
    if(grouping(customer_state) = 1, 'total', 'state') AS visual,
    customer_state,
    count(*) FILTER (is_late = 0) AS on_time_orders,
    count(*) FILTER (is_late = 1) AS late_orders,
    count(*) FILTER (is_late IS NULL) AS undelivered_orders,
    avg(1 - is_late) AS on_time_rate,
    avg(is_late) AS late_rate,
    avg(delivery_days) AS avg_delivery_days,
    avg(delivery_delay_days) AS avg_delay_days,
    avg(delivery_delay_days) FILTER (is_late = 1) AS avg_late_delay_days
FROM facts_by_period
GROUP BY period, ROLLUP (customer_state)
