-- uses: timed_orders
SELECT
    CASE is_late WHEN 0 THEN 'on_time' WHEN 1 THEN 'late' ELSE 'undelivered' END AS outcome,
    count(*) AS orders_count,
    nullif(count(is_late), 0) / (SELECT count(is_late) FROM timed_orders) AS delivered_share
FROM timed_orders
GROUP BY is_late
