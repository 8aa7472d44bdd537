-- uses: timed_orders
SELECT
    order_month,
    coalesce(sum(amount), 0)::DECIMAL(21, 2) AS order_revenue,
    coalesce(sum(amount) FILTER (fate = 'no_seller'), 0)::DECIMAL(21, 2) AS no_seller_amount,
    coalesce(sum(amount) FILTER (fate = 'incomplete'), 0)::DECIMAL(21, 2) AS incomplete_amount,
    coalesce(sum(amount) FILTER (fate = 'counted'), 0)::DECIMAL(21, 2) AS seller_revenue,
    count(*) FILTER (fate <> 'counted') AS unmatched_items
FROM timed_orders
LEFT JOIN (
    SELECT
        order_id,
        ifnull(price, 0) + ifnull(freight_value, 0) AS amount,
        CASE
            WHEN sellers.seller_id IS NULL THEN 'no_seller'
            WHEN price + freight_value IS NULL THEN 'incomplete'
            ELSE 'counted'
        END AS fate
    FROM order_items
    LEFT JOIN sellers USING (seller_id)
) USING (order_id)
GROUP BY ALL
