SELECT
    order_purchase_timestamp::DATE AS purchase_date,
    count(DISTINCT order_id) AS orders_count,
    count(*) AS items_count,
    sum(ifnull(price, 0) + ifnull(freight_value, 0))::DECIMAL(21, 2) AS revenue
FROM marketplace_orders
JOIN order_items USING (order_id)
WHERE purchase_date IS NOT NULL
GROUP BY ALL
