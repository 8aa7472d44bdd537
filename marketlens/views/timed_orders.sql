SELECT
    *,
    strftime(order_purchase_timestamp, '%Y-%m') AS order_month,
    (epoch_us(order_delivered_customer_date - order_purchase_timestamp) // 86400000000)::INT AS delivery_days,
    (epoch_us(order_delivered_customer_date - order_estimated_delivery_date) // 86400000000)::INT
        AS delivery_delay_days,
    if(
        order_delivered_customer_date IS NOT NULL,
        (order_delivered_customer_date >= order_estimated_delivery_date + INTERVAL 24 HOURS) IS TRUE,
        NULL
    )::INT AS is_late
FROM marketplace_orders
