-- uses: timed_orders
SELECT
    order_month,
    payment_type,
    count(*) AS payments_count,
    count(DISTINCT order_id) AS orders_count,
    coalesce(sum(payment_value), 0)::DECIMAL(21, 2) AS paid,
    paid::DOUBLE / nullif(sum(sum(payment_value)) OVER (PARTITION BY order_month), 0) AS paid_share,
    avg(payment_installments) AS avg_installments
FROM order_payments
JOIN timed_orders USING (order_id)
GROUP BY order_month, payment_type
