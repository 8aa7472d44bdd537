SELECT
    order_id,
    first(payment_type ORDER BY votes DESC, payment_type) AS payment_type,
    max(payment_installments) AS payment_installments_max,
    sum(payment_value)::DECIMAL(20, 2) AS payment_value_total
FROM (SELECT *, count(payment_type) OVER (PARTITION BY order_id, payment_type) AS votes FROM order_payments)
GROUP BY order_id
