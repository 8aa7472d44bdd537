-- uses: order_facts
SELECT
    order_id,
    order_status,
    total_order_value AS order_value,
    ifnull(payment_value_total, 0)::DECIMAL(21, 2) AS paid,
    (paid - order_value)::DECIMAL(21, 2) AS difference,
    CASE
        WHEN order_id NOT IN (SELECT order_id FROM order_payments) THEN 'no_payment'
        WHEN items_count IS NULL THEN 'no_items'
        WHEN difference > 0 THEN 'overpaid'
        ELSE 'underpaid'
    END AS finding
FROM order_facts
WHERE difference <> 0
