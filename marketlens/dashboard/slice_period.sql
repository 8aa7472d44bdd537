-- uses: order_facts
SELECT period, order_facts.*
FROM order_facts
JOIN (
    VALUES
        ('2022', TIMESTAMP '2022-01-01', TIMESTAMP '2023-01-01'),
        ('2023-11', TIMESTAMP '2023-11-01', TIMESTAMP '2023-12-01')
) AS periods (period, starts, ends) ON order_purchase_timestamp >= starts AND order_purchase_timestamp < ends
