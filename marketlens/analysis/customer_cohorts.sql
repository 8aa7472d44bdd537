-- uses: order_facts
WITH purchases AS (
    SELECT
        customer_unique_id AS buyer,
        total_order_value,
        min(order_month) OVER own AS cohort_month,
        date_diff('month', min(order_purchase_timestamp) OVER own, order_purchase_timestamp)::INT AS months_since
    FROM order_facts
    WHERE customer_unique_id IS NOT NULL AND order_month IS NOT NULL
    WINDOW own AS (PARTITION BY customer_unique_id)
)
SELECT
    cohort_month, months_since, cohort_size,
    count(DISTINCT buyer) AS active_buyers,
    count(DISTINCT buyer) / cohort_size AS retention,
    count(*) AS orders_count,
    sum(total_order_value)::DECIMAL(21, 2) AS revenue
FROM purchases
JOIN (SELECT cohort_month, count(DISTINCT buyer) AS cohort_size FROM purchases GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
