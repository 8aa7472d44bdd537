-- uses: order_facts
WITH buyers AS (
    SELECT
        customer_unique_id,
        count(*) AS orders_count,
        sum(total_order_value)::DECIMAL(21, 2) AS revenue,
        list_sort(list(order_purchase_timestamp::DATE)) AS days
    FROM order_facts
    WHERE customer_unique_id IS NOT NULL AND order_month IS NOT NULL
    GROUP BY ALL
)
SELECT
    customer_unique_id, orders_count, revenue,
    (max(days[-1]) OVER () - days[-1])::INT AS recency_days,
    (days[2] - days[1])::INT AS days_to_second_order,
    (1 + 5 * (rank() OVER (ORDER BY days[-1]) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS revenue_score
FROM buyers
