-- uses: order_facts
SELECT
    count(*) AS orders_count,
    coalesce(sum(total_order_value), 0)::DECIMAL(21, 2) AS revenue,
    avg(1 - is_late) AS on_time_rate,
    avg(review_score) AS avg_review_score,
    min(order_month) AS first_month,
    max(order_month) AS last_month
FROM order_facts
