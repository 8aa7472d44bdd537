-- uses: order_facts
SELECT is_late, count(*) AS orders_count, count(review_score) AS reviewed_orders, avg(review_score) AS avg_review_score
FROM order_facts
GROUP BY ALL
