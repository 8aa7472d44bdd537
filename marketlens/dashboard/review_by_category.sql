-- uses: order_facts
SELECT main_category, count(*) AS reviewed_orders, avg(review_score) AS avg_review_score
FROM order_facts
WHERE review_score IS NOT NULL
GROUP BY ALL
