-- uses: order_facts
SELECT review_score, count(*) AS orders_count, count(*) / sum(count(*)) OVER () AS share
FROM order_facts
WHERE review_score IS NOT NULL
GROUP BY review_score
