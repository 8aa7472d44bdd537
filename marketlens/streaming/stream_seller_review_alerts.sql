SELECT
    seller_id,
    window_start,
    count(*) AS reviews_count,
    count(*) FILTER (review_score <= 2) AS low_reviews,
    avg(review_score) AS avg_review_score
FROM (
    SELECT *, date_trunc('week', review_answer_timestamp)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM order_reviews
    WHERE review_score IS NOT NULL AND review_answer_timestamp IS NOT NULL
)
JOIN (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL) USING (order_id)
GROUP BY seller_id, window_start
HAVING reviews_count >= 5 AND low_reviews >= 0.3 * reviews_count
