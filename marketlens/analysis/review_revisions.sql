WITH revised AS (
    SELECT
        list(
            review_score
            ORDER BY review_creation_date NULLS LAST, review_answer_timestamp NULLS FIRST, review_score NULLS FIRST
        ) AS scores,
        count(DISTINCT review_id) = 1 AND bool_and(review_id IS NOT NULL) AS same_id
    FROM order_reviews
    WHERE order_id IS NOT NULL
    GROUP BY order_id
    HAVING count(*) > 1
)
SELECT
    scores[1] AS first_score,
    scores[-1] AS kept_score,
    count(*) AS orders_count,
    sum(len(scores) - 1)::BIGINT AS dropped_reviews,
    count(*) FILTER (same_id) AS same_id_orders
FROM revised
GROUP BY ALL
