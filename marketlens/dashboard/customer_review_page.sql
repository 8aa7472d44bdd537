-- uses: facts_by_period
WITH reviewed AS (SELECT * FROM facts_by_period WHERE review_score IS NOT NULL),
buyers AS (SELECT period, customer_unique_id AS buyer, count(*) AS orders_count FROM facts_by_period GROUP BY ALL),
visuals (period, visual, member, numerator, denominator) AS (
    SELECT period, 'score', review_score::VARCHAR, count(*), sum(count(*)) OVER (PARTITION BY period)::BIGINT
    FROM reviewed GROUP BY period, review_score
    UNION ALL
    SELECT period, 'category', main_category, sum(review_score)::BIGINT, count(*)
    FROM reviewed GROUP BY period, main_category
    UNION ALL
    SELECT period, 'repeat', NULL, count(buyer) FILTER (orders_count > 1), count(buyer)
    FROM buyers GROUP BY period
)
SELECT *, numerator / nullif(denominator, 0) AS measure FROM visuals
