-- uses: timed_orders
WITH used AS (
    SELECT is_late, review_score, lower(nfc_normalize(review_comment_message)) AS message
    FROM order_reviews
    JOIN timed_orders USING (order_id)
    WHERE review_comment_message IS NOT NULL AND is_late IS NOT NULL
)
SELECT
    term,
    count(*) FILTER (is_late = 1) AS late_reviews,
    count(*) FILTER (is_late = 0) AS on_time_reviews,
    avg(is_late) / (SELECT nullif(avg(is_late), 0) FROM used) AS late_lift,
    avg(review_score) AS avg_review_score
FROM (SELECT *, unnest(list_distinct(regexp_extract_all(message, '\p{L}+'))) AS term FROM used)
WHERE length(term) >= 3
GROUP BY term
HAVING count(*) >= 5
