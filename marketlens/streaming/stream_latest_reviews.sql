-- uses: latest_reviews
SELECT *
FROM latest_reviews
JOIN (SELECT order_id, count(*) AS reviews_seen FROM order_reviews GROUP BY ALL) USING (order_id)
