-- uses: sold_items, latest_reviews, zip_centroids
SELECT
    seller_id, seller_city, seller_state, lat, lng,
    count(DISTINCT order_id) AS orders_count,
    sum(price + freight_value)::DECIMAL(21, 2) AS revenue,
    ((1000 * sum(review_score) // count(review_score))::BIGINT * 0.001)::DECIMAL(13, 2) AS avg_review_score,
    ((100 * sum(late_days) // count(late_days))::BIGINT * 0.01)::DECIMAL(12, 1) AS avg_delay_days,
    count(late_days) AS late_orders_count
FROM sold_items
LEFT JOIN latest_reviews USING (order_id)
LEFT JOIN zip_centroids ON zip_code_prefix = seller_zip_code_prefix
GROUP BY ALL
