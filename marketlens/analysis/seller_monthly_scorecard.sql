-- uses: shipments, latest_reviews
SELECT
    seller_id,
    order_month,
    count(*) AS orders_count,
    count(is_late) AS delivered_orders,
    count(*) FILTER (is_late = 1) AS late_orders,
    avg(is_late) AS late_rate,
    sum(sum(is_late)) OVER recent / nullif(sum(count(is_late)) OVER recent, 0) AS late_rate_3m,
    avg(review_score) AS avg_review_score
FROM shipments
LEFT JOIN latest_reviews USING (order_id)
WHERE order_month IS NOT NULL
GROUP BY seller_id, order_month
WINDOW recent AS (PARTITION BY seller_id ORDER BY (order_month || '-01')::DATE RANGE INTERVAL 2 MONTHS PRECEDING)
