-- uses: seller_performance
SELECT row_number() OVER (ORDER BY avg_delay_days DESC NULLS LAST, seller_id)::INT AS position, * EXCLUDE (lat, lng)
FROM seller_performance
WHERE orders_count >= 10
QUALIFY position <= 10
