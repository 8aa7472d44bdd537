-- uses: seller_performance
SELECT row_number() OVER (ORDER BY revenue DESC NULLS LAST, seller_id)::INT AS position, * EXCLUDE (lat, lng)
FROM seller_performance
QUALIFY position <= 10
