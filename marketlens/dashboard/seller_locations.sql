-- uses: seller_performance
SELECT lat, lng, count(*) AS sellers_count, sum(revenue)::DECIMAL(21, 2) AS revenue
FROM seller_performance
WHERE lat IS NOT NULL AND lng IS NOT NULL
GROUP BY lat, lng
