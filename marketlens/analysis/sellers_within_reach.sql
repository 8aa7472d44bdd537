-- uses: zip_directions
WITH places AS (SELECT * FROM zip_directions WHERE abs(lat) <= 90 AND abs(lng) <= 180),
homes AS (
    SELECT zip_code_prefix, direction AS home, count(*) AS customers_count
    FROM customers JOIN places ON zip_code_prefix = customer_zip_code_prefix
    GROUP BY ALL
),
shops AS (SELECT seller_id, direction AS shop FROM sellers JOIN places ON zip_code_prefix = seller_zip_code_prefix)
SELECT
    zip_code_prefix,
    customers_count,
    count(seller_id) AS sellers_count,
    first(seller_id ORDER BY round(list_distance(home, shop), 13), seller_id) AS nearest_seller_id,
    min(2 * 6371 * asin(list_distance(home, shop) / 2)) AS nearest_km
FROM homes
LEFT JOIN shops ON list_distance(home, shop) <= 2 * sin(100 / 6371 / 2)
GROUP BY ALL
