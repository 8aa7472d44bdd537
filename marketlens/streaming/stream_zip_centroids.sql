-- uses: zip_centroids
SELECT zip_code_prefix, count(*) AS samples, lat, lng, city, state
FROM zip_centroids
JOIN geolocation ON geolocation_zip_code_prefix IS NOT DISTINCT FROM zip_code_prefix
GROUP BY ALL
