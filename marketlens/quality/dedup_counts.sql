-- uses: latest_reviews, zip_centroids
SELECT *
FROM (
    VALUES
        ('order_reviews', (SELECT count(*) FROM order_reviews)),
        ('geolocation', (SELECT count(*) FROM geolocation)),
        ('v_reviews_clean', (SELECT count(*) FROM latest_reviews)),
        ('v_geolocation', (SELECT count(*) FROM zip_centroids))
) AS counts (relation_name, row_count)
