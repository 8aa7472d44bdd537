-- uses: zip_centroids
-- Each centroid as a unit vector. Two vectors a chord c apart are 2 * 6371 * asin(c / 2) km apart.
SELECT
    *,
    [cos(radians(lat)) * cos(radians(lng)), cos(radians(lat)) * sin(radians(lng)), sin(radians(lat))] AS direction
FROM zip_centroids
WHERE lat IS NOT NULL AND lng IS NOT NULL
