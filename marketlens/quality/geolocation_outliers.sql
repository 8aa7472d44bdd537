WITH samples AS (
    SELECT
        geolocation_zip_code_prefix AS zip_code_prefix, geolocation_lat::DOUBLE AS lat, geolocation_lng::DOUBLE AS lng
    FROM geolocation
    WHERE zip_code_prefix IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
),
flagged AS (
    SELECT
        *,
        abs(lat) > 90 OR abs(lng) > 180 OR cos(50 / 6371) > (
            sin(radians(lat)) * sin(radians(median_lat))
            + cos(radians(lat)) * cos(radians(median_lat)) * cos(radians(lng - median_lng))
        ) AS is_outlier
    FROM samples
    JOIN (
        SELECT zip_code_prefix, median(lat) AS median_lat, median(lng) AS median_lng FROM samples GROUP BY ALL
    ) USING (zip_code_prefix)
)
SELECT
    zip_code_prefix,
    count(*) AS samples,
    median_lat,
    median_lng,
    count(*) FILTER (is_outlier) AS outliers,
    avg(lat) FILTER (NOT is_outlier) AS clean_lat,
    avg(lng) FILTER (NOT is_outlier) AS clean_lng
FROM flagged
GROUP BY ALL
