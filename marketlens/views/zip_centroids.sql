WITH samples AS (
    SELECT
        geolocation_zip_code_prefix AS zip_code_prefix,
        -- In units of the 20th decimal place, so that the means can be rounded with whole numbers.
        replace(geolocation_lat::VARCHAR, '.', '')::HUGEINT AS lat,
        replace(geolocation_lng::VARCHAR, '.', '')::HUGEINT AS lng,
        geolocation_city AS city,
        geolocation_state AS state,
        count(geolocation_city) OVER (PARTITION BY geolocation_zip_code_prefix, geolocation_city) AS city_votes,
        count(geolocation_state) OVER (PARTITION BY geolocation_zip_code_prefix, geolocation_state) AS state_votes
    FROM geolocation
)
SELECT
    zip_code_prefix,
    ((sum(lat) // count(lat) // 10000000000000)::BIGINT * 0.0000001)::DECIMAL(10, 6) AS lat,
    ((sum(lng) // count(lng) // 10000000000000)::BIGINT * 0.0000001)::DECIMAL(10, 6) AS lng,
    first(city ORDER BY city_votes DESC, city) AS city,
    first(state ORDER BY state_votes DESC, state) AS state
FROM samples
GROUP BY ALL
