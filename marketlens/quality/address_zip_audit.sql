-- uses: zip_centroids
WITH parties (party, party_id, zip_code_prefix, own_city, own_state) AS (
    SELECT 'customer', * EXCLUDE (customer_unique_id) FROM customers
    UNION ALL
    SELECT 'seller', * FROM sellers
)
SELECT
    party,
    party_id,
    CASE
        WHEN parties.zip_code_prefix IS NULL THEN 'no_zip'
        WHEN zip_centroids.zip_code_prefix IS NULL THEN 'unknown_zip'
        WHEN trim(lower(strip_accents(own_state)), ' ') <> trim(lower(strip_accents(state)), ' ') THEN 'other_state'
        WHEN trim(lower(strip_accents(own_city)), ' ') <> trim(lower(strip_accents(city)), ' ') THEN 'other_city'
    END AS finding,
    zip_code_prefix,
    city AS zip_city,
    state AS zip_state
FROM parties
LEFT JOIN zip_centroids USING (zip_code_prefix)
WHERE finding IS NOT NULL
