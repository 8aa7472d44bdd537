-- uses: shipments, zip_directions
SELECT
    (floor(km / 250) * 250)::INT AS band_km,
    count(*) AS shipments,
    avg(km) AS avg_km,
    coalesce(sum(freight), 0)::DECIMAL(21, 2) AS freight_total,
    avg(delivery_days) AS avg_delivery_days,
    avg(is_late) AS late_rate
FROM (
    SELECT shipments.*, 2 * 6371 * asin(list_distance(origin.direction, destination.direction) / 2) AS km
    FROM shipments
    LEFT JOIN sellers USING (seller_id)
    LEFT JOIN customers USING (customer_id)
    LEFT JOIN zip_directions AS origin ON origin.zip_code_prefix = seller_zip_code_prefix
    LEFT JOIN zip_directions AS destination ON destination.zip_code_prefix = customer_zip_code_prefix
)
GROUP BY ALL
