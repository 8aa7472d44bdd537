-- uses: sold_items
SELECT
    seller_id,
    count(DISTINCT order_id) AS orders_count,
    ((100 * sum(delivery_delay_days) // count(delivery_delay_days))::BIGINT * 0.01)::DECIMAL(12, 1)
        AS signed_delay_days,
    ((100 * sum(late_days) // count(late_days))::BIGINT * 0.01)::DECIMAL(12, 1) AS late_delay_days,
    late_delay_days IS NOT NULL AND signed_delay_days < 0 AS lateness_hidden
FROM sold_items
GROUP BY seller_id
