-- uses: categorised_items
SELECT
    order_id,
    count(*) AS items_count,
    sum(price)::DECIMAL(20, 2) AS items_price_total,
    sum(freight_value)::DECIMAL(20, 2) AS freight_total,
    first(category ORDER BY votes DESC, category) AS main_category
FROM (SELECT *, count(*) OVER (PARTITION BY order_id, category) AS votes FROM categorised_items)
GROUP BY ALL
