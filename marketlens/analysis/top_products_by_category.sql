-- uses: categorised_items
SELECT
    category,
    row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id)::INT AS position,
    product_id, units, orders_count, revenue,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY category), 0) AS category_share
FROM (
    SELECT
        category,
        product_id,
        count(*) AS units,
        count(DISTINCT order_id) AS orders_count,
        sum(ifnull(price, 0) + ifnull(freight_value, 0))::DECIMAL(21, 2) AS revenue
    FROM categorised_items
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 5
