WITH baskets AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS orders_count
    FROM (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL)
),
pairs AS (
    SELECT
        a.product_id AS product_a,
        b.product_id AS product_b,
        count(*) AS orders_both,
        a.orders_count AS orders_a,
        b.orders_count AS orders_b
    FROM baskets AS a
    JOIN baskets AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT *, orders_both * (SELECT count(DISTINCT order_id) FROM baskets) / (orders_a * orders_b) AS lift
FROM pairs
WHERE orders_both >= 2
