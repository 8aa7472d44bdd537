-- uses: order_facts, categorised_items
SELECT
    category,
    coalesce(by_order, 0)::DECIMAL(21, 2) AS main_category_revenue,
    by_item::DECIMAL(21, 2) AS own_item_revenue,
    (main_category_revenue - own_item_revenue)::DECIMAL(21, 2) AS overstated_by
FROM (
    SELECT category, sum(ifnull(price, 0) + ifnull(freight_value, 0)) AS by_item
    FROM categorised_items
    SEMI JOIN marketplace_orders USING (order_id)
    GROUP BY ALL
)
LEFT JOIN (
    SELECT main_category AS category, sum(total_order_value) AS by_order FROM order_facts GROUP BY ALL
) USING (category)
