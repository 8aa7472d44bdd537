-- uses: order_facts, categorised_items, seller_performance
WITH valued AS (
    SELECT
        *,
        (ifnull(price, 0) + ifnull(freight_value, 0))::DECIMAL(21, 2) AS item_value,
        if(total_order_value = 0, 1, sign(total_order_value) * item_value * 100)::HUGEINT AS weight
    FROM categorised_items JOIN order_facts USING (order_id)
),
running AS (
    SELECT
        *,
        (payment_value_total * 100)::HUGEINT * sum(weight) OVER (own ORDER BY order_item_id) AS scaled,
        sum(weight) OVER own AS whole,
        scaled // whole - (scaled % whole < 0)::INT AS cents_so_far
    FROM valued
    WINDOW own AS (PARTITION BY order_id)
)
SELECT
    order_id, order_item_id, product_id, seller_id, customer_id,
    order_purchase_timestamp::DATE AS purchase_date, dayofweek(purchase_date)::INT AS day_of_week,
    customer_state, category, seller_state, lat, lng, item_value,
    ((cents_so_far - lag(cents_so_far, 1, 0) OVER (PARTITION BY order_id ORDER BY order_item_id))::BIGINT * 0.01)
        ::DECIMAL(21, 2) AS paid,
    is_late, review_score
FROM running
LEFT JOIN seller_performance USING (seller_id)
