-- uses: timed_orders, item_rollup, payment_rollup, latest_reviews
SELECT
    order_id, customer_id, customer_unique_id, customer_city, customer_state, customer_zip_code_prefix,
    order_status, order_purchase_timestamp, order_month, order_delivered_customer_date, order_estimated_delivery_date,
    delivery_days, delivery_delay_days, is_late,
    items_count, main_category, items_price_total, freight_total,
    (ifnull(items_price_total, 0) + ifnull(freight_total, 0))::DECIMAL(21, 2) AS total_order_value,
    payment_rollup.* EXCLUDE (order_id),
    review_score
FROM timed_orders
LEFT JOIN customers USING (customer_id)
LEFT JOIN item_rollup USING (order_id)
LEFT JOIN payment_rollup USING (order_id)
LEFT JOIN latest_reviews USING (order_id)
