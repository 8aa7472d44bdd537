-- uses: record_fates
-- The loaded records stand in for the tables. Columns that the report doesn't need stay untyped.
WITH loaded AS MATERIALIZED (SELECT table_name, typed AS f FROM record_fates WHERE fate = 'loaded'),
marketplace_orders AS (
    SELECT
        f[1] AS order_id, f[2] AS customer_id, f[3] AS order_status, f[4]::TIMESTAMP AS order_purchase_timestamp,
        f[7]::TIMESTAMP AS order_delivered_customer_date, f[8]::TIMESTAMP AS order_estimated_delivery_date
    FROM loaded WHERE table_name = 'marketplace_orders'
),
order_items AS (
    SELECT f[1] AS order_id, f[3] AS product_id, f[6]::DECIMAL(10, 2) AS price, f[7]::DECIMAL(10, 2) AS freight_value
    FROM loaded WHERE table_name = 'order_items'
),
order_payments AS (
    SELECT
        f[1] AS order_id, f[3] AS payment_type, f[4] AS payment_installments, f[5]::DECIMAL(10, 2) AS payment_value
    FROM loaded WHERE table_name = 'order_payments'
),
order_reviews AS (
    SELECT
        f[2] AS order_id, f[3]::INT AS review_score,
        f[6]::TIMESTAMP AS review_creation_date, f[7]::TIMESTAMP AS review_answer_timestamp
    FROM loaded WHERE table_name = 'order_reviews'
)
SELECT
    order_month,
    count(*) AS orders_count,
    coalesce(sum(items_count), 0)::BIGINT AS items_count,
    sum(total_order_value)::DECIMAL(21, 2) AS revenue,
    coalesce(sum(payment_value_total), 0)::DECIMAL(21, 2) AS paid,
    count(is_late) AS delivered_orders,
    count(*) FILTER (is_late = 1) AS late_orders,
    avg(review_score) AS avg_review_score
FROM ${order_facts}
GROUP BY order_month
