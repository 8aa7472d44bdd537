-- uses: order_facts, sold_items, zip_centroids
WITH grouped AS (
    SELECT
        {
            'grouping': name,
            'year': if(name LIKE 'year%', year(order_purchase_timestamp)::INT, NULL),
            'order_month': if(name = 'order_month', order_month, NULL),
            'customer_state': if(name LIKE '%customer_state', customer_state, NULL),
            'main_category': if(name = 'main_category', main_category, NULL),
            'payment_type': if(name = 'payment_type', payment_type, NULL),
            'day_of_week': if(name = 'day_of_week', dayofweek(order_purchase_timestamp)::INT, NULL),
            'seller_state': sold_from
        } AS cell,
        *
    FROM (
        SELECT *, NULL AS sold_from, unnest([
            'total', 'year', 'order_month', 'customer_state', 'main_category', 'payment_type', 'year+customer_state',
            'day_of_week'
        ]) AS name
        FROM order_facts
        UNION ALL
        SELECT *, 'seller_state'
        FROM order_facts JOIN (SELECT DISTINCT order_id, seller_state FROM sold_items) USING (order_id)
    )
),
measured AS (
    SELECT cell, MAP {
        'orders_count': count(*),
        'items_sold': coalesce(sum(items_count), 0),
        'revenue': sum(total_order_value),
        'freight': coalesce(sum(freight_total), 0),
        'paid': coalesce(sum(payment_value_total), 0),
        'delivered_orders': count(is_late),
        'on_time_orders': count(*) FILTER (is_late = 0),
        'late_orders': count(*) FILTER (is_late = 1),
        'undelivered_orders': count(*) FILTER (is_late IS NULL),
        'reviewed_orders': count(review_score),
        'avg_order_value': avg(total_order_value::DOUBLE),
        'items_per_order': avg(coalesce(items_count, 0)),
        'freight_share': sum(coalesce(freight_total, 0))::DOUBLE / nullif(sum(total_order_value), 0),
        'on_time_rate': avg(1 - is_late),
        'late_rate': avg(is_late),
        'avg_delivery_days': avg(delivery_days),
        'avg_delay_days': avg(delivery_delay_days),
        'avg_late_delay_days': avg(delivery_delay_days) FILTER (is_late = 1),
        'avg_review_score': avg(review_score)
    } AS measures
    FROM grouped
    GROUP BY cell
    UNION ALL
    SELECT cell, MAP {
        'buyers': count(buyer),
        'repeat_buyers': count(buyer) FILTER (orders_count > 1),
        'repeat_customer_rate': avg((orders_count > 1)::INT) FILTER (buyer IS NOT NULL)
    }
    FROM (SELECT cell, customer_unique_id AS buyer, count(*) AS orders_count FROM grouped GROUP BY ALL)
    GROUP BY cell
    UNION ALL
    SELECT cell, MAP {
        'active_sellers': count(DISTINCT seller_id),
        'mapped_sellers': count(DISTINCT seller_id) FILTER (lat + lng IS NOT NULL),
        'seller_revenue': coalesce(sum(price + freight_value), 0),
        'revenue_per_seller': coalesce(sum(price + freight_value), 0)::DOUBLE / count(DISTINCT seller_id),
        'late_items': count(late_days),
        'seller_delay_days': avg(late_days),
        'seller_review_score': avg(grouped.review_score)
    }
    FROM grouped
    JOIN sold_items USING (order_id)
    LEFT JOIN zip_centroids ON zip_code_prefix = seller_zip_code_prefix
    WHERE name != 'seller_state' OR sold_from IS NOT DISTINCT FROM seller_state
    GROUP BY cell
)
SELECT cell.*, unnest(map_keys(measures)) AS measure, unnest(map_values(measures)) AS value
FROM measured
