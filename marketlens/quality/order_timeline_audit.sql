WITH times AS (
    SELECT
        order_id,
        order_status,
        order_purchase_timestamp AS bought,
        order_delivered_customer_date AS arrived,
        order_estimated_delivery_date AS due,
        list_filter([bought, order_approved_at, order_delivered_carrier_date, arrived], lambda t: t IS NOT NULL)
            AS known,
        ifnull(lower(trim(order_status, ' ')), '') = 'delivered' AS says_delivered
    FROM marketplace_orders
)
SELECT *
FROM (
    SELECT
        order_id,
        unnest([
            if(bought IS NULL, 'no_purchase_time', NULL),
            if(known <> list_sort(known), 'out_of_order', NULL),
            if(due::DATE < bought::DATE, 'estimate_before_purchase', NULL),
            if(arrived IS NOT NULL AND due IS NULL, 'delivered_without_estimate', NULL),
            if(says_delivered AND arrived IS NULL, 'status_without_delivery', NULL),
            if(NOT says_delivered AND arrived IS NOT NULL, 'delivery_without_status', NULL)
        ]) AS finding,
        order_status
    FROM times
)
WHERE finding IS NOT NULL
