-- uses: merge_order_updates
WITH earlier AS (SELECT dataset, row_key, cells AS was FROM ${dashboard_rows}),
later AS (
    WITH marketplace_orders AS (SELECT * EXCLUDE (last_update_id, last_changed_at) FROM merge_order_updates)
    SELECT dataset, row_key, cells AS became FROM ${dashboard_rows}
)
SELECT
    dataset,
    count(was) AS rows_before,
    count(became) AS rows_after,
    count(became) FILTER (was IS NULL) AS added,
    count(was) FILTER (became IS NULL) AS removed,
    count(was) FILTER (became IS NOT NULL AND was IS DISTINCT FROM became) AS changed,
    count(was) FILTER (was IS NOT DISTINCT FROM became) AS unchanged
FROM unnest([
    'v_geolocation', 'v_reviews_clean', 'v_order_facts', 'v_seller_performance', 'v_date_dim',
    'overview_page', 'delivery_page', 'customer_review_page', 'seller_page'
]) AS names (dataset)
LEFT JOIN (
    SELECT dataset, any_value(was) AS was, any_value(became) AS became
    FROM (FROM earlier UNION ALL BY NAME FROM later)
    GROUP BY dataset, row_key
) USING (dataset)
GROUP BY dataset
