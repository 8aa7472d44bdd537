-- Every published row as texts: its key, and its values but for the doubles.
SELECT 'v_geolocation' AS dataset, [zip_code_prefix] AS row_key, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells
FROM ${zip_centroids}
UNION ALL SELECT 'v_reviews_clean', [order_id], [UNPACK(COLUMNS(*)::VARCHAR)] FROM ${latest_reviews}
UNION ALL SELECT 'v_order_facts', [order_id], [UNPACK(COLUMNS(*)::VARCHAR)] FROM ${order_facts}
UNION ALL SELECT 'v_seller_performance', [seller_id], [UNPACK(COLUMNS(*)::VARCHAR)] FROM ${seller_performance}
UNION ALL SELECT 'v_date_dim', [date::VARCHAR], [UNPACK(COLUMNS(*)::VARCHAR)] FROM ${date_dimension}
UNION ALL SELECT 'overview_page', [period, visual, member], [UNPACK(COLUMNS(* EXCLUDE (revenue_share))::VARCHAR)]
FROM ${overview_page}
UNION ALL SELECT 'delivery_page', [period, visual, customer_state], [UNPACK(COLUMNS('_orders$')::VARCHAR)]
FROM ${delivery_page}
UNION ALL SELECT 'customer_review_page', [period, visual, member], [numerator::VARCHAR, denominator::VARCHAR]
FROM ${customer_review_page}
UNION ALL SELECT 'seller_page', [visual, position::VARCHAR], [UNPACK(COLUMNS(*)::VARCHAR)] FROM ${seller_page}
