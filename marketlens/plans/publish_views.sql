-- uses: zip_centroids, latest_reviews, order_facts, seller_performance, date_dimension
WITH view_rows (view_name, cells, texts, control) AS (
    SELECT 'v_geolocation', [UNPACK(COLUMNS(*)::VARCHAR)], concat(zip_code_prefix, city, state), lat
    FROM zip_centroids
    UNION ALL
    SELECT 'v_reviews_clean', [UNPACK(COLUMNS(*)::VARCHAR)], order_id, review_score
    FROM latest_reviews
    UNION ALL
    SELECT
        'v_order_facts',
        [UNPACK(COLUMNS(*)::VARCHAR)],
        concat(order_id, UNPACK(COLUMNS('^customer_')), order_status, order_month, main_category, payment_type),
        total_order_value
    FROM order_facts
    UNION ALL
    SELECT
        'v_seller_performance', [UNPACK(COLUMNS(*)::VARCHAR)], concat(UNPACK(COLUMNS('^seller_'))), revenue
    FROM seller_performance
    UNION ALL
    SELECT 'v_date_dim', [UNPACK(COLUMNS(*)::VARCHAR)], concat(month_name, year_month, day_name), day_of_week
    FROM date_dimension
)
SELECT
    view_name,
    unnest(['parquet', 'csv']) AS file_format,
    count(cells) AS row_count,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
    coalesce(sum(length(texts)), 0)::BIGINT AS text_length,
    coalesce(sum(control), 0)::DECIMAL(30, 6) AS control_total
FROM unnest(['v_geolocation', 'v_reviews_clean', 'v_order_facts', 'v_seller_performance', 'v_date_dim'])
    AS names (view_name)
LEFT JOIN view_rows USING (view_name)
GROUP BY view_name
