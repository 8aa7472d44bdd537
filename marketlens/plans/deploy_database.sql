-- uses: merge_order_updates
SELECT 'deployed' AS phase, * EXCLUDE (file_format) FROM ${publish_views} WHERE file_format = 'csv'
UNION ALL (
    WITH marketplace_orders AS (SELECT * EXCLUDE (last_update_id, last_changed_at) FROM merge_order_updates)
    SELECT 'updated', * EXCLUDE (file_format) FROM ${publish_views} WHERE file_format = 'csv'
)
