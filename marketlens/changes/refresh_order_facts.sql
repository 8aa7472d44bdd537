-- uses: merge_order_updates
WITH marketplace_orders AS (SELECT * EXCLUDE (last_update_id, last_changed_at) FROM merge_order_updates)
SELECT * FROM ${order_facts}
