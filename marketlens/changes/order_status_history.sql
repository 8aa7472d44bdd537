WITH starts AS (
    SELECT order_id, order_status, changed_at, update_id
    FROM (FROM marketplace_orders UNION BY NAME FROM order_updates)
    WINDOW states AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, update_id)
    QUALIFY row_number() OVER states = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER states
)
SELECT
    order_id,
    row_number() OVER periods::INT AS version,
    order_status,
    changed_at AS valid_from,
    lead(changed_at) OVER periods AS valid_to,
    version = count(*) OVER (PARTITION BY order_id) AS is_current
FROM starts
WINDOW periods AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, update_id)
