-- uses: shipments
SELECT
    seller_id,
    count(*) AS delivered_orders,
    count(*) FILTER (missed) AS missed_handovers,
    count(*) FILTER (is_late = 1) AS late_orders,
    count(*) FILTER (is_late = 1 AND missed) AS late_after_missed,
    count(*) FILTER (is_late = 1 AND NOT missed) AS late_after_kept,
    count(*) FILTER (is_late = 1 AND missed IS NULL) AS late_unknown
FROM (SELECT *, order_delivered_carrier_date > deadline AS missed FROM shipments WHERE is_late IS NOT NULL)
GROUP BY ALL
