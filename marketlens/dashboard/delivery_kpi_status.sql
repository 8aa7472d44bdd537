-- uses: order_facts
-- The bounds are the two true rates from which the observed one lies 1.96 standard errors away.
WITH rates AS (
    SELECT order_month, customer_state, count(*) AS n, avg(1 - is_late) AS p, 1.96 ** 2 AS z2
    FROM order_facts
    WHERE is_late IS NOT NULL
    GROUP BY order_month, customer_state
)
SELECT
    order_month,
    customer_state,
    n AS delivered_orders,
    p AS on_time_rate,
    (2 * n * p + z2 - sqrt(z2 * (z2 + 4 * n * p * (1 - p)))) / (2 * (n + z2)) AS lowest_likely_rate,
    (2 * n * p + z2 + sqrt(z2 * (z2 + 4 * n * p * (1 - p)))) / (2 * (n + z2)) AS highest_likely_rate,
    CASE WHEN highest_likely_rate < 0.9 THEN 'red' WHEN p < 0.9 THEN 'amber' ELSE 'green' END AS status
FROM rates
