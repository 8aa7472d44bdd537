-- uses: facts_by_period
WITH shown AS (
    SELECT
        period,
        total_order_value,
        unnest(['total', 'state', 'category']) AS visual,
        unnest([NULL, customer_state, main_category]) AS member
    FROM facts_by_period
),
summed AS (
    SELECT period, visual, member, count(*) AS orders_count, sum(total_order_value)::DECIMAL(21, 2) AS revenue
    FROM shown
    GROUP BY ALL
)
SELECT
    period, visual, member,
    row_number() OVER (PARTITION BY period, visual ORDER BY revenue DESC, member NULLS LAST)::INT AS position,
    orders_count,
    revenue,
    revenue::DOUBLE / nullif(sum(revenue) FILTER (visual = 'total') OVER (PARTITION BY period), 0) AS revenue_share
FROM summed
QUALIFY visual <> 'category' OR position <= 10
