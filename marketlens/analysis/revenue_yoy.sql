-- uses: date_dimension, monthly_revenue
WITH months AS (
    SELECT year, month, year_month, coalesce(orders_count, 0) AS orders_count, coalesce(revenue, 0) AS revenue
    FROM (SELECT DISTINCT year, month, year_month FROM date_dimension)
    LEFT JOIN monthly_revenue ON order_month = year_month
)
SELECT
    now.year_month, now.orders_count, now.revenue,
    earlier.revenue AS prior_year_revenue,
    (now.revenue - earlier.revenue)::DOUBLE / nullif(earlier.revenue, 0) AS yoy_growth
FROM months AS now
LEFT JOIN months AS earlier ON earlier.year = now.year - 1 AND earlier.month = now.month
