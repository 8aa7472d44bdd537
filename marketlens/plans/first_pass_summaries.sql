-- uses: monthly_revenue, revenue_by_state, category_performance
SELECT 'month' AS dimension, * RENAME (order_month AS member) FROM monthly_revenue
UNION ALL
SELECT 'state', * FROM revenue_by_state
UNION ALL
SELECT 'category', * FROM category_performance
