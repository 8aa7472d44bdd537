-- uses: top_sellers, worst_delay_sellers
SELECT 'top_revenue' AS visual, * FROM top_sellers
UNION ALL
SELECT 'worst_delay', * FROM worst_delay_sellers
