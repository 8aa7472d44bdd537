-- uses: sold_items
SELECT
    seller_id,
    row_number() OVER ranking AS position,
    revenue,
    sum(revenue) OVER ranking::DECIMAL(21, 2) AS running_revenue,
    running_revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS running_share,
    position / count(*) OVER () AS seller_share
FROM (SELECT seller_id, coalesce(sum(price + freight_value), 0)::DECIMAL(21, 2) AS revenue FROM sold_items GROUP BY ALL)
WINDOW ranking AS (ORDER BY revenue DESC, seller_id)
