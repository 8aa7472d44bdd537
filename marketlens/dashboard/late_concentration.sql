-- uses: seller_performance
SELECT
    row_number() OVER ranking::INT AS position,
    seller_id, orders_count, late_orders_count,
    late_orders_count / all_late AS late_share,
    sum(late_orders_count) OVER ranking / all_late AS running_share
FROM (SELECT *, nullif(sum(late_orders_count) OVER (), 0) AS all_late FROM seller_performance)
WHERE orders_count >= 10
WINDOW ranking AS (ORDER BY late_orders_count DESC, seller_id)
QUALIFY position <= 10
