WITH RECURSIVE offers AS (SELECT DISTINCT seller_id, product_id FROM order_items WHERE seller_id IS NOT NULL),
rivals AS (
    SELECT DISTINCT a.seller_id, b.seller_id AS rival
    FROM offers AS a
    JOIN offers AS b ON a.product_id = b.product_id AND a.seller_id <> b.seller_id
),
reach (seller_id, reached) AS (
    SELECT seller_id, seller_id FROM offers
    UNION
    SELECT reach.seller_id, rival FROM reach JOIN rivals ON rivals.seller_id = reached
)
SELECT
    seller_id,
    min(reached) AS group_id,
    count(*) AS group_size,
    (SELECT count(*) FROM rivals WHERE rivals.seller_id = reach.seller_id) AS direct_rivals
FROM reach
GROUP BY seller_id
