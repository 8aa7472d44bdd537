-- uses: order_facts
SELECT *
FROM (SELECT *, unnest(['all', left(order_month, 4), order_month]) AS period FROM order_facts)
WHERE period IS NOT NULL
