-- uses: order_facts
SELECT
    main_category,
    count(*) AS orders_count,
    sum(total_order_value)::DECIMAL(21, 2) AS revenue,
    avg(total_order_value::DOUBLE) AS avg_order_value
FROM order_facts
GROUP BY ALL
