-- uses: order_facts
SELECT
    main_category,
    count(*) FILTER (is_late = 0) AS on_time_orders,
    count(*) FILTER (is_late = 1) AS late_orders,
    avg(review_score) FILTER (is_late = 0) AS on_time_score,
    avg(review_score) FILTER (is_late = 1) AS late_score,
    on_time_score - late_score AS score_gap,
    sqrt(
        var_samp(review_score) FILTER (is_late = 0) / on_time_orders
        + var_samp(review_score) FILTER (is_late = 1) / late_orders
    ) AS gap_std_error
FROM order_facts
WHERE is_late IS NOT NULL AND review_score IS NOT NULL
GROUP BY main_category
