-- uses: date_dimension, order_facts
WITH sales AS (
    SELECT order_purchase_timestamp::DATE AS date, customer_state, total_order_value AS revenue
    FROM order_facts
    WHERE order_purchase_timestamp IS NOT NULL
),
daily AS (
    SELECT date, customer_state, sum(revenue)::DECIMAL(21, 2) AS revenue
    FROM (
        SELECT * FROM sales
        UNION ALL
        SELECT unnest((SELECT list(date) FROM date_dimension)), customer_state, 0
        FROM (SELECT DISTINCT customer_state FROM sales)
    )
    GROUP BY date, customer_state
),
running AS (
    SELECT
        *,
        sum(revenue) OVER (PARTITION BY customer_state, last_day(date) ORDER BY date)::DECIMAL(21, 2) AS month_to_date,
        sum(revenue) OVER (PARTITION BY customer_state, year(date) ORDER BY date)::DECIMAL(21, 2) AS year_to_date,
        sum(revenue) OVER (
            PARTITION BY customer_state ORDER BY date RANGE INTERVAL 27 DAYS PRECEDING
        )::DECIMAL(21, 2) AS trailing_28_days
    FROM daily
)
SELECT now.*, earlier.year_to_date AS prior_year_to_date
FROM running AS now
LEFT JOIN running AS earlier
    ON earlier.customer_state IS NOT DISTINCT FROM now.customer_state
    AND earlier.date = (now.date - INTERVAL 1 YEAR)::DATE
