WITH span AS (
    SELECT min(order_purchase_timestamp::DATE) AS first_day, max(order_purchase_timestamp::DATE) AS last_day
    FROM marketplace_orders
),
days AS (SELECT first_day + unnest(range(last_day - first_day + 1))::INT AS date FROM span)
SELECT
    date,
    year(date)::INT AS year,
    month(date)::INT AS month,
    strftime(date, '%b') AS month_name,
    strftime(date, '%Y-%m') AS year_month,
    quarter(date)::INT AS quarter,
    dayofweek(date)::INT AS day_of_week,
    rpad(dayname(date), 9, ' ') AS day_name
FROM days
