"""Spark SQL definitions of the five views, since a catalog can persist only SQL views across sessions.

They match `catalog.build_views`, including rounding and tie-breaking. `{db}` is the database name placeholder.
"""

from __future__ import annotations

from marketlens.functions.delivery import DELIVERED, ESTIMATED, PURCHASED
from marketlens.views.calendar import DAY_NAME_WIDTH, DAY_NAMES
from marketlens.views.catalog import (
    CALENDAR_VIEW,
    FACTS_VIEW,
    LOCATIONS_VIEW,
    REVIEWS_VIEW,
    SELLERS_VIEW,
)
from marketlens.views.orders import FACT_COLUMNS, UNKNOWN_CATEGORY

DELAY_DAYS_SQL = f"extract(DAY FROM {DELIVERED} - {ESTIMATED})"


def _rounded_mean_sql(value: str, precision: int, scale: int) -> str:
    """Return SQL for the mean of `value`, rounded once as in `functions.numbers.rounded_mean`."""
    unit = f"{10 ** -(scale + 1):.{scale + 1}f}"
    divisor = f"CAST(nullif(count({value}), 0) AS DECIMAL(19, 0)) * {unit}"
    return f"CAST((sum({value}) DIV ({divisor})) * {unit} AS DECIMAL({precision}, {scale}))"


ZIP_CENTROIDS_SQL = f"""
SELECT
    geolocation_zip_code_prefix AS zip_code_prefix,
    {_rounded_mean_sql("CAST(geolocation_lat AS DECIMAL(28, 20))", 10, 6)} AS lat,
    {_rounded_mean_sql("CAST(geolocation_lng AS DECIMAL(28, 20))", 10, 6)} AS lng,
    mode(geolocation_city, true) AS city,
    mode(geolocation_state, true) AS state
FROM {{db}}.geolocation
GROUP BY geolocation_zip_code_prefix
"""

LATEST_REVIEWS_SQL = """
SELECT order_id, newest.review_score, newest.review_creation_date
FROM (
    SELECT
        order_id,
        max(struct(review_creation_date IS NULL, review_creation_date, review_answer_timestamp, review_score)) AS newest
    FROM {db}.order_reviews
    GROUP BY order_id
)
"""

ORDER_FACTS_SQL = f"""
SELECT {", ".join(FACT_COLUMNS)}
FROM (
    SELECT
        *,
        date_format(trunc(date({PURCHASED}), 'month'), 'yyyy-MM') AS order_month,
        extract(DAY FROM {DELIVERED} - {PURCHASED}) AS delivery_days,
        {DELAY_DAYS_SQL} AS delivery_delay_days,
        CASE WHEN {DELAY_DAYS_SQL} > 0 THEN 1 WHEN {DELIVERED} IS NOT NULL THEN 0 END AS is_late,
        CAST(zeroifnull(items_price_total) + zeroifnull(freight_total) AS DECIMAL(21, 2)) AS total_order_value
    FROM {{db}}.marketplace_orders
    LEFT JOIN {{db}}.customers USING (customer_id)
    LEFT JOIN (
        SELECT
            order_id, count(*) AS items_count, sum(price) AS items_price_total, sum(freight_value) AS freight_total,
            mode(ifnull(category, '{UNKNOWN_CATEGORY}'), true) AS main_category
        FROM {{db}}.order_items
        LEFT JOIN (
            SELECT product_id, ifnull(product_category_name_english, product_category_name) AS category
            FROM {{db}}.products LEFT JOIN {{db}}.product_category_name_translation USING (product_category_name)
        ) USING (product_id)
        GROUP BY order_id
    ) USING (order_id)
    LEFT JOIN (
        SELECT
            order_id, mode(payment_type, true) AS payment_type,
            max(payment_installments) AS payment_installments_max, sum(payment_value) AS payment_value_total
        FROM {{db}}.order_payments
        GROUP BY order_id
    ) USING (order_id)
    LEFT JOIN {{db}}.{REVIEWS_VIEW} USING (order_id)
)
"""

SELLER_PERFORMANCE_SQL = f"""
SELECT
    seller_id, seller_city, seller_state, lat, lng,
    orders_count, revenue, avg_review_score, avg_delay_days, late_orders_count
FROM (
    SELECT
        seller_id,
        count(DISTINCT order_id) AS orders_count,
        CAST(sum(price + freight_value) AS DECIMAL(21, 2)) AS revenue,
        {_rounded_mean_sql("review_score", 13, 2)} AS avg_review_score,
        {_rounded_mean_sql("late_days", 12, 1)} AS avg_delay_days,
        count(late_days) AS late_orders_count
    FROM {{db}}.order_items
    JOIN (
        SELECT order_id, review_score, if({DELIVERED} > {ESTIMATED}, {DELAY_DAYS_SQL}, NULL) AS late_days
        FROM {{db}}.marketplace_orders LEFT JOIN {{db}}.{REVIEWS_VIEW} USING (order_id)
    ) USING (order_id)
    GROUP BY seller_id
)
JOIN {{db}}.sellers USING (seller_id)
LEFT JOIN {{db}}.{LOCATIONS_VIEW} ON zip_code_prefix = seller_zip_code_prefix
"""

DATE_DIMENSION_SQL = f"""
SELECT
    date, year(date) AS year, month(date) AS month, monthname(date) AS month_name,
    date_format(trunc(date, 'month'), 'yyyy-MM') AS year_month, quarter(date) AS quarter,
    dayofweek(date) - 1 AS day_of_week, rpad(array{DAY_NAMES}[dayofweek(date) - 1], {DAY_NAME_WIDTH}) AS day_name
FROM (SELECT sequence(date(min({PURCHASED})), date(max({PURCHASED}))) AS days FROM {{db}}.marketplace_orders)
LATERAL VIEW explode(days) AS date
"""

# In dependency order: each view follows the views it reads.
VIEW_STATEMENTS = {
    LOCATIONS_VIEW: ZIP_CENTROIDS_SQL,
    REVIEWS_VIEW: LATEST_REVIEWS_SQL,
    FACTS_VIEW: ORDER_FACTS_SQL,
    SELLERS_VIEW: SELLER_PERFORMANCE_SQL,
    CALENDAR_VIEW: DATE_DIMENSION_SQL,
}
