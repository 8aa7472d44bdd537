"""Revenue trends and payment mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, datediff, lag, when, year

from marketlens.dashboard.totals import summarise
from marketlens.functions.delivery import PURCHASED
from marketlens.functions.numbers import MONEY, money, money_total, or_zero, ratio
from marketlens.functions.times import day_of, month_key, month_start
from marketlens.operators.series import fill_missing_days
from marketlens.sources.marketplace import Marketplace
from marketlens.views.calendar import build_date_dimension, get_purchase_date_range
from marketlens.views.orders import FactJoin, build_order_facts

TRAILING_DAYS = 28


def compare_with_prior_year(facts: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Compute year-over-year revenue growth per calendar month, including months with no orders.

    The date dimension is reduced to monthly grain before the join to avoid fan-out.
    """
    months = date_dim.select("year", "month", "year_month").distinct()
    monthly_totals = summarise(facts, ["order_month"], ("orders_count", "revenue"))
    prior_revenue = col("prior_year_revenue")
    return (
        months.join(
            monthly_totals.withColumnRenamed("order_month", "year_month"),
            "year_month",
            "left",
        )
        .withColumns(
            {"orders_count": or_zero("orders_count"), "revenue": money("revenue")}
        )
        .withColumn(
            "prior_year_revenue",
            lag("revenue").over(Window.partitionBy("month").orderBy("year")),
        )
        .withColumn("yoy_growth", ratio(col("revenue") - prior_revenue, prior_revenue))
        .drop("year", "month")
    )


def daily_state_revenue(market: Marketplace) -> DataFrame:
    """Return revenue per customer state and purchase `date`, for days on which the state has orders."""
    dated_orders = build_order_facts(market, FactJoin.CUSTOMER | FactJoin.VALUE).dropna(
        subset=PURCHASED
    )
    return summarise(
        dated_orders.withColumn("date", day_of(PURCHASED)),
        ["customer_state", "date"],
        ["revenue"],
    )


def compute_cumulative_revenue(market: Marketplace) -> DataFrame:
    """Compute daily, month-to-date, year-to-date and trailing 28-day revenue per state and calendar day.

    `prior_year_to_date` is the year-to-date total on the same date a year earlier, with February 29
    mapped to February 28. Windows run over daily totals, so the date range bounds their size.
    """
    daily_revenue = fill_missing_days(
        daily_state_revenue(market),
        "customer_state",
        "revenue",
        *get_purchase_date_range(market.orders),
    )
    state_window = Window.partitionBy("customer_state").orderBy("date")
    windows = {
        "month_to_date": Window.partitionBy(
            "customer_state", month_start("date")
        ).orderBy("date"),
        "year_to_date": Window.partitionBy("customer_state", year("date")).orderBy(
            "date"
        ),
        "trailing_28_days": state_window.rowsBetween(1 - TRAILING_DAYS, 0),
    }
    spans_leap_day = datediff("date", add_months("date", -12)) == 366
    prior_ytd = when(
        spans_leap_day, lag("year_to_date", 366).over(state_window)
    ).otherwise(lag("year_to_date", 365).over(state_window))
    totals = {
        name: F.sum("revenue").over(window).cast(MONEY)
        for name, window in windows.items()
    }
    return daily_revenue.withColumns(totals).withColumn("prior_year_to_date", prior_ytd)


def summarise_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate payment and order counts, amount, share and mean installments by purchase month and payment type."""
    order_payments = payments.groupBy("order_id", "payment_type").agg(
        count("*").alias("payments"),
        F.sum("payment_value").alias("paid"),
        F.sum("payment_installments").alias("installments"),
        count("payment_installments").alias("with_installments"),
    )
    return (
        order_payments.join(orders, "order_id")
        .groupBy(month_key(PURCHASED).alias("order_month"), "payment_type")
        .agg(
            F.sum("payments").alias("payments_count"),
            count("*").alias("orders_count"),
            money_total("paid").alias("paid"),
            ratio(F.sum("installments"), F.sum("with_installments")).alias(
                "avg_installments"
            ),
        )
        .select(
            "order_month",
            "payment_type",
            "payments_count",
            "orders_count",
            "paid",
            ratio("paid", F.sum("paid").over(Window.partitionBy("order_month"))).alias(
                "paid_share"
            ),
            "avg_installments",
        )
    )


def revenue_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each calendar month's revenue with the same month a year earlier."""
    market = Marketplace.at(spark, data_dir)
    return compare_with_prior_year(
        build_order_facts(market, FactJoin.VALUE), build_date_dimension(market.orders)
    )


def revenue_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily, month-to-date, year-to-date, trailing and prior-year revenue per customer state."""
    return compute_cumulative_revenue(Marketplace.at(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly payment amounts, shares and installments by payment type."""
    market = Marketplace.at(spark, data_dir)
    return summarise_payments(market.orders, market.payments)
