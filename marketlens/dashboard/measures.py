"""Evaluate named dashboard measures for any combination of slicers and groupings.

Filters propagate through the model as they do in a dashboard. Buyer and seller measures are derived
from the filtered orders. Under a seller dimension, each order with an item from a matching seller
is counted once and in full, while seller measures cover only that seller's items.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    dayofweek,
    explode,
    expr,
    lit,
    quarter,
    struct,
    when,
    year,
)

from marketlens.dashboard.customers import BUYER, buyer_measures
from marketlens.dashboard.totals import (
    RATIOS,
    get_required_columns,
    rollup_measures,
    compute_subtotals,
)
from marketlens.functions.columns import unpivot_columns, is_one_of
from marketlens.functions.delivery import (
    DELIVERED,
    ESTIMATED,
    PURCHASED,
    is_after_estimate,
    delay_days,
    is_late,
)
from marketlens.functions.numbers import ratio, total
from marketlens.functions.times import day_of, month_key
from marketlens.operators.frames import prepare_lookup, materialize, union_by_name
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.schemas import ORDERS, TIME
from marketlens.views.locations import with_coordinates, build_zip_coordinates
from marketlens.views.orders import build_order_facts, get_required_joins
from marketlens.views.sellers import build_shipments

CALENDAR_DIMENSIONS = ("year", "quarter", "order_month", "purchase_date", "day_of_week")
ORDER_DIMENSIONS = (*CALENDAR_DIMENSIONS, "order_status", "is_late")
JOINED_DIMENSIONS = ("customer_state", "main_category", "payment_type", "review_score")
SELLER_DIMENSIONS = ("seller_id", "seller_state")
DIMENSIONS = ORDER_DIMENSIONS + JOINED_DIMENSIONS + SELLER_DIMENSIONS

ORDER_MEASURES = (
    "orders_count",
    "items_sold",
    "revenue",
    "freight",
    "paid",
    "delivered_orders",
    "on_time_orders",
    "late_orders",
    "undelivered_orders",
    "reviewed_orders",
    *RATIOS,
)
BUYER_MEASURES = ("buyers", "repeat_buyers", "repeat_customer_rate")
SELLER_MEASURES = (
    "active_sellers",
    "mapped_sellers",
    "seller_revenue",
    "revenue_per_seller",
    "late_items",
    "seller_delay_days",
    "seller_review_score",
)
MEASURES = ORDER_MEASURES + BUYER_MEASURES + SELLER_MEASURES

DEFAULT_GROUPINGS = (
    "total",
    "year",
    "order_month",
    "customer_state",
    "main_category",
    "payment_type",
    "year+customer_state",
    "day_of_week",
    "seller_state",
)


def evaluate_measures(
    market: Marketplace,
    groupings: Sequence[Sequence[str]] = ((),),
    slicers: Mapping[str, Collection] | None = None,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Return one row per grouping set, group and measure, with the result in `value`.

    Each grouping set lists dimensions; the empty set is the grand total. `slicers` maps a dimension
    to the values to keep, where None matches null. The `grouping` column labels each row's grouping
    set, such as 'year+customer_state', and dimensions outside that set are null. Seller measures
    are omitted for groups with no sales by a known seller.
    """
    slicers = slicers or {}
    dimensions = list(
        dict.fromkeys(dimension for grouping in groupings for dimension in grouping)
    )
    unknown_names = ({*dimensions, *slicers} - set(DIMENSIONS)) | (
        set(measures) - set(MEASURES)
    )
    if unknown_names:
        raise ValueError(
            f"Unknown dimensions or measures: {', '.join(sorted(unknown_names))}"
        )
    order_measure_names, buyer_measure_names, seller_measure_names = (
        [name for name in measures if name in measure_group]
        for measure_group in (ORDER_MEASURES, BUYER_MEASURES, SELLER_MEASURES)
    )
    seller_groupings = [
        grouping for grouping in groupings if set(grouping) & set(SELLER_DIMENSIONS)
    ]
    order_groupings = [
        grouping for grouping in groupings if grouping not in seller_groupings
    ]

    facts = build_filtered_facts(
        market, slicers, {*dimensions, *_get_required_columns(measures)}
    )
    if (
        sum(
            map(
                bool,
                (
                    order_measure_names,
                    buyer_measure_names,
                    seller_measure_names,
                    seller_groupings,
                ),
            )
        )
        > 1
    ):
        facts = materialize(facts)
    sellers = (
        _apply_slicers(market.sellers, slicers, SELLER_DIMENSIONS)
        if seller_measure_names or seller_groupings
        else None
    )

    def build_sales(grouping_sets: Sequence[Sequence[str]]) -> DataFrame:
        shipments = build_shipments(market.replacing({ORDERS.name: facts})).join(
            sellers, "seller_id"
        )
        return shipments.withColumn(
            "group", _explode_groupings(grouping_sets, dimensions)
        )

    def aggregate_orders(
        grain: Sequence[str], measure_names: Sequence[str]
    ) -> DataFrame:
        totals = []
        if order_groupings:
            subtotals = compute_subtotals(
                facts,
                [*grain, *(name for name in dimensions if name in facts.columns)],
                measure_names,
            )
            totals.append(
                subtotals.withColumn(
                    "group", _explode_groupings(order_groupings, dimensions)
                ).drop(*dimensions)
            )
        if seller_groupings:
            group_orders = (
                build_sales(seller_groupings).select("group", "order_id").distinct()
            )
            totals.append(
                compute_subtotals(
                    group_orders.join(facts, "order_id"),
                    [*grain, "group"],
                    measure_names,
                )
            )
        return union_by_name(totals)

    results = []
    if order_measure_names:
        results.append(
            _aggregate_and_unpivot(
                aggregate_orders([], order_measure_names),
                dict(zip(order_measure_names, rollup_measures(order_measure_names))),
                order_measure_names,
            )
        )
    if buyer_measure_names:
        buyers = (
            aggregate_orders([BUYER], ["orders_count"])
            .groupBy("group", BUYER)
            .agg(*rollup_measures(["orders_count"]))
        )
        results.append(
            _aggregate_and_unpivot(buyers, buyer_measures(), buyer_measure_names)
        )
    if seller_measure_names:
        results.append(
            _aggregate_and_unpivot(
                _seller_totals(build_sales(groupings), market),
                _seller_measures(),
                seller_measure_names,
            )
        )
    return union_by_name(results)


def build_filtered_facts(
    market: Marketplace, slicers: Mapping[str, Collection], columns: Collection[str]
) -> DataFrame:
    """Return `order_id` and the requested fact and calendar columns for orders matching the slicers.

    Orders are filtered first, so only their items, payments and reviews are aggregated.
    """
    calendar_columns = {
        "year": year(PURCHASED),
        "quarter": quarter(PURCHASED),
        "order_month": month_key(PURCHASED),
        "purchase_date": day_of(PURCHASED),
        "day_of_week": dayofweek(PURCHASED) - 1,
    }
    if set(slicers) - set(JOINED_DIMENSIONS):
        orders = market.orders.where(_purchase_range_predicate(slicers)).withColumns(
            {**calendar_columns, "is_late": is_late()}
        )
        orders = _apply_slicers(orders, slicers, ORDER_DIMENSIONS).select(
            ORDERS.columns
        )
        if set(slicers) & set(SELLER_DIMENSIONS):
            seller_items = market.items.join(
                _apply_slicers(market.sellers, slicers, SELLER_DIMENSIONS),
                "seller_id",
                "left_semi",
            )
            orders = orders.join(seller_items, "order_id", "left_semi")
        market = market.only_for(orders)
    facts = _apply_slicers(
        build_order_facts(market, get_required_joins({*columns, *slicers})),
        slicers,
        JOINED_DIMENSIONS,
    )
    facts = facts.withColumns(calendar_columns)
    return facts.select(
        "order_id", *(name for name in facts.columns if name in columns)
    )


def _apply_slicers(
    df: DataFrame, slicers: Mapping[str, Collection], dimensions: Collection[str]
) -> DataFrame:
    return reduce(
        DataFrame.where,
        (is_one_of(name, slicers[name]) for name in dimensions if name in slicers),
        df,
    )


def _purchase_range_predicate(slicers: Mapping[str, Collection]) -> Column:
    """Convert calendar slicers to a purchase timestamp range, since Parquet predicate pushdown needs the raw column."""
    predicates = [lit(True)]
    for name, unit in (
        ("year", "YEAR"),
        ("order_month", "MONTH"),
        ("purchase_date", "DAY"),
    ):
        if slicers.get(name) and None not in slicers[name]:
            first, last = (
                lit(str(bound_fn(slicers[name]))).try_cast(TIME)
                for bound_fn in (min, max)
            )
            predicates += [
                col(PURCHASED) >= first,
                col(PURCHASED) < last + expr(f"INTERVAL 1 {unit}"),
            ]
    return reduce(operator.and_, predicates)


def _get_required_columns(measures: Sequence[str]) -> set[str]:
    columns = get_required_columns(
        [name for name in measures if name in ORDER_MEASURES]
    )
    for required_columns, dependent_measures in (
        ({BUYER}, BUYER_MEASURES),
        ({DELIVERED, ESTIMATED}, SELLER_MEASURES),
        ({"review_score"}, ["seller_review_score"]),
    ):
        columns |= (
            required_columns if set(measures) & set(dependent_measures) else set()
        )
    return columns


def _explode_groupings(
    groupings: Sequence[Sequence[str]], dimensions: Sequence[str]
) -> Column:
    """Return a generator expression that explodes each row into one group key per distinct grouping set."""

    def build_group_key(grouping: Sequence[str]) -> Column:
        fields = (
            (col(name) if name in grouping else lit(None)).alias(name)
            for name in dimensions
        )
        return struct(lit("+".join(grouping) or "total").alias("grouping"), *fields)

    return explode(array(*map(build_group_key, dict.fromkeys(map(tuple, groupings)))))


def _aggregate_and_unpivot(
    df: DataFrame, aggregates: Mapping[str, Column], measure_names: Sequence[str]
) -> DataFrame:
    wide_df = df.groupBy("group").agg(
        *(aggregates[name].cast("double").alias(name) for name in measure_names)
    )
    return wide_df.select(
        "group.*",
        unpivot_columns(
            {name: col(name) for name in measure_names}, "measure", "value"
        ),
    )


def _seller_totals(sales: DataFrame, market: Marketplace) -> DataFrame:
    """Aggregate sales by group and seller, using the seller scorecard's item weighting and lateness rules."""
    item_count = col("items")
    score = (
        col("review_score")
        if "review_score" in sales.columns
        else lit(None).cast("int")
    )
    totals = sales.groupBy("group", "seller_id", "seller_zip_code_prefix").agg(
        F.sum("revenue").alias("revenue"),
        F.sum(when(is_after_estimate(), item_count)).alias("late_items"),
        F.sum(when(is_after_estimate(), item_count * delay_days())).alias("late_days"),
        F.sum(when(score.isNotNull(), item_count)).alias("reviewed_items"),
        F.sum(item_count * score).alias("score_sum"),
    )
    return with_coordinates(
        totals, "seller", prepare_lookup(build_zip_coordinates(market.geolocation))
    )


def _seller_measures() -> dict[str, Column]:
    return {
        "active_sellers": count("*"),
        "mapped_sellers": count_if(
            col("seller_lat").isNotNull() & col("seller_lng").isNotNull()
        ),
        "seller_revenue": total("revenue"),
        "revenue_per_seller": ratio(total("revenue"), count("*")),
        "late_items": total("late_items"),
        "seller_delay_days": ratio(F.sum("late_days"), F.sum("late_items")),
        "seller_review_score": ratio(F.sum("score_sum"), F.sum("reviewed_items")),
    }


def dashboard_measures(
    spark: SparkSession,
    data_dir: str,
    groupings: Sequence[str] = DEFAULT_GROUPINGS,
    slicers: Mapping[str, Collection] | None = None,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Evaluate the named measures with slicers applied, for groupings such as 'total' or 'year+customer_state'."""
    grouping_sets = [
        () if grouping == "total" else grouping.split("+") for grouping in groupings
    ]
    return evaluate_measures(
        Marketplace.at(spark, data_dir), grouping_sets, slicers, measures
    )
