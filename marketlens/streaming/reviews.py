"""Streaming jobs that track the latest review per order and alert on sellers with low review scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    date_sub,
    explode,
    lit,
    trunc,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.numbers import ratio
from marketlens.functions.times import day_of, month_key
from marketlens.operators.frames import cached
from marketlens.sources.folders import new_shared_path
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.stored_table import StoredTable
from marketlens.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    fingerprint,
    replay_as_stream,
    start_stream,
    unchanged,
)
from marketlens.streaming.sinks import (
    PARTITION_COLUMN,
    BatchId,
    LiveTable,
    hash_bucket,
    build_partition_filter,
)
from marketlens.views.reviews import is_low_score, latest_review_aggs

WINDOW_WEEKS = 4
ALERT_MIN_REVIEWS = 5
ALERT_LOW_PERCENT = 30

SELLER_WINDOW_KEY = ("window_start", "seller_id")
WINDOW_TOTAL_COLUMNS = ("reviews_count", "low_reviews", "score_sum")


def current_reviews(spark: SparkSession, output_dir: str) -> LiveTable:
    """Return the table holding the latest review per order."""
    return LiveTable(
        spark, f"{output_dir}/current_reviews", ["order_id"], hash_bucket("order_id")
    )


def seller_alerts(spark: SparkSession, output_dir: str) -> LiveTable:
    """Return the table of active alerts, keyed by seller and four-week window."""
    return LiveTable(
        spark,
        f"{output_dir}/seller_alerts",
        SELLER_WINDOW_KEY,
        year("window_start").cast("string"),
    )


def start_latest_reviews_stream(
    reviews: DataFrame, output_dir: str, config: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Stream upserts into `current_reviews`. The state holds the latest review and review count per order."""
    latest_reviews = (
        reviews.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(*latest_review_aggs(), F.count("*").alias("reviews_seen"))
    )
    table = current_reviews(reviews.sparkSession, output_dir)
    return start_stream(
        latest_reviews,
        "update",
        table.upsert,
        f"{output_dir}/checkpoints/current_reviews",
        config,
    )


def start_seller_alerts_stream(
    reviews: DataFrame, items: DataFrame, output_dir: str, config: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that raises and clears alerts in `seller_alerts` as window totals change.

    Totals are kept in a stored table rather than streaming state. This lets each batch be aggregated
    per order before the join to sellers, avoiding fan-out for orders with many reviews and many
    sellers. The order-to-seller mapping is a snapshot of `items` taken when the stream starts.
    """
    order_sellers = _materialize_order_sellers(items, f"{output_dir}/order_sellers")
    totals_table = LiveTable(
        reviews.sparkSession,
        f"{output_dir}/seller_windows",
        SELLER_WINDOW_KEY,
        month_key("window_start"),
    )
    alerts_table = seller_alerts(reviews.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(_sum_by_order_and_week(batch_df)) as weekly_totals:
            with cached(
                _compute_window_increments(weekly_totals, order_sellers)
            ) as increments:
                changed_df = totals_table.upsert(
                    _merge_window_totals(totals_table, increments), batch_id
                )
        alert_updates = changed_df.where(_meets_alert_threshold() | col("was_alarming"))
        mean_score = ratio("score_sum", "reviews_count").alias("avg_review_score")
        columns = (
            "seller_id",
            "window_start",
            "reviews_count",
            "low_reviews",
            mean_score,
        )
        alerts_table.upsert(
            alert_updates.select(*columns), batch_id, keep=_meets_alert_threshold()
        )

    valid_reviews = reviews.select(
        "order_id", "review_score", "review_answer_timestamp"
    ).dropna()
    return start_stream(
        valid_reviews,
        "append",
        process_batch,
        f"{output_dir}/checkpoints/seller_alerts",
        config,
    )


def _materialize_order_sellers(items: DataFrame, path: str) -> DataFrame:
    """Store distinct order-seller pairs, partitioned by order hash bucket so each batch can prune partitions."""
    pairs = _select_order_sellers(items)
    table = StoredTable(items.sparkSession, path, partition_by=PARTITION_COLUMN)
    if table.progress().get("items") != (checksum := fingerprint(pairs)):
        table.replace(
            pairs.distinct().withColumn(PARTITION_COLUMN, hash_bucket("order_id")),
            {"items": checksum},
        )
    return table.read()


def _select_order_sellers(items: DataFrame) -> DataFrame:
    return items.select("order_id", "seller_id").dropna()


def _sum_by_order_and_week(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy(
        "order_id", trunc(day_of("review_answer_timestamp"), "week").alias("monday")
    ).agg(
        F.count("*").alias("reviews_count"),
        count_if(is_low_score()).alias("low_reviews"),
        F.sum("review_score").alias("score_sum"),
    )


def _compute_window_increments(
    weekly_totals: DataFrame, order_sellers: DataFrame
) -> DataFrame:
    """Sum weekly totals per seller into every sliding window containing that week. Windows start on Mondays."""
    sellers = order_sellers.where(
        build_partition_filter(weekly_totals, hash_bucket("order_id"))
    )
    window_starts = array(
        *(date_sub("monday", 7 * week_offset) for week_offset in range(WINDOW_WEEKS))
    )
    return _sum_by_seller_window(
        weekly_totals.join(sellers, "order_id").withColumn(
            "window_start", explode(window_starts)
        )
    )


def _merge_window_totals(totals_table: LiveTable, increments: DataFrame) -> DataFrame:
    """Return updated totals for the affected windows, with each one's previous alert status in `was_alarming`."""
    batch_totals = increments.withColumn("was_alarming", lit(False))
    if not totals_table.exists():
        return batch_totals
    previous_totals = totals_table.read_matching(batch_totals, SELLER_WINDOW_KEY)
    combined_df = batch_totals.unionByName(
        previous_totals.withColumn("was_alarming", _meets_alert_threshold())
    )
    return _sum_by_seller_window(
        combined_df, bool_or("was_alarming").alias("was_alarming")
    )


def _sum_by_seller_window(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    return df.groupBy(*SELLER_WINDOW_KEY).agg(
        *(F.sum(name).alias(name) for name in WINDOW_TOTAL_COLUMNS), *extra_aggs
    )


def _meets_alert_threshold() -> Column:
    count = col("reviews_count")
    return (count >= ALERT_MIN_REVIEWS) & (
        col("low_reviews") * 100 >= count * ALERT_LOW_PERCENT
    )


def stream_latest_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay reviews as a stream and return the latest review per order."""
    output_dir = output_dir or new_shared_path(spark, "live")
    reviews = Marketplace.at(spark, data_dir).reviews
    stream = replay_as_stream(reviews, f"{output_dir}/landing/reviews")
    start_latest_reviews_stream(stream, output_dir).awaitTermination()
    return current_reviews(spark, output_dir).read()


def stream_seller_review_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay reviews as a stream and alert on sellers with a high share of low scores in a four-week window."""
    output_dir = output_dir or new_shared_path(spark, "live")
    market = Marketplace.at(spark, data_dir)
    items = unchanged(
        _select_order_sellers(market.items), f"{output_dir}/landing/starting_items"
    )
    stream = replay_as_stream(market.reviews, f"{output_dir}/landing/reviews")
    start_seller_alerts_stream(stream, items, output_dir).awaitTermination()
    return seller_alerts(spark, output_dir).read()
