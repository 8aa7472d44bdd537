"""Incrementally update zip centroids from a stream of geolocation samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlens.sources.folders import new_shared_path
from marketlens.sources.marketplace import Marketplace
from marketlens.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    replay_as_stream,
    start_stream,
)
from marketlens.streaming.sinks import BatchId, LiveTable, hash_bucket
from marketlens.views.locations import (
    PARTIAL_AGG_KEY,
    build_centroids_from_aggregates,
    aggregate_samples,
)

ZIP_PREFIX_COLUMN = "zip_code_prefix"


def get_centroids_table(spark: SparkSession, output_dir: str) -> LiveTable:
    """Return the table of sample count, mean coordinates, city and state per zip prefix."""
    return LiveTable(
        spark,
        f"{output_dir}/zip_centroids",
        [ZIP_PREFIX_COLUMN],
        hash_bucket(ZIP_PREFIX_COLUMN),
    )


def start_centroids_stream(
    geolocation: DataFrame, output_dir: str, config: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that upserts into the zip centroids table.

    The state holds one partial aggregate per prefix and place name spelling. Centroids for the
    prefixes in a batch are recomputed from these aggregates, so earlier samples are never reread.
    """
    aggregates_table = LiveTable(
        geolocation.sparkSession,
        f"{output_dir}/zip_tallies",
        PARTIAL_AGG_KEY,
        hash_bucket(ZIP_PREFIX_COLUMN),
    )
    centroids_table = get_centroids_table(geolocation.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        changed_df = aggregates_table.upsert(batch_df, batch_id)
        centroids_table.upsert(
            build_centroids_from_aggregates(
                aggregates_table.read_matching(changed_df, [ZIP_PREFIX_COLUMN])
            ),
            batch_id,
        )

    checkpoint_dir = f"{output_dir}/checkpoints/zip_centroids"
    return start_stream(
        aggregate_samples(geolocation), "update", process_batch, checkpoint_dir, config
    )


def stream_zip_centroids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay geolocation samples as a stream and return each prefix's mean coordinates and most frequent city."""
    output_dir = output_dir or new_shared_path(spark, "live")
    samples = Marketplace.at(spark, data_dir).geolocation
    stream = replay_as_stream(samples, f"{output_dir}/landing/geolocation")
    start_centroids_stream(stream, output_dir).awaitTermination()
    return get_centroids_table(spark, output_dir).read()
