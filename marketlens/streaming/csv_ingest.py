"""Exactly-once streaming ingestion of CSV files from a landing directory."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.numbers import money_total
from marketlens.ingest.records import (
    validate_records,
    filter_by_tables,
    get_rejected_records,
    to_typed_rows,
)
from marketlens.operators.frames import cached
from marketlens.session import run_concurrently
from marketlens.sources.csv_files import read_lines, records_from_lines, write_csv_files
from marketlens.sources.folders import Folder, new_shared_path
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.schemas import ITEMS, Table
from marketlens.sources.stored_table import StoredTable
from marketlens.streaming.runner import (
    AVAILABLE_NOW,
    MAX_FILE_AGE,
    REPLAY_BATCHES,
    Pace,
    land_new_rows,
    start_stream,
)
from marketlens.streaming.sinks import BatchId, append_idempotent


def ingested(
    spark: SparkSession, output_dir: str, table: Table
) -> tuple[StoredTable, StoredTable]:
    """Return the typed table of accepted rows and the quarantine table of rejected records."""
    return tuple(
        StoredTable(spark, f"{output_dir}/{table.name}_{suffix}")
        for suffix in ("ingested", "quarantine")
    )


def start_csv_ingest_stream(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    table: Table = ITEMS,
    config: Pace = AVAILABLE_NOW,
    skip: Collection[str] = (),
) -> StreamingQuery:
    """Append records from a table's new CSV files to the `ingested` tables. Files must arrive by atomic rename.

    An invalid file fails the stream before its batch writes anything. To continue with the other files,
    restart with the file URI from the error message in `skip`. Resubmit the corrected file under a new name.
    """
    sinks = ingested(spark, output_dir, table)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(
            validate_records(
                records_from_lines(batch_df.where(~col("uri").isin(*skip)), table)
            )
        ) as validated_df:
            run_concurrently(
                spark,
                lambda output: append_idempotent(*output, batch_id),
                zip(sinks, _split_valid_and_rejected(validated_df, table)),
            )

    lines = read_lines(spark.readStream.option("maxFileAge", MAX_FILE_AGE), csv_dir)
    return start_stream(
        lines, "append", process_batch, f"{output_dir}/checkpoints/{table.name}", config
    )


def _split_valid_and_rejected(
    validated_df: DataFrame, table: Table
) -> tuple[DataFrame, DataFrame]:
    return to_typed_rows(validated_df, table, "file_name"), get_rejected_records(
        validated_df
    )


def summarise_item_files(accepted_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Count accepted and rejected records per file, and sum the price and freight of accepted records."""
    combined_df = accepted_df.unionByName(
        rejected_df.select("file_name", "reason"), allowMissingColumns=True
    )
    return combined_df.groupBy("file_name").agg(
        count_if(col("reason").isNull()).alias("accepted_rows"),
        count("reason").alias("rejected_rows"),
        money_total("price").alias("price_total"),
        money_total("freight_value").alias("freight_total"),
    )


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the order item files in batches, resuming the ingest stream after each batch."""
    output_dir = output_dir or new_shared_path(spark, "live")
    records = filter_by_tables(Marketplace.at(spark, data_dir).csv_records, ITEMS)
    landing = Folder(spark, f"{output_dir}/landing/item_files")
    for increment_index, increment_df in enumerate(
        land_new_rows(records, f"{output_dir}/landing/item_records", batches=1)
    ):
        for batch_index in range(REPLAY_BATCHES):
            if not landing.has(batch_dir := f"wave-{increment_index}-{batch_index}"):
                batch_df = increment_df.where(
                    pmod(xxhash64("file_name"), REPLAY_BATCHES) == batch_index
                )
                landing.add_folder_once(batch_dir, partial(write_csv_files, batch_df))
                start_csv_ingest_stream(
                    spark, landing.path, output_dir
                ).awaitTermination()
    # A previous run may have stopped after landing its last batch but before ingesting it.
    start_csv_ingest_stream(spark, landing.path, output_dir).awaitTermination()
    accepted_table, quarantine_table = ingested(spark, output_dir, ITEMS)
    if not accepted_table.exists():
        # No files have arrived, so no batch has created the tables yet.
        return summarise_item_files(
            *_split_valid_and_rejected(validate_records(records.limit(0)), ITEMS)
        )
    return summarise_item_files(accepted_table.read(), quarantine_table.read())
