"""Helpers for starting streaming queries and replaying stored tables as streams for backfills."""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    current_timestamp,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from marketlens.session import SHUFFLE_PARTITIONS, settings
from marketlens.sources.folders import Folder
from marketlens.streaming.sinks import BatchId

REPLAY_BATCHES = 3

# By default Spark ignores files over a week older than the newest, and moved files keep their modification time.
MAX_FILE_AGE = "36500d"

# Lower bound on rows per task, to avoid writing many small files.
MIN_ROWS_PER_TASK = 25_000

# Late rows are never dropped, so state grows with key cardinality. Use RocksDB to keep it on disk.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and shuffle settings for a streaming query.

    With a trigger `interval` such as "1 minute" the query keeps running; without one it processes
    the available data and stops. `partitions` overrides the session's shuffle partition count,
    which is fixed on first start for the lifetime of the checkpoint.
    """

    interval: str | None = None
    partitions: int | None = None


AVAILABLE_NOW = Pace()


def start_stream(
    df: DataFrame,
    output_mode: str,
    process_batch: Callable[[DataFrame, BatchId], object],
    checkpoint_dir: str,
    config: Pace,
) -> StreamingQuery:
    """Start a streaming query, resuming from `checkpoint_dir` if a checkpoint exists.

    After a restart, Spark passes any unfinished batch to `process_batch` again with the same batch ID.
    """
    spark = df.sparkSession
    conf_overrides = {
        name: value
        for name, value in STATE_DEFAULTS.items()
        if spark.conf.get(name, None) is None
    }
    if config.partitions:
        conf_overrides[SHUFFLE_PARTITIONS] = str(config.partitions)
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )

    def dispatch_batch(batch_df: DataFrame, batch_number: int) -> None:
        process_batch(
            batch_df,
            BatchId(
                batch_number,
                json.loads(Folder(spark, checkpoint_dir).read_text("metadata"))["id"],
            ),
        )

    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(dispatch_batch)
        .trigger(**trigger)
    )
    # The query copies the session config at startup, so the overrides can be reverted afterwards.
    with settings(spark, conf_overrides):
        return writer.start(checkpointLocation=checkpoint_dir)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it. Requires update output mode.

    `dropDuplicates` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them before the shuffle. Spark records each batch's timestamp in the checkpoint, so a
    replayed batch produces the same rows.
    """
    timestamped_df = df.withColumn("batch_time", current_timestamp())
    flagged_df = timestamped_df.groupBy(*df.columns).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return flagged_df.where("is_new").drop("is_new")


def land_new_rows(
    df: DataFrame, landing_dir: str, batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Write rows not yet in `landing_dir` as a new increment, and return one DataFrame per landed increment.

    A stream cannot retract processed rows, so this raises ValueError if landed rows were updated or deleted in `df`.
    """
    spark = df.sparkSession
    folder = Folder(df.sparkSession, landing_dir)
    paths = [
        f"{landing_dir}/{name}"
        for name in folder.names_in("")
        if name.startswith("delivery-")
    ]
    new_df = df
    if paths:
        landed_df = spark.read.schema(df.schema).parquet(*paths)
        if not landed_df.exceptAll(df).isEmpty():
            raise ValueError(
                f"Rows that were streamed from {landing_dir} have changed or gone. Use a new output folder"
            )
        new_df = df.exceptAll(landed_df)
    rows_per_batch = math.ceil(new_df.count() / batches)
    if rows_per_batch or not paths:
        rows_per_task = max(
            MIN_ROWS_PER_TASK, rows_per_batch // spark.sparkContext.defaultParallelism
        )
        name = f"delivery-{len(paths):06d}"
        folder.add_folder_once(
            name,
            new_df.write.option(
                "maxRecordsPerFile", min(rows_per_batch, rows_per_task)
            ).parquet,
        )
        paths.append(f"{landing_dir}/{name}")
    return [spark.read.schema(df.schema).parquet(path) for path in paths]


def replay_as_stream(
    df: DataFrame, landing_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Write new rows to `landing_dir` and read the directory as a stream of roughly `batches` micro-batches."""
    n_files = len(land_new_rows(df, landing_dir, batches)[-1].inputFiles())
    options = {
        "maxFilesPerTrigger": math.ceil(n_files / batches),
        "maxFileAge": MAX_FILE_AGE,
    }
    return df.sparkSession.readStream.load(
        landing_dir, "parquet", df.schema, recursiveFileLookup=True, **options
    )


def fingerprint(df: DataFrame) -> str:
    """Return a checksum of `df` that is independent of row order."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(19,0)")
    return df.agg(concat_ws(":", count("*"), F.sum(row_hash))).first()[0]


def unchanged(df: DataFrame, landing_dir: str) -> DataFrame:
    """Return `df` after verifying that its fingerprint matches the one recorded on the first replay."""
    folder = Folder(df.sparkSession, landing_dir)
    checksum = fingerprint(df)
    if not folder.has("fingerprint"):
        folder.add_text("fingerprint", checksum)
    if folder.read_text("fingerprint") != checksum:
        raise ValueError(
            f"The table behind {landing_dir} has changed since the stream began. Use a new output folder"
        )
    return df
