"""Stored table sinks that commit each micro-batch of a single stream exactly once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, pmod, row_number, xxhash64

from marketlens.functions.columns import is_one_of
from marketlens.operators.frames import join_null_safe
from marketlens.sources.folders import Folder
from marketlens.sources.stored_table import StoredTable

WRITES_PER_PARTITION = 16
KEY_BUCKETS = 16
PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class BatchId:
    """Identifies a micro-batch within a stream. `stream` is None for an initial load before any stream starts."""

    number: int
    stream: str | None = None


def is_batch_committed(table: StoredTable, batch_id: BatchId) -> bool:
    """Return True if an earlier attempt already committed this batch to the table.

    Batch numbers start at 0 for every checkpoint, so this raises ValueError if another stream wrote the table.
    """
    progress = table.progress()
    if progress.get("stream") not in (None, batch_id.stream):
        raise ValueError(
            "This table was filled under another checkpoint. Resume that one, or use a new output folder"
        )
    return progress.get("batch", batch_id.number - 1) >= batch_id.number


def append_idempotent(table: StoredTable, df: DataFrame, batch_id: BatchId) -> None:
    """Append a batch unless it has already been committed."""
    if is_batch_committed(table, batch_id):
        # A stateful stream commits its state only when the batch is consumed.
        df.write.format("noop").mode("append").save()
    else:
        table.append(df, {"batch": batch_id.number, "stream": batch_id.stream})


def hash_bucket(column: str, num_buckets: int = KEY_BUCKETS) -> Column:
    """Return a hash-based partition expression for keys with no natural partitioning."""
    return pmod(xxhash64(column), lit(num_buckets)).cast("string")


def build_partition_filter(df: DataFrame, part: Column) -> Column:
    """Build a filter on the partitions present in `df`. Values are collected as literals to enable partition pruning."""
    return is_one_of(
        PARTITION_COLUMN, [value for (value,) in df.select(part).distinct().collect()]
    )


class LiveTable:
    """A merge-on-read table with one row per key, updated by a stream.

    Batches append their changes, and reads return the latest version of each key. `part` is a string partition
    expression derived from the key. Lookups scan only matching partitions, and each partition is compacted separately.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        part: Column,
        writes_per_part: int = WRITES_PER_PARTITION,
    ):
        self._changes = StoredTable(spark, path, partition_by=PARTITION_COLUMN)
        self._key = key
        self._part = part
        self._writes_per_part = writes_per_part

    def exists(self) -> bool:
        return self._changes.exists()

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._current(self._changes.read())

    def read_matching(self, keys_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return the current rows matching `keys_df` on the given key columns, which must determine the partition."""
        pruned_df = self._changes.read().where(
            build_partition_filter(keys_df, self._part)
        )
        return self._current(
            join_null_safe(
                pruned_df, keys_df.select(*join_keys), join_keys, "left_semi"
            )
        )

    def read_where(self, condition: Column) -> DataFrame:
        """Return the current rows matching `condition`. Only keys with at least one matching version are shuffled."""
        changes = self._changes.read()
        candidates = join_null_safe(
            changes, changes.where(condition).select(*self._key), self._key, "left_semi"
        )
        return self._current(candidates).where(condition)

    def upsert(
        self, df: DataFrame, batch_id: BatchId, keep: Column | bool = True
    ) -> DataFrame:
        """Upsert each row by key, or delete the key where `keep` is not true.

        Returns the batch read back from storage, so downstream steps don't consume the stream again.
        """
        if not is_batch_committed(self._changes, batch_id):
            self._compact()
        changes = df.withColumns(
            {
                "_batch": lit(batch_id.number),
                "_kept": lit(keep),
                PARTITION_COLUMN: self._part,
            }
        )
        append_idempotent(self._changes, changes, batch_id)
        return self._changes.read_last_write().drop("_batch", "_kept", PARTITION_COLUMN)

    def _compact(self) -> None:
        """Compact partitions with too many writes, skipping old writes while each is larger than all later ones combined."""
        full_compaction, partial_compaction = [], []
        for folders in self._changes.folders_by_partition().values():
            if len(folders) > self._writes_per_part:
                sizes = [
                    Folder(self._changes.spark, folder).bytes_in("")
                    for folder in folders
                ]
                candidate_starts = (
                    i for i in range(len(sizes) - 2) if sizes[i] <= sum(sizes[i + 1 :])
                )
                start = next(candidate_starts, len(sizes) - 2)
                (partial_compaction if start else full_compaction).extend(
                    folders[start:]
                )
        # Tombstones must be retained as long as an older write may contain the deleted key.
        for folders, retention_filter in (
            (full_compaction, "_kept"),
            (partial_compaction, "true"),
        ):
            if folders:
                self._changes.replace_folders(
                    self._latest(self._changes.read(folders)).where(retention_filter),
                    folders,
                )

    def _latest(self, changes: DataFrame) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(*self._key).orderBy(desc("_batch"))
        )
        return changes.withColumn("_age", row_num).where("_age = 1").drop("_age")

    def _current(self, changes: DataFrame) -> DataFrame:
        return (
            self._latest(changes)
            .where("_kept")
            .drop("_batch", "_kept", PARTITION_COLUMN)
        )
