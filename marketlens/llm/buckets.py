"""Hash bucketing for grouping large numbers of small records whose hashes are mostly unique.

The overhead of a Spark row and group per record would far exceed the cost of processing it. Instead, records
are packed into one row per bucket and batch for the shuffle, and a task processes a whole bucket at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.llm.arrays import RaggedArray
from marketlens.session import SHUFFLE_PARTITIONS

RECORDS_PER_STEP = 2**18
MIN_BUCKETS = 1024
BUCKETS_PER_PARTITION = 16


def apply_by_hash_bucket(
    df: DataFrame,
    map_fn: Callable[
        [Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]
    ],
    record_dtype: np.dtype,
    reduce_fn: Callable[[np.ndarray], dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Bucket the (hashes, records) from `map_fn` by hash, then convert each bucket to columns with `reduce_fn`.

    Equal hashes go to the same bucket. Bucket size is unbounded; use more shuffle partitions to reduce it.
    """
    n_buckets = max(
        MIN_BUCKETS,
        BUCKETS_PER_PARTITION * int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)),
    )

    def pack_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, records in map_fn(batches):
            bucket = (hashes % n_buckets).astype(np.int32)
            order, run_starts, _ = find_key_runs(bucket)
            packed = RaggedArray(
                records.take(order).view(np.uint8),
                np.r_[run_starts, len(order)] * record_dtype.itemsize,
            )
            yield pa.record_batch(
                {
                    "bucket": bucket[order[run_starts]],
                    "records": packed.to_binaries().cast(pa.binary()),
                }
            )

    def reduce_bucket(bucket_table):
        data = RaggedArray.of_bytes(
            bucket_table["records"].cast(pa.large_binary()).combine_chunks()
        ).values
        return pa.table(
            {
                name: np.array(column)
                for name, column in reduce_fn(data.view(record_dtype)).items()
            }
        )

    return (
        df.mapInArrow(pack_buckets, "bucket int, records binary")
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, schema)
    )


def iter_record_chunks(
    batches: Iterable[pa.RecordBatch], record_dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Combine small Arrow batches into structured arrays of about `RECORDS_PER_STEP` records each."""
    buffer, n_buffered = [], 0
    for batch in batches:
        records = np.empty(batch.num_rows, record_dtype)
        for name in record_dtype.names:
            records[name] = batch[name].to_numpy(zero_copy_only=False)
        buffer.append(records.view(np.uint8))
        n_buffered += len(records)
        if n_buffered >= RECORDS_PER_STEP:
            yield np.concatenate(buffer).view(record_dtype)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer).view(record_dtype)


def find_key_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort the keys, and the start and length of each run of equal keys in that order."""
    keys = np.array(keys)
    order = np.argsort(keys)
    sorted_keys = keys[order]
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = sorted_keys[1:] != sorted_keys[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return order, run_starts, np.diff(run_starts, append=len(keys))
