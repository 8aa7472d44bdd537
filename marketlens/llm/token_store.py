"""Token ids in binary shards, compressed per document with a shared Zstandard dictionary.

Short documents compress poorly on their own, and block compression prevents random access. A
dictionary trained on token id arrays lets each document be stored in a small, independent frame.

    manifest.json            id dtype, end token id, and the SHA-256 of tokenizer and dictionary
    <run>/dictionary.zdict
    <run>/shards/*.zst       a skippable frame with the dictionary's SHA-256, then one frame per document
    <run>/index/*.parquet    doc_id, start, n_tokens, shard, byte_offset, byte_length

`zstd -d -D dictionary.zdict` decompresses a shard to raw little-endian ids. Each task attempt writes its
own file, and only the attempt that Spark accepts is indexed, so writes tolerate executor loss.
The manifest is written last as the commit marker: writes are atomic and can be retried if interrupted.
"""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, length, octet_length

from marketlens.functions.numbers import or_zero
from marketlens.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    iter_row_ranges,
    split_batches,
)
from marketlens.llm.corpus import bounded_sample, read_table
from marketlens.llm.tokenizer import BATCH_BYTES, BatchEncoder
from marketlens.operators.frames import temporary_tables
from marketlens.session import SHUFFLE_PARTITIONS
from marketlens.sources.folders import Folder, new_shared_path

END_TOKEN_ID = 1
COMPRESSION_LEVEL = 3
DICTIONARY_BYTES = 112 * 1024
SAMPLE_DOCUMENTS = 2_000
SHORT_TEXT_BYTES = 8 * 1024

MANIFEST_FILE = "manifest.json"
DICTIONARY_FILE = "dictionary.zdict"
SKIPPABLE_FRAME_MAGIC = 0x184D2A50
SHARD_INDEX_SCHEMA = "doc_id long, part int, shard string, tokens_before long, n_tokens long, byte_offset long, byte_length long"


@dataclass(frozen=True)
class Manifest:
    run: str
    id_type: str
    end_id: int
    tokenizer_sha256: str
    dictionary_sha256: str


class TokenStore:
    """A committed token store on any file system accessible to both Spark and PyArrow."""

    def __init__(self, spark: SparkSession, path: str):
        root = Folder(spark, path)
        if not root.has(MANIFEST_FILE):
            raise FileNotFoundError(f"No token store has been finished at {path}")
        self.manifest = Manifest(**json.loads(root.read_text(MANIFEST_FILE)))
        self.folder = f"{root.absolute_path()}/{self.manifest.run}"
        self.index = spark.read.parquet(f"{self.folder}/index")

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        encoder: BatchEncoder,
        order: Sequence[Column | str] = ("doc_id",),
        end_id: int = END_TOKEN_ID,
        sample_documents: int = SAMPLE_DOCUMENTS,
    ) -> TokenStore:
        """Tokenize each row's `text`, append `end_id`, and write a new store sorted ascending by `order`.

        Null text is stored as just the end token. Rows with a null `doc_id` sort first, duplicates are kept,
        and ties are broken by a hash of the text. The dictionary is trained on the short texts in a sample
        of at most `sample_documents` rows; the sample only affects the compression ratio.
        """
        spark = docs.sparkSession
        run_id = uuid.uuid4().hex
        root = Folder(spark, path)
        if root.has(MANIFEST_FILE):
            raise FileExistsError(f"{path} already holds a token store")
        folder = f"{root.absolute_path()}/{run_id}"
        id_type = "<u2" if max(encoder.vocabulary_size - 1, end_id) < 2**16 else "<u4"
        serialise = partial(
            _tokenize_and_serialise, encoder=encoder, end_id=end_id, id_type=id_type
        )

        texts = docs.select(col("doc_id").cast("long"), "text")
        dictionary = _train_dictionary(
            bounded_sample(texts, sample_documents), serialise
        )
        file_system, base_path = _resolve_file_system(folder)
        file_system.create_dir(f"{base_path}/shards")
        with file_system.open_output_stream(f"{base_path}/{DICTIONARY_FILE}") as file:
            file.write(dictionary)

        sort_keys = [f"key_{i}" for i in range(len(order) + 1)]
        keyed_docs = docs.select(
            col("doc_id").cast("long"), "text", *order, F.hash("text")
        ).toDF(*texts.columns, *sort_keys)
        sorted_docs = (
            keyed_docs.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select(texts.columns)
        )
        write_shard = partial(
            _write_shard, folder=folder, dictionary=dictionary, serialise=serialise
        )
        with temporary_tables(spark) as to_temp_table:
            _with_global_offsets(
                to_temp_table(sorted_docs.mapInArrow(write_shard, SHARD_INDEX_SCHEMA))
            ).write.parquet(f"{folder}/index")
        manifest = Manifest(
            run_id,
            id_type,
            end_id,
            encoder.sha256,
            hashlib.sha256(dictionary).hexdigest(),
        )
        root.add_text(MANIFEST_FILE, json.dumps(asdict(manifest), indent=2))
        return cls(spark, path)

    def read(
        self, where: Column | str | None = None, as_bytes: bool = False
    ) -> DataFrame:
        """Return `doc_id`, `start`, `byte_length` and `ids` for index rows matching `where`, reading only their frames.

        `ids` is an array, or packed little-endian unsigned 32-bit integers if `as_bytes` is set. The read
        fails if a frame is corrupt or a shard was written with a different dictionary.
        """
        file_system, base_path = _resolve_file_system(self.folder)
        with file_system.open_input_file(f"{base_path}/{DICTIONARY_FILE}") as file:
            dictionary = file.read()
        if hashlib.sha256(dictionary).hexdigest() != self.manifest.dictionary_sha256:
            raise ValueError(
                f"The dictionary in {self.folder} is not the one that the manifest names"
            )
        folder = self.folder
        id_type = self.manifest.id_type

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entries in (
                    batch[row_range]
                    for row_range in iter_row_ranges(batch["n_tokens"].to_numpy())
                ):
                    documents = [
                        np.frombuffer(raw, id_type)
                        for raw in _decompress_entries(entries, folder, dictionary)
                    ]
                    ids = RaggedArray(
                        np.concatenate(documents).astype("<i4"),
                        sizes_to_bounds(list(map(len, documents))),
                    )
                    ids_column = (
                        ids.to_binaries().cast(pa.binary())
                        if as_bytes
                        else ids.to_lists()
                    )
                    yield entries.select(
                        ["doc_id", "start", "byte_length"]
                    ).append_column("ids", ids_column)

        schema = f"doc_id long, start long, byte_length long, ids {'binary' if as_bytes else 'array<int>'}"
        filtered_index = self.index if where is None else self.index.where(where)
        # Each index row expands to kilobytes of ids, so partitioning by index size would give far too few tasks.
        n_partitions = int(filtered_index.sparkSession.conf.get(SHUFFLE_PARTITIONS))
        return (
            filtered_index.repartitionByRange(n_partitions, "start")
            .sortWithinPartitions("start")
            .mapInArrow(read_frames, schema)
        )

    def checksums(self) -> DataFrame:
        """Read all documents and return `doc_id`, global token offset `start`, `n_tokens`, `ids_crc32` and `stored_bytes`."""
        return self.read(as_bytes=True).select(
            "doc_id",
            "start",
            (length("ids") / 4).cast("long").alias("n_tokens"),
            crc32("ids").alias("ids_crc32"),
            col("byte_length").alias("stored_bytes"),
        )


def _tokenize_and_serialise(
    texts: pa.Array, encoder: BatchEncoder, end_id: int, id_type: str
) -> list[bytes]:
    ids = encoder.encode(texts)
    terminated_ids = np.insert(ids.values.astype(id_type), ids.bounds[1:], end_id)
    return (
        RaggedArray(terminated_ids, sizes_to_bounds(ids.sizes + 1))
        .to_binaries()
        .to_pylist()
    )


def _train_dictionary(sample: DataFrame, serialise: partial) -> bytes:
    """Train a Zstandard dictionary on the sample's short texts. Return empty bytes if there is too little data."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        payloads = [
            raw for batch in split_batches(batches) for raw in serialise(batch["text"])
        ]
        dict_size = min(DICTIONARY_BYTES, sum(map(len, payloads)) // 10)
        if len(payloads) >= 20 and dict_size >= 1024:
            yield pa.record_batch(
                {
                    "dictionary": [
                        zstandard.train_dictionary(
                            dict_size, payloads, k=64, d=6
                        ).as_bytes()
                    ]
                }
            )

    short_docs = sample.where(
        octet_length("text").between(1, SHORT_TEXT_BYTES)
    ).coalesce(1)
    return b"".join(
        row.dictionary
        for row in short_docs.mapInArrow(train, "dictionary binary").collect()
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    dictionary: bytes,
    serialise: partial,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents to one shard file and yield their index rows (`SHARD_INDEX_SCHEMA`)."""
    batches = split_batches(batches, BATCH_BYTES)
    first_batch = next(batches, None)
    if first_batch is None:
        return
    partition_id = TaskContext.get().partitionId()
    shard = f"{partition_id:07d}-{uuid.uuid4().hex}.zst"
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
    )
    bytes_per_id = np.dtype(serialise.keywords["id_type"]).itemsize
    file_system, base_path = _resolve_file_system(folder)
    with file_system.open_output_stream(
        f"{base_path}/shards/{shard}", compression=None
    ) as file:
        bytes_written, tokens_written = file.write(_build_shard_header(dictionary)), 0
        for batch in chain([first_batch], batches):
            payloads = serialise(batch["text"])
            frames = list(map(compressor.compress, payloads))
            token_bounds = (
                tokens_written
                + sizes_to_bounds(list(map(len, payloads))) // bytes_per_id
            )
            byte_bounds = bytes_written + sizes_to_bounds(list(map(len, frames)))
            file.write(b"".join(frames))
            bytes_written, tokens_written = byte_bounds[-1], token_bounds[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(len(batch), partition_id, np.int32),
                    "shard": pa.repeat(shard, len(batch)),
                    "tokens_before": token_bounds[:-1],
                    "n_tokens": np.diff(token_bounds),
                    "byte_offset": byte_bounds[:-1],
                    "byte_length": np.diff(byte_bounds),
                }
            )


def _with_global_offsets(shard_index: DataFrame) -> DataFrame:
    """Convert shard-local token offsets to global offsets. The unpartitioned window has only one row per shard."""
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shard_totals = shard_index.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    shard_starts = shard_totals.select(
        "part", or_zero(F.sum("tokens").over(preceding_window)).alias("shard_start")
    )
    start = (col("shard_start") + col("tokens_before")).alias("start")
    joined = shard_index.join(broadcast(shard_starts), "part")
    return joined.select(
        "doc_id", start, "n_tokens", "shard", "byte_offset", "byte_length"
    )


def _decompress_entries(
    entries: pa.RecordBatch, folder: str, dictionary: bytes
) -> Iterator[bytes]:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    header = _build_shard_header(dictionary)
    file_system, base_path = _resolve_file_system(folder)
    for shard, frames in groupby(entries.to_pylist(), itemgetter("shard")):
        with file_system.open_input_file(f"{base_path}/shards/{shard}") as file:
            if file.read_at(len(header), 0) != header:
                raise ValueError(f"{shard} was written with another dictionary")
            for group in _group_contiguous_frames(frames):
                start, end = (
                    group[0]["byte_offset"],
                    group[-1]["byte_offset"] + group[-1]["byte_length"],
                )
                content = memoryview(file.read_at(end - start, start))
                for frame in group:
                    yield decompressor.decompress(
                        content[frame["byte_offset"] - start :][: frame["byte_length"]]
                    )


def _group_contiguous_frames(frames: Iterator[dict]) -> list[list[dict]]:
    """Group frames that are contiguous in their file, so each group can be fetched with one range read."""
    groups, previous_end = [], None
    for frame in frames:
        if frame["byte_offset"] != previous_end:
            groups.append([])
        groups[-1].append(frame)
        previous_end = frame["byte_offset"] + frame["byte_length"]
    return groups


def _build_shard_header(dictionary: bytes) -> bytes:
    digest = hashlib.sha256(dictionary).digest()
    return struct.pack("<II", SKIPPABLE_FRAME_MAGIC, len(digest)) + digest


def _resolve_file_system(hadoop_path: str) -> tuple[fs.FileSystem, str]:
    if hadoop_path.startswith("file:"):
        return fs.LocalFileSystem(), hadoop_path.removeprefix("file:")
    return fs.FileSystem.from_uri(hadoop_path.replace("s3a://", "s3://", 1))


def token_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents as compressed token ids in `doc_id` order, then read back their offsets and checksums."""
    docs = read_table(spark, data_dir, "documents")
    encoder = BatchEncoder.load(spark, tokenizer)
    return TokenStore.write(
        docs, output_dir or new_shared_path(spark, "tokens"), encoder
    ).checksums()
