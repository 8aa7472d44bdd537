"""Versioned output tables with atomic commits.

An in-place overwrite leaves a table missing or incomplete if the job fails, and cannot read from
the table it replaces. Instead, each change is written to a new folder, and a small commit file
then lists the folders that make up the table:

    orders/_commits/00000002.json
    orders/write=v1-5f0c.../order_month=2024-08/part-....parquet
    orders/write=v2-a91e.../order_month=2024-09/part-....parquet

A table supports one writer at a time; a concurrent writer fails on commit. Nothing is deleted:
`superseded_folders` lists what a retention job can safely remove. Use `published.py` to export a
copy for tools that can only read a plain folder.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlens.session import run_concurrently
from marketlens.sources.folders import Folder
from marketlens.sources.formats import build_reader, write_files

COMMITS_DIR = "_commits"
WRITE_DIR_PATTERN = re.compile(r"write=v(\d+)-[0-9a-f]{32}")

# Spark's directory name for a null or empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _Commit:
    """A table snapshot: folders `kept` from the previous version plus those `added`. Version 0 means no table."""

    version: int = 0
    file_format: str = "parquet"
    partition_by: str | None = None
    schema: dict[str, Any] = field(default_factory=dict)
    kept: list[str] = field(default_factory=list)
    added: list[str] = field(default_factory=list)
    progress: dict[str, Any] = field(default_factory=dict)

    @property
    def folders(self) -> list[str]:
        return self.kept + self.added


class StoredTable:
    """A Parquet or CSV table in a dedicated folder, optionally partitioned by one string column.

    `file_format` and `partition_by` apply to writes. Reads use the values from the latest commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.file_format = file_format
        self.partition_by = partition_by
        self._root = Folder(spark, path)
        self._seen: _Commit | None = None

    def exists(self) -> bool:
        return self._last().version > 0

    def progress(self) -> dict[str, Any]:
        """Return the progress metadata from the latest commit, such as which batches have been applied."""
        return dict(self._last().progress)

    def folders(self) -> list[str]:
        """Return the current data folder paths, for tools that read the files directly."""
        return self._paths(self._last().folders)

    def folders_by_partition(self) -> dict[str, list[str]]:
        """Group the current data folders by partition value, oldest first. Unpartitioned tables use the key ''."""
        grouped = defaultdict(list)
        for name in self._last().folders:
            grouped[unquote(name.partition("/")[2].partition("=")[2])] += self._paths(
                [name]
            )
        return dict(grouped)

    def superseded_folders(self) -> list[str]:
        """Return the folders of replaced writes and partitions, and of orphaned writes that can no longer commit."""
        latest = self._last()
        current, superseded = set(latest.folders), []
        partitioned_writes = {name.partition("/")[0] for name in current} - current
        for match in filter(
            None, map(WRITE_DIR_PATTERN.fullmatch, self._root.names_in(""))
        ):
            if int(match[1]) <= latest.version:
                candidates = (
                    self._partitions_of(match[0])
                    if match[0] in partitioned_writes
                    else [match[0]]
                )
                superseded += [name for name in candidates if name not in current]
        return self._paths(superseded)

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to `folders`. Later commits do not affect the result."""
        latest = self._last()
        return self._read(
            latest, self._paths(latest.folders) if folders is None else list(folders)
        )

    def read_last_write(self) -> DataFrame:
        """Read only the rows added by the latest commit."""
        latest = self._last()
        return self._read(latest, self._paths(latest.added))

    def replace(
        self, df: DataFrame, progress: Mapping[str, Any] | None = None
    ) -> StoredTable:
        """Overwrite the table with `df` and its progress metadata with `progress`."""
        return self._commit(self._last().version + 1, df, [], progress or {})

    def append(
        self, df: DataFrame, progress: Mapping[str, Any] | None = None
    ) -> StoredTable:
        """Append `df` to the table and merge `progress` into its progress metadata."""
        return self.replace_partitions(df, [], progress)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[str | None],
        progress: Mapping[str, Any] | None = None,
    ) -> StoredTable:
        """Drop the given partitions and append `df`. Existing files in other partitions are left untouched."""
        latest = self._last()
        if latest.version:
            layout = (
                latest.file_format,
                latest.partition_by,
                sorted(StructType.fromJson(latest.schema).names),
            )
            if layout != (self.file_format, self.partition_by, sorted(df.columns)):
                raise ValueError(
                    f"{self._root.path} has another format, partitioning or set of columns: {layout}"
                )
        dropped = {
            f"{self.partition_by}={value or HIVE_DEFAULT_PARTITION}"
            for value in partitions
        }
        retained = [
            name
            for name in latest.folders
            if unquote(name.partition("/")[2]) not in dropped
        ]
        return self._commit(
            latest.version + 1, df, retained, {**latest.progress, **(progress or {})}
        )

    def replace_folders(self, df: DataFrame, folders: Iterable[str]) -> StoredTable:
        """Replace the given data `folders` with `df`, e.g. when compacting small writes."""
        latest, dropped = self._last(), set(folders)
        retained = [
            name
            for name, path in zip(latest.folders, self.folders())
            if path not in dropped
        ]
        return self._commit(latest.version + 1, df, retained, latest.progress)

    def _paths(self, folders: Iterable[str]) -> list[str]:
        return [f"{self._root.path}/{name}" for name in folders]

    def _last(self) -> _Commit:
        """Return the latest commit, refreshing the cached copy only if another writer has committed."""
        if self._seen is None or self._root.has_note(
            COMMITS_DIR, self._seen.version + 1
        ):
            _, commit_json = self._root.last_note(COMMITS_DIR)
            self._seen = _Commit(**json.loads(commit_json or "{}"))
        return self._seen

    def _read(self, commit: _Commit, paths: list[str]) -> DataFrame:
        if not commit.version:
            raise FileNotFoundError(f"No table has been stored at {self._root.path}")
        schema = StructType.fromJson(commit.schema)
        reader = build_reader(self.spark, commit.file_format, schema)
        if commit.partition_by:
            return reader.load(paths, basePath=self._root.path).select(schema.names)
        return reader.load(paths)

    def _commit(
        self,
        version: int,
        df: DataFrame,
        retained: list[str],
        progress: Mapping[str, Any],
    ) -> StoredTable:
        added = self._write(df, f"write=v{version}-{uuid.uuid4().hex}")
        schema = df.schema.jsonValue()
        commit = _Commit(
            version,
            self.file_format,
            self.partition_by,
            schema,
            retained,
            added,
            dict(progress),
        )
        self._root.add_note(COMMITS_DIR, version, json.dumps(asdict(commit)))
        self._seen = commit
        return self

    def _write(self, df: DataFrame, write_dir: str) -> list[str]:
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        rebalanced_df = (
            df.hint("rebalance", self.partition_by) if self.partition_by else df
        )
        write_files(
            rebalanced_df,
            f"{self._root.path}/{write_dir}",
            self.file_format,
            self.partition_by,
        )
        return self._partitions_of(write_dir) if self.partition_by else [write_dir]

    def _partitions_of(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in self._root.names_in(write_dir)
            if "=" in name
        ]


def store(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    return (
        StoredTable(df.sparkSession, path, file_format, partition_by).replace(df).read()
    )


def materialize_tables(
    tables: Mapping[str, DataFrame], folder: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Store independent tables concurrently, each at `<folder>/<name>`, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    stored = run_concurrently(
        spark, lambda name: store(tables[name], f"{folder}/{name}", file_format), tables
    )
    return dict(zip(tables, stored))
