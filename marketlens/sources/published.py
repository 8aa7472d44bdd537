"""Publish datasets to stable paths for dashboards and other tools that read a directory directly.

    v_order_facts/part-....parquet               a single copy of the current data
    v_order_facts/_publications/00000002.json    manifest of published files
    v_order_facts/_replaced/part-....replaced    archived data, renamed so readers skip it

New files are written to a staging directory. Old files are archived before the new ones are moved
in, so readers never see duplicates and an interrupted run can be retried. Only files listed in a
manifest are moved, and none are deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame

from marketlens.session import run_concurrently
from marketlens.sources.folders import Folder
from marketlens.sources.formats import build_reader, write_files

PUBLICATION_LOG_DIR = "_publications"
REPLACED_DIR = "_replaced"


def publish(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Publish `df` to `path` and read it back. The result is valid until the next publication."""
    folder = Folder(df.sparkSession, path)
    staging_dir = f"{PUBLICATION_LOG_DIR}/{uuid.uuid4().hex}"
    write_files(df, f"{folder.path}/{staging_dir}", file_format)
    new_files = [
        name for name in folder.names_in(staging_dir) if name.startswith("part-")
    ]

    version, manifest = folder.last_note(PUBLICATION_LOG_DIR)
    old_files = sorted(set(json.loads(manifest or "[]")) & set(folder.names_in("")))
    folder.add_note(PUBLICATION_LOG_DIR, version + 1, json.dumps(old_files + new_files))
    for name in old_files:
        folder.move(name, f"{REPLACED_DIR}/{name}.replaced")
    for name in new_files:
        folder.move(f"{staging_dir}/{name}", name)
    return build_reader(df.sparkSession, file_format, df.schema).load(
        folder.path, pathGlobFilter="part-*"
    )


def publish_all(
    datasets: Mapping[str, DataFrame], folder: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Publish independent datasets concurrently, each to `<folder>/<name>`."""
    spark = next(iter(datasets.values())).sparkSession
    published = run_concurrently(
        spark,
        lambda name: publish(datasets[name], f"{folder}/{name}", file_format),
        datasets,
    )
    return dict(zip(datasets, published))
