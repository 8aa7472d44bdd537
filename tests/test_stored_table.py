from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from marketlens.sources.folders import new_shared_path
from marketlens.sources.stored_table import StoredTable, store
from tests.awkward import EDGE_CASE_IDS
from tests.support import assert_same_rows

SCHEMA = "month string, n int"


def test_replace_preserves_previous_snapshot_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    table = StoredTable(spark, tmp_path)
    initial_df = table.replace(spark.range(3)).read()
    initial_dirs = table.folders()
    table.replace(initial_df.where("id > 0"))

    assert_same_rows(table.read(), [(1,), (2,)])
    assert_same_rows(initial_df, [(0,), (1,), (2,)])
    assert table.superseded_folders() == initial_dirs
    assert (tmp_path / "notes.txt").exists()


def test_interrupted_write_leaves_table_unchanged(spark, tmp_path, stop_at):
    table = StoredTable(spark, tmp_path / "t").replace(spark.range(1), {"batch": 0})
    stop_at("/t")
    with pytest.raises(InterruptedError):
        table.append(spark.range(5), {"batch": 1})
    assert_same_rows(table.read(), [(0,)])
    assert table.progress() == {"batch": 0}


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    spark, tmp_path
):
    table = StoredTable(spark, tmp_path, partition_by="month")
    table.replace(
        spark.createDataFrame([("01", 1), ("a/b", 2), ("03", 3), (None, 4)], SCHEMA)
    )
    initial_dirs = table.folders()
    (untouched_dir,) = (path for path in initial_dirs if path.endswith("=03"))
    table.replace_partitions(
        spark.createDataFrame([("01", 10)], SCHEMA), ["01", "a/b", None]
    )

    assert_same_rows(table.read(), [("01", 10), ("03", 3)])
    assert untouched_dir in table.folders()
    assert sorted([*table.superseded_folders(), untouched_dir]) == sorted(initial_dirs)


def test_commit_log_tolerates_unrelated_files_and_pruned_commits(spark, tmp_path):
    StoredTable(spark, tmp_path).replace(spark.range(1)).append(spark.range(1, 2))
    (tmp_path / "_commits" / "00000001.json").unlink()
    for file_name in ("notes.txt", "00000002.json.bak", "Thumbs.db"):
        (tmp_path / "_commits" / file_name).write_text("not a commit")
    assert_same_rows(
        StoredTable(spark, tmp_path).append(spark.range(2, 3)).read(),
        [(0,), (1,), (2,)],
    )


def test_write_with_mismatched_partitioning_is_rejected(spark, tmp_path):
    df = spark.createDataFrame([("01", 1)], SCHEMA)
    store(df, tmp_path)
    with pytest.raises(ValueError, match="partitioning"):
        StoredTable(spark, tmp_path, partition_by="month").replace_partitions(
            df, ["01"]
        )


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        *EDGE_CASE_IDS,
        None,
        "\r",
        "\n",
        '""',
        '"',
        "\\N",
        " x ",
        "\t",
        "a\x00b",
        "﻿x",
        "007",
        "x" * 30_000,
    ]
    rows = [
        (text, Decimal("0.000001"), datetime(2023, 10, 1, 0, 30, 0, 7), text)
        for text in texts
    ] + [(None,) * 4]
    df = spark.createDataFrame(
        rows, "first string, d decimal(10,6), t timestamp_ntz, last string"
    )
    assert_same_rows(store(df, tmp_path, "csv"), rows)


def test_read_before_first_write_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path).read()


def test_default_output_path_is_under_checkpoint_dir(spark):
    assert Path(new_shared_path(spark, "x")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_shared_path(cluster_session, "x")
