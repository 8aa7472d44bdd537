from __future__ import annotations

import os
from itertools import count
from pathlib import Path

import pytest

from marketlens.session import build_session, settings
from marketlens.sources.folders import Folder
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # This time zone has a DST gap in the first hour of October 2023, which must not affect any result.
            "spark.sql.session.timeZone": "America/Asuncion",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small datasets run across multiple tasks, as large ones would."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def stop_at(monkeypatch):
    """Return a function that injects a failure just before the nth commit to a table with the given path suffix."""
    original_add_text = Folder.add_text

    def inject_failure(path_suffix: str, commit: int = 1) -> None:
        commit_counter = count(1)

        def add_text_or_fail(folder: Folder, name: str, text: str) -> None:
            if folder.path.endswith(path_suffix) and next(commit_counter) == commit:
                raise InterruptedError("stopped for the test")
            original_add_text(folder, name, text)

        monkeypatch.setattr(Folder, "add_text", add_text_or_fail)

    return inject_failure
