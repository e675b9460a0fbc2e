"""Shared fixtures: a small Spark session and the raw-table test datasets."""

import json
import os
from pathlib import Path

import pytest

from starmart.session import build_session
from starmart.sources.folders import Folder
from starmart.sources.scratch import SHARED_FOLDER_SETTING
from starmart.sources.tables import Warehouse
from tests.books import make_edge_case_tables, write_raw_tables
from tests.helpers import Stopped


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "starmart-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to verify that results are time zone independent.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_book() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_book() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_book(tmp_path_factory) -> str:
    return write_raw_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_slices(set_conf):
    """Disable AQE partition coalescing so that small test data stays in multiple partitions."""
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def stop_before_each_write(monkeypatch):
    """Return a function that makes each write's first attempt crash after writing its files but before committing."""
    original_write_text = Folder.write_text
    attempted = set()

    def flaky_write_text(folder: Folder, name: str, text: str) -> None:
        if (
            name.endswith(".json")
            and (commit_key := (folder.path, json.loads(text)["batch"]))
            not in attempted
        ):
            attempted.add(commit_key)
            raise Stopped(name)
        original_write_text(folder, name, text)

    return lambda: monkeypatch.setattr(Folder, "write_text", flaky_write_text)
