"""Shared fixtures: one local Spark session, the data folders and DuckDB views over them."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from harmonia.session import local_session
from harmonia.sources.tables import SCHEMAS

TABLES = list(SCHEMAS)


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = local_session("harmonia-tests", cores="*", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(data_root() / "sf0.01")


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


@pytest.fixture
def scratch(spark):
    """A new folder under the session's shared working folder, as a local path."""
    from harmonia.session import fresh_work_path

    def make(name: str = "scratch") -> str:
        path = fresh_work_path(spark, "tests", name)
        local = path[len("file:"):] if path.startswith("file:") else path
        os.makedirs(local, exist_ok=True)
        return local

    return make
