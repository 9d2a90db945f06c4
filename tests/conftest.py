"""Shared fixtures: one local Spark session and the table folders.

The folder holding the generated tables (sf0.001, sf0.01, sf0.1 and odd) is
taken from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from sensorwatch.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "8",
                                        "spark.driver.memory": "4g"})
    ensure_checkpoint_dir(s, str(tmp_path_factory.mktemp("checkpoints")))
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


TABLES = ["readings", "messages", "meter_wide", "meter_lines", "profiles", "sensor_state",
          "feed_readings", "consumer_positions"]


def duck(folder: str):
    """A DuckDB connection with the folder's tables as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con
