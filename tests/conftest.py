"""Shared fixtures: one local Spark session, the test tables, and DuckDB views.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from courtside.session import build_session

LANDED = ["game_log", "box_scores", "players", "teams", "seasons", "season_pages"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="courtside-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    conf = {"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "12g"}
    session = build_session("local[8]", "courtside-tests", shuffle_partitions=8, conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and \
            session.sparkContext.getCheckpointDir() is None:
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck():
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def get(root: str) -> duckdb.DuckDBPyConnection:
        if root not in cache:
            cache[root] = duck_for(root)
        return cache[root]
    return get
