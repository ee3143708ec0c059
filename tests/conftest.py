"""Shared fixtures: one local Spark session and DuckDB views over the tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from shoplens.session import build_session
from shoplens.sources.tables import Tables

SHOP_TABLES = (
    "category", "crm_dict", "staff", "spu", "sku", "trade_order", "trade_order_line",
    "after_sale", "purchase_order", "terminal_order", "crm_account", "crm_oplog",
    "pages", "documents", "conversations", "part", "customer", "nation",
)


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables, from TEST_DATA_DIR."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="shoplens-test-ckpt-")
    session = build_session(
        master="local[4]",
        app_name="shoplens-tests",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": checkpoints, "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.001", "sf0.01", "odd"])
def scale(request) -> str:
    return request.param


@pytest.fixture(scope="session")
def tables(spark, scale) -> Tables:
    return Tables(spark, data_root(scale))


@pytest.fixture(scope="session")
def duck(scale):
    con = duckdb.connect()
    root = data_root(scale)
    for name in SHOP_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()
