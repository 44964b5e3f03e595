"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR
environment variable.
"""

import os
import tempfile

import duckdb
import pytest

from candlewick.session import build_session

TABLES = ["quotes", "candles", "kline_payloads", "coins", "transactions", "ledger_writes", "trade_config",
          "symbol_info", "account_snapshots", "series_points", "series_events"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "candlewick-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    # Plans are printed in full, whatever the length of the column numbers in them.
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="candlewick-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="candlewick-case-")
