"""Shared fixtures: one local Spark session, the landed test tables and a DuckDB connection."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from matchlake.session import get_session

FEED_TABLES = (
    "match_feed", "player_feed", "lineup_feed", "team_aliases", "date_overrides",
    "fixture_feed", "news_feed",
)


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = get_session("matchlake-tests", master="local[4]", conf=conf)
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        folder = tempfile.mkdtemp(prefix="matchlake-checkpoints-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    for name in FEED_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{sf001}/{name}.parquet'")
    yield con
    con.close()


def normalize(value):
    """A comparable form of one value from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else "NaN"
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (datetime, date, str, bool, int)):
        return value
    return str(value)


def sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def rows_of_spark(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=sort_key)


def rows_of_duck(rel):
    return sorted((tuple(normalize(v) for v in r) for r in rel.fetchall()), key=sort_key)
