"""Shared fixtures: one local Spark session, the test tables and a DuckDB
runner for the reference SQL."""

from __future__ import annotations

import decimal
import json
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

TABLES = ("teams", "games", "game_details", "player_seasons", "web_events", "boxscore_fetches")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="chronofold-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("chronofold-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of ``base`` as views."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A comparable, hashable form of a Spark or DuckDB value."""
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, str) and v.startswith("{") and v.endswith("}"):
        try:
            parsed = json.loads(v)
        except ValueError:
            return v
        return ("json",) + tuple(sorted((k, norm(x)) for k, x in parsed.items()))
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(base: str, sql: str) -> list[tuple]:
    con = duck(base)
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Equal as multisets of rows."""
    a, e = Counter(actual), Counter(expected)
    missing, extra = list((e - a).elements()), list((a - e).elements())
    assert not missing and not extra, (
        f"{len(actual)} rows, expected {len(expected)}; missing {missing[:3]} extra {extra[:3]}"
    )
