"""Shared fixtures: one local Spark session per test run, the data folders,
and a comparison of a Spark result with a DuckDB query over the same raw
tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from vaxflow.schema import RAW_TABLES
from vaxflow.session import build_session


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="vaxflow-test-")
    session = build_session(master="local[8]", shuffle_partitions=8, extra_conf={
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{v:.6f}")
    if isinstance(v, decimal.Decimal):
        return (1, f"{float(v):.6f}")
    if isinstance(v, dt.datetime):
        return (1, v.strftime("%Y-%m-%d %H:%M:%S.%f"))
    if isinstance(v, dt.date):
        return (1, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return (1, str(int(v)))
    return (1, str(v))


def canonical(rows) -> list:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(base, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_matches_sql(df, base: str, sql: str):
    cols, expected = duckdb_rows(base, sql)
    got = [tuple(r) for r in df.collect()]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert len(got) == len(expected)
    assert canonical(got) == canonical(expected)
