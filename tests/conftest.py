"""Shared fixtures: one local Spark session and DuckDB comparison helpers."""

from __future__ import annotations

import contextlib
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from theftlens.session import build_session

TABLES = ["theft_reports", "theft_corrections", "car_brands", "brand_lookups",
          "report_csv_lines"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="theftlens-test-")
    session = build_session("theftlens-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": checkpoint,
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@contextlib.contextmanager
def broadcasting(spark, on: bool):
    """Let Spark broadcast small join sides, or none."""
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "32m" if on else "-1")
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    import datetime
    import numpy as np
    if v is None:
        return None
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if v is pd.NaT or (not isinstance(v, (str, bytes)) and pd.isna(v)):
        return None
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    pdf = pdf[list(columns)]
    return [tuple(_norm(x) for x in rec) for rec in pdf.itertuples(index=False, name=None)]


def spark_rows(df) -> list[tuple]:
    import datetime
    out = []
    for r in df.collect():
        vals = []
        for x in r:
            if isinstance(x, datetime.datetime) and x.tzinfo is not None:
                x = x.astimezone(datetime.timezone.utc).replace(tzinfo=None)
            vals.append(_norm(x))
        out.append(tuple(vals))
    return out


def assert_same_bag(df, sql: str, data_dir: str, ordered: bool = False):
    """The Spark result and the SQL result hold the same rows (as a multiset)."""
    expected = rows_of(duck(data_dir, sql), df.columns)
    actual = spark_rows(df)
    if ordered:
        assert actual == expected
        return
    key = lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)
    a, e = sorted(actual, key=key), sorted(expected, key=key)
    if a != e:
        sa, se = set(a), set(e)
        raise AssertionError(
            f"{len(a)} vs {len(e)} rows; only spark: {list(sa - se)[:5]}; only sql: {list(se - sa)[:5]}")
