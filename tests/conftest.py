"""Shared fixtures: one local Spark session, DuckDB views, frame comparison."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("loan_book", "holdout_feed", "status_updates")


def data_dir(name: str) -> str:
    """A folder of test tables below TEST_DATA_DIR (sf0.001, sf0.01, odd, ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="creditlens-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("creditlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_dir("odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(value, digits: int):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        value = value.item()
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, digits)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    if isinstance(value, datetime.date) and not isinstance(value, datetime.datetime):
        return datetime.datetime.combine(value, datetime.time())
    return value


def rows_of(df: pd.DataFrame, digits: int) -> list[tuple]:
    return [tuple(_canon(v, digits) for v in rec) for rec in df.astype(object).itertuples(index=False)]


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 6, ordered: bool = False) -> None:
    """Equal column names and equal rows (as a bag unless ``ordered``)."""
    assert list(actual.columns) == list(expected.columns)
    a = rows_of(actual, digits)
    e = rows_of(expected, digits)
    if not ordered:
        a = sorted(a, key=_sort_key)
        e = sorted(e, key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows != {len(e)} rows"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i}: {x} != {y}"


def land_in_order(df, order_col: str, files: int, dest: str) -> str:
    """Write ``df`` as ``files`` Parquet loads in ``order_col`` order.

    Each load is its own write job, so file modification times follow the
    order and a file stream source reads the loads in that order.
    """
    import time

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    ranked = df.withColumn("_load", F.ntile(files).over(Window.orderBy(order_col))).cache()
    for i in range(1, files + 1):
        ranked.filter(F.col("_load") == i).drop("_load").coalesce(1).write.mode("append").parquet(dest)
        time.sleep(0.05)
    ranked.unpersist()
    return dest
