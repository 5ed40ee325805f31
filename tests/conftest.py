"""Shared fixtures: one local Spark session, DuckDB over the same tables."""

from __future__ import annotations

import math
import os
import time
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from ordertrail.session import build_session

# Timestamps carry no zone: collect them as UTC wall-clock values.
os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ("mara", "makt", "vbak", "vbap", "vbfa", "vbup", "vbap_changes", "vbap_arrivals", "vbak_extract")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        master="local[4]",
        app_name="ordertrail-tests",
        shuffle_partitions=4,
        checkpoint_dir=str(tmp_path_factory.mktemp("checkpoints")),
        extra_conf={"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("d", Decimal(v))
    if isinstance(v, datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, date):
        return ("date", v)
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in values)


def assert_same_rows(df, con: duckdb.DuckDBPyConnection, sql: str):
    got = rows_of(df.collect())
    want = rows_of(con.execute(sql).fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
    return sum(got.values())


def assert_schema(df, ddl: str):
    from pyspark.sql.types import StructType

    want = [(f.name, f.dataType.simpleString()) for f in StructType.fromDDL(ddl).fields]
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    assert got == want, f"schema differs:\n got  {got}\n want {want}"
