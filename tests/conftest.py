"""Shared fixtures: one local Spark session and helpers to compare a job with
reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession

TABLE_NAMES = (
    "crawl_pages", "download_responses", "task_runs", "weapon_catalog", "rounds", "kills",
    "damages", "grenades", "flashes", "weapon_fires", "bomb_events", "player_frames",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("replaykit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.checkpoint.dir", checkpoint)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def assert_same_rows(spark_df, sql_cols, sql_rows, columns=None):
    """Multiset equality of a Spark result and SQL rows over ``columns``."""
    columns = columns or list(sql_cols)
    got = [tuple(_norm(r[c]) for c in columns) for r in spark_df.select(*columns).collect()]
    idx = [sql_cols.index(c) for c in columns]
    want = [tuple(_norm(row[i]) for i in idx) for row in sql_rows]
    cg, cw = Counter(got), Counter(want)
    missing = list((cw - cg).elements())[:5]
    extra = list((cg - cw).elements())[:5]
    assert cg == cw, f"rows differ: {len(got)} vs {len(want)}; missing {missing}; extra {extra}"
