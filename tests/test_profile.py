"""Column profiles: a small table worked out by hand, and loaded tables counted in plain Python."""

from __future__ import annotations

import math

from replaykit.operators.quality import column_profile
from replaykit.plans import loads, quality
from replaykit.schemas import TABLES

from .conftest import duckdb_rows, tables_dir


def test_profile_of_odd_values(spark):
    rows = [(0.0, "NaN", True), (-0.0, "", True), (float("nan"), " ", None), (float("nan"), "nan", True), (None, None, True)]
    df = spark.createDataFrame(rows, "x double, `a.b` string, flag boolean")
    assert sorted(tuple(r) for r in column_profile(df).collect()) == [
        (1, "x", 5, 1, 2, 2), (2, "a.b", 5, 1, 0, 4), (3, "flag", 5, 1, 0, 1)]
    assert sorted(tuple(r) for r in column_profile(df.limit(0)).collect()) == [
        (1, "x", 0, 0, 0, 0), (2, "a.b", 0, 0, 0, 0), (3, "flag", 0, 0, 0, 0)]


def test_profile_of_loaded_tables(spark):
    d = tables_dir("odd")
    got = {(r["table_name"], r["column_name"]): tuple(r)[3:] for r in quality.profile_tables(spark, d).collect()}
    want = {}
    for table in TABLES:
        columns, rows = duckdb_rows(d, getattr(loads, f"LOAD_{table.upper()}_SQL"))
        for i, name in enumerate(columns):
            known = [r[i] for r in rows if r[i] is not None]
            nans = sum(isinstance(v, float) and math.isnan(v) for v in known)
            different = {v for v in known if not (isinstance(v, float) and math.isnan(v))}
            want[table, name] = (len(rows), len(rows) - len(known), nans, len(different) + (nans > 0))
    assert got == want
