"""Loads against reference SQL, on the regular tables and on the odd copy with
nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from replaykit.operators.load import load_table, plan_load, read_rejects, read_target, stored_keys_for
from replaykit.plans import loads
from replaykit.schemas import spec
from replaykit.session import new_run_folder
from replaykit.sources.tables import read_events

from .conftest import assert_same_rows, duckdb_rows, tables_dir

CASES = [
    (loads.load_bomb_events, loads.LOAD_BOMB_EVENTS_SQL),
    (loads.load_damages, loads.LOAD_DAMAGES_SQL),
    (loads.load_flashes, loads.LOAD_FLASHES_SQL),
    (loads.load_grenades, loads.LOAD_GRENADES_SQL),
    (loads.load_kills, loads.LOAD_KILLS_SQL),
    (loads.load_player_frames, loads.LOAD_PLAYER_FRAMES_SQL),
    (loads.load_rounds, loads.LOAD_ROUNDS_SQL),
    (loads.load_weapon_fires, loads.LOAD_WEAPON_FIRES_SQL),
    (loads.load_kills_wide, loads.LOAD_KILLS_WIDE_SQL),
    (loads.load_player_frames_wide, loads.LOAD_PLAYER_FRAMES_WIDE_SQL),
    (loads.kill_counts_after_reload, loads.KILL_COUNTS_AFTER_RELOAD_SQL),
    (loads.key_collisions, loads.KEY_COLLISIONS_SQL),
    (loads.reload_same_batch, loads.RELOAD_SAME_BATCH_SQL),
    (loads.ingest_days, loads.INGEST_DAYS_SQL),
    (loads.load_frames, loads.LOAD_FRAMES_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_load_matches_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    cols, rows = duckdb_rows(d, sql)
    assert_same_rows(job(spark, d), cols, rows)


def test_flagship_known_answer(spark):
    # Kill rows kept after first-wins, loaded twice, over the smallest tables.
    out = loads.kill_counts_after_reload(spark, tables_dir("sf0.001"))
    assert out.columns == ["ds", "matchID", "mapName", "n_kills"]
    assert out.agg(F.sum("n_kills")).first()[0] > 0


def test_reload_adds_only_null_key_rows(spark):
    out = {r["table_name"]: r for r in loads.reload_same_batch(spark, tables_dir("odd")).collect()}
    assert set(out) == set(loads.TABLES)
    for r in out.values():
        assert r["rows_second"] >= r["rows_first"]


def made_up_rows(spark, table):
    """Rows made up for the test: one replay with repeated and NULL keys, one with an overlong text."""
    schema = read_events(spark, tables_dir("odd"), table).schema
    values = {"string": "x", "boolean": False, "bigint": 1, "int": 1, "double": 1.0}
    plain = {f.name: values.get(f.dataType.simpleString()) for f in schema.fields}
    text = next(c for c in spec(table).text_columns if c in plain and c not in spec(table).key)

    def row(demo, pos, **changes):
        changed = plain | {"ds": "2024-01-01", "archive": "2024-01-01/77.rar", "demo": demo, "pos": pos} | changes
        return tuple(changed[f.name] for f in schema.fields)

    return spark.createDataFrame([
        row("good.dem", 0, tick=10), row("good.dem", 1, tick=10), row("good.dem", 2, tick=None),
        row("good.dem", 3, tick=None), row("good.dem", 4, tick=20),
        row("refused.dem", 0, tick=30), row("refused.dem", 1, tick=40, **{text: "x" * 256})], schema)


@pytest.mark.parametrize("table", ["kills", "damages", "player_frames"])
def test_load_stores_first_rows_of_accepted_replays(spark, table):
    rows, location = made_up_rows(spark, table), new_run_folder(spark, "clean-rows")
    defaulted = "tick" in spec(table).fill_zero
    kept = plan_load(rows, table).kept
    assert sorted((r["demo"], r["pos"]) for r in kept.collect()) == [
        ("good.dem", pos) for pos in ([0, 2, 4] if defaulted else [0, 2, 3, 4])]
    load_table(spark, rows, location, table, rejects_path=f"{location}/rejects")
    ticks = [r["tick"] for r in read_target(spark, location, table).collect()]
    assert sorted(t or 0 for t in ticks) == ([0, 10, 20] if defaulted else [0, 0, 10, 20])
    assert [r["item"].rsplit("/", 1)[1] for r in read_rejects(spark, f"{location}/rejects").collect()] == ["refused.dem"]


def test_wide_rows_and_stored_keys_are_filtered_before_any_shuffle(spark):
    rows, location = made_up_rows(spark, "player_frames"), new_run_folder(spark, "plans")
    load_table(spark, rows, location, "player_frames")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = plan_load(rows, "player_frames").kept
        keys = stored_keys_for(spark, kept, location, "player_frames", spec("player_frames").key)
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (kept, keys)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(archive" not in plans[0] and "BroadcastHashJoin" in plans[0]
    assert "hashpartitioning" not in plans[1] and "BroadcastHashJoin" in plans[1]
