"""Properties of the loads and plans.

* The conflict-ignore load equals an independent model: SQLite with a unique
  index and ``ON CONFLICT DO NOTHING`` (NULLs never conflict there either), fed
  the rows in first-wins order.
* Loading twice adds exactly the rows with a NULL key part.
* Results do not depend on the number of shuffle partitions.
* The derived-column jobs plan no Cartesian or nested-loop join and run no
  Python stage.
"""

from __future__ import annotations

import sqlite3

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from replaykit.operators.load import load_table, plan_load, read_target
from replaykit.plans import games, stats
from replaykit.schemas import spec
from replaykit.session import new_run_folder

from .conftest import tables_dir

# Small made-up bomb event rows: two archives, two maps, ticks that collide,
# NULL ticks and maps, and repeated positions.
ARCHIVES = ["/tmp/2024-01-01/7.rar", "/tmp/2024-01-02/7.rar", "/tmp/2024-01-01/8.rar"]
row_strategy = st.tuples(
    st.sampled_from(ARCHIVES), st.sampled_from(["a.dem", "b.dem"]), st.integers(0, 6),
    st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.sampled_from(["de_x", "de_y"])),
    st.sampled_from(["plant", "defuse", "drop"]),
)


def _frame(spark, rows):
    out = []
    for archive, demo, pos, tick, map_name, action in rows:
        ds = archive.split("/")[2]
        out.append((ds, archive, demo, pos, tick, float(pos), "0:10", "7656119800000000" + str(pos % 10),
                    "player", "team", 1.0, 2.0, 3.0, action, None, 1, map_name))
    schema = ("ds STRING, archive STRING, demo STRING, pos INT, tick INT, seconds DOUBLE, clockTime STRING, "
              "playerSteamID STRING, playerName STRING, playerTeam STRING, playerX DOUBLE, playerY DOUBLE, "
              "playerZ DOUBLE, bombAction STRING, bombSite STRING, roundNum INT, mapName STRING")
    return spark.createDataFrame(out, schema)


def _sqlite_model(rows):
    # A parser row repeated with the same (archive, demo, pos) is the same row.
    unique = {}
    for r in rows:
        unique.setdefault((r[0], r[1], r[2]), r)
    con = sqlite3.connect(":memory:")
    con.execute("CREATE TABLE t (matchID TEXT, tick INT, mapName TEXT, archive TEXT, demo TEXT, pos INT)")
    con.execute("CREATE UNIQUE INDEX k ON t (matchID, tick, mapName)")
    ordered = sorted(rows, key=lambda r: (r[0], r[1], r[2]))
    for archive, demo, pos, tick, map_name, _ in ordered:
        match_id = archive.replace(".rar", "").rsplit("/", 1)[-1]
        con.execute("INSERT INTO t VALUES (?, ?, ?, ?, ?, ?) ON CONFLICT DO NOTHING",
                    (match_id, tick, map_name, archive, demo, pos))
    keyed = [r for r in con.execute("SELECT matchID, tick, mapName FROM t WHERE tick IS NOT NULL AND mapName IS NOT NULL")]
    return sorted(keyed), len(unique)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row_strategy, min_size=1, max_size=25))
def test_load_equals_sqlite_model(spark, rows):
    kept = plan_load(_frame(spark, rows), "bomb_events").kept
    got = sorted((r["matchID"], r["tick"], r["mapName"]) for r in kept.collect()
                 if r["tick"] is not None and r["mapName"] is not None)
    want, _ = _sqlite_model(rows)
    assert got == want
    # Rows with a NULL key part all stay, repeats included.
    n_null = sum(1 for r in rows if r[3] is None or r[4] is None)
    assert kept.filter("tick IS NULL OR mapName IS NULL").count() == n_null


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row_strategy, min_size=1, max_size=20))
def test_second_load_adds_only_null_key_rows(spark, rows):
    location = new_run_folder(spark, "prop-reload")
    df = _frame(spark, rows)
    load_table(spark, df, location, "bomb_events")
    first = read_target(spark, location, "bomb_events").count()
    load_table(spark, df, location, "bomb_events")
    second = read_target(spark, location, "bomb_events").count()
    n_null = sum(1 for r in rows if r[3] is None or r[4] is None)
    assert second - first == n_null


def test_results_do_not_depend_on_partitioning(spark):
    d = tables_dir("odd")
    jobs = [games.flag_trades, games.cap_damage, games.round_scores, stats.game_results, games.attribute_flashes]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results[n] = [sorted(map(tuple, job(spark, d).collect()), key=repr) for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results["1"] == results["13"]


def test_derived_jobs_plan_no_pairs_and_no_python(spark):
    d = tables_dir("odd")
    jobs = [games.sample_frames, games.flag_trades, games.classify_buys, games.assign_rounds, games.round_clock,
            games.flag_first_kill, games.combat_flags, games.attack_distance, games.attach_player_state,
            games.attribute_flashes, games.pair_grenades, games.cap_damage, games.round_scores,
            games.round_economy, games.team_frames, games.classify_weapons]
    for job in jobs:
        plan = job(spark, d)._jdf.queryExecution().executedPlan().toString()
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "ArrowEvalPython", "BatchEvalPython",
                    "MapInPandas", "FlatMapGroupsInPandas"):
            assert bad not in plan, (job.__name__, bad)


def test_key_spec_matches_declared_keys():
    assert spec("kills").key == ("matchID", "tick", "mapName")
    assert spec("rounds").key == ("matchID", "startTick")
    assert spec("weapon_fires").key == ("matchID", "tick", "playerSteamID", "mapName")
    assert spec("grenades").key == ("matchID", "throwTick", "mapName")
