"""Derived game columns against reference SQL on the regular and the odd tables."""

from __future__ import annotations

import re

import pytest

from replaykit.plans import games

from .conftest import assert_same_rows, duckdb_rows, tables_dir

CASES = [
    (games.sample_frames, games.SAMPLE_FRAMES_SQL),
    (games.flag_trades, games.FLAG_TRADES_SQL),
    (games.classify_buys, games.CLASSIFY_BUYS_SQL),
    (games.assign_rounds, games.ASSIGN_ROUNDS_SQL),
    (games.round_clock, games.ROUND_CLOCK_SQL),
    (games.flag_first_kill, games.FLAG_FIRST_KILL_SQL),
    (games.combat_flags, games.COMBAT_FLAGS_SQL),
    (games.attack_distance, games.ATTACK_DISTANCE_SQL),
    (games.attach_player_state, games.ATTACH_PLAYER_STATE_SQL),
    (games.attribute_flashes, games.ATTRIBUTE_FLASHES_SQL),
    (games.cap_damage, games.CAP_DAMAGE_SQL),
    (games.round_scores, games.ROUND_SCORES_SQL),
    (games.round_economy, games.ROUND_ECONOMY_SQL),
    (games.team_frames, games.TEAM_FRAMES_SQL),
    (games.classify_weapons, games.CLASSIFY_WEAPONS_SQL),
    (games.pair_grenades, games.PAIR_GRENADES_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_game_job_matches_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    cols, rows = duckdb_rows(d, sql)
    assert_same_rows(job(spark, d), cols, rows)


def test_long_intervals_take_the_exact_path(spark):
    # Made-up rounds and events: one round far longer than the bucketed join
    # takes, nested around a short one, so both paths must agree on the winner.
    from replaykit.operators import games as g

    rounds = spark.createDataFrame(
        [("a", "d", 0, 1, 0, 10_000_000), ("a", "d", 1, 2, 500, 900), ("a", "d", 2, None, 0, 5)],
        "archive STRING, demo STRING, pos INT, roundNum INT, startTick INT, endOfficialTick INT")
    events = spark.createDataFrame(
        [("kills", "a", "d", 0, 600), ("kills", "a", "d", 1, 5_000_000), ("kills", "a", "d", 2, None),
         ("kills", "a", "d", 3, 20_000_000)],
        "table_name STRING, archive STRING, demo STRING, pos INT, tick INT")
    got = {r["pos"]: r["roundNum"] for r in g.assign_rounds(events, rounds).collect()}
    assert got == {0: 2, 1: 1, 2: None, 3: None}


def test_long_flash_takes_the_exact_path(spark):
    # Made-up kills and flashes: a flash lasting far longer than the bucketed join
    # takes still covers a much later kill; a later short flash has ended by then.
    from replaykit.operators import games as g

    kill_cols = ("archive STRING, demo STRING, pos INT, tick INT, roundNum INT, attackerSteamID STRING, "
                 "victimSteamID STRING")
    kills = spark.createDataFrame([("a", "d", 0, 900_000, 1, "p1", "p2"), ("a", "d", 1, 100, 1, "p2", "p1")],
                                  kill_cols)
    flash_cols = ("archive STRING, demo STRING, pos INT, tick INT, roundNum INT, playerSteamID STRING, "
                  "flashDuration DOUBLE, attackerSteamID STRING, attackerName STRING, attackerTeam STRING, "
                  "attackerSide STRING")
    flashes = spark.createDataFrame([
        ("a", "d", 0, 10, 1, "p2", 100_000.0, "t1", "long", "A", "T"),
        ("a", "d", 1, 800_000, 1, "p2", 1.0, "t2", "short", "A", "T"),
        ("a", "d", 2, 50, 1, "p1", 2.0, "t3", "mate", "B", "CT"),
    ], flash_cols)
    got = {r["pos"]: (r["victimBlinded"], r["attackerBlinded"], r["flashThrowerSteamID"])
           for r in g.attribute_flashes(kills, flashes).collect()}
    assert got == {0: (True, False, "t1"), 1: (True, True, "t3")}


def test_states_are_spread_by_their_size(spark):
    # Made-up states, planned only: four times as many rows must go to four times as many tasks.
    from replaykit.operators import games as g

    def tasks(n):
        event = ["'a' archive", "'d' demo", "cast(id as int) pos", "1 roundNum", "cast(id as int) tick"]
        states = spark.range(n).selectExpr(*event, "id steamID", "'n' name", "'t' team", "'CT' side",
                                           *[f"1.0D {c}" for c in ("x", "y", "z", "viewX", "viewY")])
        kills = spark.range(10).selectExpr(*event, "id attackerSteamID", "id victimSteamID")
        plan = g.attach_player_state(kills, states)._jdf.queryExecution().optimizedPlan().toString()
        return max(int(found) for found in re.findall(r"RepartitionByExpression \[.*\], (\d+)", plan))

    assert tasks(40_000_000) == pytest.approx(4 * tasks(10_000_000), rel=0.05)


def test_states_that_compress_well_are_spread_by_their_rows(spark, tmp_path):
    # Made-up states that are all alike: eight million take next to nothing on disk, but not in memory.
    from replaykit.operators import games as g

    event = ["'a' archive", "'d' demo", "1 pos", "1 roundNum", "1 tick"]
    spark.range(8_000_000).selectExpr(*event, "1L steamID", "'n' name", "'t' team", "'CT' side",
                                      *[f"1.0D {c}" for c in ("x", "y", "z", "viewX", "viewY")]
                                      ).write.parquet(str(tmp_path / "states"))
    kills = spark.range(10).selectExpr(*event, "id attackerSteamID", "id victimSteamID")
    plan = g.attach_player_state(kills, spark.read.parquet(str(tmp_path / "states")))._jdf.queryExecution()
    parts = max(int(n) for n in re.findall(r"RepartitionByExpression \[.*\], (\d+)", plan.optimizedPlan().toString()))
    assert 8_000_000 / parts <= 500_000


def test_parts_grow_before_writing_tasks_must_sort(spark):
    # Planned only: the row counts are made up.
    from replaykit.operators.sizing import spread_by_rows

    def parts(rows):
        plan = spread_by_rows(spark.range(1), rows, "id", task_rows=1000)._jdf.queryExecution().optimizedPlan()
        return int(re.search(r"RepartitionByExpression \[.*\], (\d+)", plan.toString())[1])

    assert [parts(n) for n in (100_000, 200_000, 2_000_000, 4_000_000)] == [100, 200, 200, 400]
