"""Match preparation statistics: small cases worked out by hand, and reference SQL."""

from __future__ import annotations

import pytest

from replaykit.operators import scouting as s
from replaykit.plans import scouting

from .conftest import assert_same_rows, duckdb_rows, tables_dir

CASES = [
    (scouting.player_kast, scouting.PLAYER_KAST_SQL),
    (scouting.advantage_win_rates, scouting.ADVANTAGE_WIN_RATES_SQL),
    (scouting.kill_impact, scouting.KILL_IMPACT_SQL),
    (scouting.team_map_records, scouting.TEAM_MAP_RECORDS_SQL),
    (scouting.series_results, scouting.SERIES_RESULTS_SQL),
    (scouting.place_transitions, scouting.PLACE_TRANSITIONS_SQL),
]

KILLS = ("archive string, demo string, roundNum int, pos int, tick int, attackerSteamID string, attackerSide string, "
         "victimSteamID string, victimSide string, assisterSteamID string, victimName string, victimTeam string")
STATES = ("archive string, demo string, roundNum int, pos int, tick int, steamID string, side string, isAlive boolean, "
          "mapName string, lastPlaceName string")
ROUNDS = ("ds string, archive string, demo string, roundNum int, pos int, mapName string, tTeam string, ctTeam string, "
          "winningSide string")


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    assert_same_rows(job(spark, d), *duckdb_rows(d, sql))


def kill(n, pos, tick, attacker, side, victim, victim_side, assister=None):
    return "a", "d", n, pos, tick, attacker, side, victim, victim_side, assister, victim, None


def state(n, pos, tick, player, side, alive=True, place=None, map_name="m"):
    return "a", "d", n, pos, tick, player, side, alive, map_name, place


def won(n, side, pos=None, archive="/tmp/x/1.rar", demo="d", ds="2022-01-01", map_name="m", t="A", ct="B"):
    return ds, archive, demo, n, n if pos is None else pos, map_name, t, ct, side


def test_kast_counts_each_round_once(spark):
    kills = spark.createDataFrame([
        kill(1, 0, 100, "t1", "T", "c1", "CT"),             # c1 is traded by c2
        kill(1, 1, 200, "c2", "CT", "t1", "T", "c1"),
        kill(2, 2, 100, "t1", "T", "c1", "CT"),             # avenged too late
        kill(2, 3, 900, "c2", "CT", "t1", "T"),
        kill(3, 4, 100, "c2", "CT", "c1", "CT"),            # team kill: no help, and c1 is dead
        kill(3, 4, 100, "c2", "CT", "c1", "CT"),
        kill(None, 5, 100, "t1", "T", "c1", "CT"),
    ], KILLS)
    states = spark.createDataFrame(
        [state(n, n * 10 + i, 1, p, "CT") for n in (1, 2, 3, 4) for i, p in enumerate(("c1", "c2", "t1"))]
        + [state(None, 99, 1, "c1", "CT"), state(1, 98, 1, None, "CT")], STATES)
    got = {r["steamID"]: (r["rounds_played"], r["kast_rounds"]) for r in s.player_kast(kills, states).collect()}
    assert got == {"c1": (4, 2), "c2": (4, 4), "t1": (4, 4)}


def test_advantage_counts_a_round_once_per_state(spark):
    states = spark.createDataFrame([
        state(1, 0, 1, "c", "CT"), state(1, 1, 1, "t", "T"), state(1, 1, 1, "t", "T"),
        state(1, 2, 2, "c", "CT"), state(1, 3, 2, "t", "T"),
        state(1, 4, 3, "c", "CT"), state(1, 5, 3, "t", "T", False),
        state(2, 6, 1, "c", "CT"), state(2, 7, 1, "t", "T", None),
        state(3, 8, 1, "c", "CT"),
    ], STATES)
    rounds = spark.createDataFrame([won(1, "CT", archive="a"), won(2, "T", 2, archive="a"), won(2, "CT", 9, archive="a"),
                                    won(3, "ct", archive="a")], ROUNDS)
    got = {(r["ct_alive"], r["t_alive"]): (r["n_rounds"], r["ct_wins"]) for r in s.advantage_win_rates(states, rounds).collect()}
    assert got == {(1, 1): (1, 1), (1, 0): (2, 1)}


def test_impact_is_the_change_of_the_chance(spark):
    # CT wins one of two rounds. After a first T death it always wins, after a first CT death never.
    kills = spark.createDataFrame([kill(1, 0, 5, "c", "CT", "t", "T"), kill(2, 1, 5, "t", "T", "c", "CT"),
                                   kill(2, 2, 6, None, "T", "c2", "CT"), kill(2, 3, None, "t", "T", "c3", "CT")], KILLS)
    rounds = spark.createDataFrame([won(1, "CT", archive="a"), won(2, "T", archive="a")], ROUNDS)
    got = {r["steamID"]: (r["n_kills"], r["impact"]) for r in s.kill_impact(kills, rounds).collect()}
    assert got == {"c": (1, 0.5), "t": (1, 0.5)}


def test_records_and_series_count_a_relisted_game_once(spark):
    first = [won(1, "T"), won(2, "T"), won(3, "CT")]
    again = [("2022-01-05", "/tmp/y/1.rar", *r[2:]) for r in first]
    tied = [won(1, "T", demo="e", t="B", ct="A"), won(2, "CT", demo="e", t="B", ct="A")]
    alone = [won(1, "T", demo="f", ct=None)]
    rounds = spark.createDataFrame(first + first[:1] + again + tied + alone, ROUNDS)
    records = {r["team"]: tuple(r)[2:7] for r in s.team_map_records(rounds).collect()}
    assert records == {"A": (2, 1, 1, 3, 2), "B": (2, 0, 1, 2, 3)}
    assert [tuple(r) for r in s.series_results(rounds).collect()] == [("1", "A", "B", "2022-01-01", 2, 1, 0, "A")]


def test_moves_pass_over_states_without_a_place(spark):
    places = ["Ramp", None, "Ramp", "", "Site", "Hall", "Site"]
    rows = [state(1, i, i, "p", "T", i != 5, place) for i, place in enumerate(places)]
    rows += [state(1, 20, 1, "q", "T", True, "Hall"), state(2, 21, 1, "p", "T", True, "Ramp"), state(2, 22, 2, "p", None, True, "Site")]
    got = s.place_transitions(spark.createDataFrame(rows + rows[:5], STATES)).collect()
    assert sorted((r["side"] or "", r["from_place"], r["to_place"], r["n_moves"], r["n_rounds"]) for r in got) == [
        ("", "Ramp", "Site", 1, 1), ("T", "Ramp", "Site", 1, 1)]
