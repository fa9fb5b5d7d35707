"""Derived game columns on small rounds worked out by hand."""

from __future__ import annotations

from replaykit.operators import games as g

ROW = "archive string, demo string, roundNum int, pos int, tick int, "
PEOPLE = ", ".join(f"{p}{c} string" for p in ("attacker", "victim") for c in ("SteamID", "Side", "Name", "Team"))


def by_pos(df, *columns):
    return {r["pos"]: tuple(r[c] for c in columns) for r in df.collect()}


def kill(pos, tick, attacker, attacker_side, victim, victim_side, n=1):
    return ("a", "d", n, pos, tick, attacker, attacker_side, attacker, None, victim, victim_side, victim, None)


def test_trades_need_an_earlier_casualty_within_three_seconds(spark):
    rows = [
        kill(0, 1000, "t1", "T", "c1", "CT"), kill(1, 1000, "t1", "T", "c2", "CT"),
        kill(2, 1384, "c3", "CT", "t1", "T"),     # exactly three seconds later; c2 has the larger pos
        kill(3, 2000, "t2", "T", "c4", "CT"), kill(4, 2385, "c5", "CT", "t2", "T"),   # one tick too late
        kill(5, 3000, "t3", "T", "c6", "CT"), kill(6, 3000, "c7", "CT", "t3", "T"),   # same tick
        kill(7, 4000, "t4", "T", "t5", "T"), kill(8, 4001, "c8", "CT", "t4", "T"),    # its victim killed a mate
        kill(9, 5000, "t6", "T", "c9", "CT"), kill(10, 5001, "c8", "CT", "t6", "T", 2),   # another round
        kill(11, None, "c8", "CT", "t1", "T"), kill(12, 1001, "c8", None, "t1", "T"),
    ]
    got = by_pos(g.flag_trades(spark.createDataFrame(rows + rows[:3], ROW + PEOPLE)), "isTrade", "playerTradedSteamID")
    assert got == {pos: (pos == 2, "c2" if pos == 2 else None) for pos in range(13)}


def test_damage_is_capped_at_what_is_left(spark):
    hits = [("a", "d", 1, pos, tick, victim, hp, armor) for pos, tick, victim, hp, armor in [
        (0, 30, "v", 50, 10), (1, 10, "v", 70, None), (2, 40, "v", 5, 95), (3, 20, "v", None, 0),
        (4, 10, "w", 140, 3), (5, None, "v", 90, 90), (6, 5, None, 90, 90)]]
    hits.append(("a", "d", 2, 7, 50, "v", 60, 1))
    df = spark.createDataFrame(hits + hits[:2], ROW + "victimSteamID string, hpDamage int, armorDamage int")
    assert by_pos(g.cap_damage(df), "hpDamageTaken", "armorDamageTaken") == {
        1: (70, None), 3: (None, 0), 0: (30, 10), 2: (0, 90), 4: (100, 3), 5: (None, None), 6: (None, None), 7: (60, 1)}


def test_scores_follow_teams_over_the_side_swap(spark):
    rounds = [("a", "d", *r) for r in [
        (1, 0, "A", "B", "T"), (2, 1, "A", "B", "CT"), (2, 9, "A", "B", "T"), (3, 2, "B", "A", "CT"),
        (4, 3, "B", "A", None), (5, 4, "B", "A", "T"), (None, 5, "A", "B", "T")]]
    df = spark.createDataFrame(rounds, "archive string, demo string, roundNum int, pos int, tTeam string, ctTeam string, winningSide string")
    got = {r["roundNum"]: tuple(r)[3:] for r in g.round_scores(df).collect()}
    assert got == {1: ("A", "B", 0, 0, 1, 0), 2: ("B", "A", 1, 0, 1, 1), 3: ("A", "B", 1, 1, 1, 2),
                   4: (None, None, 1, 2, 1, 2), 5: ("B", "A", 1, 2, 2, 2)}


def test_economy_takes_each_players_last_state(spark):
    states = [("a", "d", 1, *s) for s in [
        (0, 10, "p", "CT", 1, 10, 100), (1, 20, "p", "CT", 2, 20, 200), (2, 20, "p", "CT", 3, None, 300),
        (3, 5, "q", "CT", 4, 40, 400), (4, None, "q", "CT", 9, 9, 9), (5, 30, None, "T", 9, 9, 9), (6, 30, "q", None, 9, 9, 9)]]
    df = spark.createDataFrame(states + states[:3], ROW + "steamID string, side string, equipmentValueRoundStart int, "
                               "equipmentValueFreezetimeEnd int, cashSpendThisRound int")
    assert [tuple(r)[3:] for r in g.round_economy(df).collect()] == [(7, 40, 700, None, None, None)]


def test_team_state_counts_the_living(spark):
    states = [("a", "d", 1, *s) for s in [
        (0, 10, "CT", "b", True, 100, 1, None, 1, 0), (1, 10, "CT", "B", True, None, 0, 0, 0, 2), (2, 10, "CT", "c", False, 500, 1, 1, 1, 1),
        (3, 10, "ct", "a", True, 7, 1, 1, 1, 1), (4, None, "T", "a", True, 7, 1, 1, 1, 1)]]
    df = spark.createDataFrame(states + states[:1], ROW + "side string, teamName string, isAlive boolean, equipmentValue int, "
                               "flashGrenades int, smokeGrenades int, heGrenades int, fireGrenades int")
    row = g.team_frames(df).collect()
    assert len(row) == 1
    assert [row[0][c] for c in ("ctTeamName", "ctEqVal", "ctAlivePlayers", "tTeamName", "tEqVal", "tAlivePlayers", "tUtility")] == [
        "B", 100, 2, None, 0, 0, 0]


def test_kills_get_the_latest_state_at_or_before_them(spark):
    kills = spark.createDataFrame([kill(0, 20, "p", "CT", "q", "T"), kill(1, 5, "p", "CT", None, "T"), kill(2, 25, "p", "CT", "q", "T", 2)],
                                  ROW + PEOPLE)
    states = [("a", "d", 1, pos, tick, player, name, None, None, *[float(pos)] * 5) for pos, tick, player, name in [
        (0, 10, "p", "early"), (1, 20, "p", "lower pos"), (2, 20, "p", "at the kill"), (3, 21, "p", "after"), (4, 3, "q", None), (5, None, "q", "x")]]
    df = spark.createDataFrame(states, ROW + "steamID string, name string, team string, side string, x double, y double, z double, viewX double, viewY double")
    got = {(r["pos"], r["role"]): (r["state_tick"], r["name"], r["x"]) for r in g.attach_player_state(kills, df).collect()}
    none = (None, None, None)
    assert got == {(0, "attacker"): (20, "at the kill", 2.0), (0, "victim"): (3, None, 4.0), (1, "attacker"): none,
                   (1, "victim"): none, (2, "attacker"): none, (2, "victim"): none}
