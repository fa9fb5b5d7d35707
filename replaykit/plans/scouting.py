"""Jobs for preparing a match: players' consistency and impact, records of teams, routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import scouting as s
from ..sources.tables import read_events
from .games import FLAG_TRADES_SQL, TEAM_FRAMES_SQL
from .stats import GAME_RESULTS_SQL

_WON_SQL = """
won AS (SELECT * FROM (SELECT archive, demo, roundNum, arg_min_null(winningSide, pos) AS side
                       FROM rounds WHERE roundNum IS NOT NULL GROUP BY ALL) WHERE side IN ('CT', 'T'))"""

PLAYER_KAST_SQL = f"""
WITH trades AS ({FLAG_TRADES_SQL}),
traded AS (SELECT k.archive, k.demo, k.roundNum, t.playerTradedSteamID AS p
           FROM trades t JOIN kills k USING (archive, demo, pos) WHERE t.isTrade),
r AS (SELECT DISTINCT archive, demo, roundNum, steamID FROM player_frames WHERE roundNum IS NOT NULL AND steamID IS NOT NULL),
good AS (SELECT archive, demo, roundNum, attackerSteamID AS steamID FROM kills WHERE attackerSide <> victimSide
         UNION SELECT archive, demo, roundNum, assisterSteamID FROM kills
         UNION SELECT archive, demo, roundNum, p FROM traded
         UNION (SELECT * FROM r EXCEPT SELECT archive, demo, roundNum, victimSteamID FROM kills))
SELECT r.steamID, count(*) AS rounds_played, count(good.steamID) AS kast_rounds, count(good.steamID) / count(*) AS kast
FROM r LEFT JOIN good USING (archive, demo, roundNum, steamID) GROUP BY r.steamID
"""

ADVANTAGE_WIN_RATES_SQL = f"""
WITH {_WON_SQL},
f AS (SELECT DISTINCT archive, demo, roundNum, ctAlivePlayers AS ct_alive, tAlivePlayers AS t_alive FROM ({TEAM_FRAMES_SQL}))
SELECT ct_alive, t_alive, count(*) AS n_rounds, count(*) FILTER (WHERE side = 'CT') AS ct_wins,
       count(*) FILTER (WHERE side = 'CT') / count(*) AS ct_win_rate
FROM f JOIN won USING (archive, demo, roundNum) GROUP BY ct_alive, t_alive
"""

KILL_IMPACT_SQL = f"""
WITH {_WON_SQL},
k AS (SELECT DISTINCT archive, demo, roundNum, pos, tick, victimSide, attackerSide, attackerSteamID, won.side
      FROM kills JOIN won USING (archive, demo, roundNum) WHERE tick IS NOT NULL AND victimSide IN ('CT', 'T')),
s AS (SELECT *, count(*) FILTER (WHERE victimSide = 'CT') OVER w AS c, count(*) FILTER (WHERE victimSide = 'T') OVER w AS t
      FROM k WINDOW w AS (PARTITION BY archive, demo, roundNum ORDER BY tick, pos ROWS UNBOUNDED PRECEDING)),
p AS (SELECT c, t, avg(CASE WHEN side = 'CT' THEN 1.0 ELSE 0.0 END) AS p
      FROM (SELECT c, t, side FROM s UNION ALL SELECT 0, 0, side FROM won) GROUP BY c, t)
SELECT s.attackerSteamID AS steamID, count(*) AS n_kills,
       round(sum(CASE s.attackerSide WHEN 'CT' THEN a.p - b.p ELSE b.p - a.p END), 9) AS impact
FROM s JOIN p a ON a.c = s.c AND a.t = s.t
JOIN p b ON b.c = s.c - (s.victimSide = 'CT')::INT AND b.t = s.t - (s.victimSide = 'T')::INT
WHERE s.attackerSteamID IS NOT NULL AND s.attackerSide IN ('CT', 'T') GROUP BY s.attackerSteamID
"""

_TEAM_GAMES_SQL = f"""
d AS (SELECT archive, demo, min(ds) AS ds, regexp_extract(replace(archive, '.rar', ''), '[^/]*$') AS match_id
      FROM rounds GROUP BY archive, demo),
kept AS (SELECT archive, demo, roundNum, arg_min_null(tTeam, pos) AS t, arg_min_null(ctTeam, pos) AS ct
         FROM rounds WHERE roundNum IS NOT NULL GROUP BY ALL),
pairs AS (SELECT archive, demo, min(team) AS team_a, max(team) AS team_b
          FROM (SELECT archive, demo, t AS team FROM kept UNION SELECT archive, demo, ct FROM kept)
          WHERE team IS NOT NULL GROUP BY archive, demo HAVING count(*) = 2),
games AS (SELECT * FROM ({GAME_RESULTS_SQL}) JOIN d USING (archive, demo) JOIN pairs USING (archive, demo)
          WHERE NOT EXISTS (SELECT 1 FROM d e WHERE e.match_id = d.match_id AND e.demo = d.demo AND e.ds < d.ds))"""

TEAM_MAP_RECORDS_SQL = f"""
WITH {_TEAM_GAMES_SQL},
s AS (SELECT *, team_a AS team FROM games UNION ALL SELECT *, team_b FROM games)
SELECT map_name, team, count(*) AS n_games, count(*) FILTER (WHERE winner = team) AS n_wins,
       count(*) FILTER (WHERE winner IS NULL) AS n_ties,
       sum(CASE WHEN winner = team THEN winner_rounds ELSE loser_rounds END) AS rounds_won,
       sum(CASE WHEN winner = team THEN loser_rounds ELSE winner_rounds END) AS rounds_lost,
       count(*) FILTER (WHERE winner = team) / count(*) AS win_rate
FROM s GROUP BY map_name, team
"""

SERIES_RESULTS_SQL = f"""
WITH {_TEAM_GAMES_SQL},
s AS (SELECT match_id, team_a, team_b, min(ds) AS ds, count(*) AS n_games, count(*) FILTER (WHERE winner = team_a) AS wins_a,
             count(*) FILTER (WHERE winner = team_b) AS wins_b FROM games GROUP BY match_id, team_a, team_b)
SELECT *, CASE sign(wins_a - wins_b) WHEN 1 THEN team_a WHEN -1 THEN team_b END AS winner FROM s
"""

PLACE_TRANSITIONS_SQL = """
WITH f AS (SELECT DISTINCT archive, demo, pos, roundNum, tick, steamID, mapName, side, lastPlaceName AS place FROM player_frames
           WHERE roundNum IS NOT NULL AND tick IS NOT NULL AND steamID IS NOT NULL AND isAlive AND lastPlaceName <> ''),
m AS (SELECT *, lag(place) OVER (PARTITION BY archive, demo, roundNum, steamID ORDER BY tick, pos) AS earlier FROM f)
SELECT mapName, side, earlier AS from_place, place AS to_place, count(*) AS n_moves,
       count(DISTINCT (archive, demo, roundNum)) AS n_rounds
FROM m WHERE earlier <> place GROUP BY ALL
"""


def player_kast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player, the share of rounds with a kill, an assist, survival or a traded death."""
    return s.player_kast(read_events(spark, tables_dir, "kills"), read_events(spark, tables_dir, "player_frames"))


def advantage_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often CT wins once so many players are alive on each side."""
    return s.advantage_win_rates(read_events(spark, tables_dir, "player_frames"), read_events(spark, tables_dir, "rounds"))


def kill_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player, by how much their kills changed their side's chance to win the round."""
    return s.kill_impact(read_events(spark, tables_dir, "kills"), read_events(spark, tables_dir, "rounds"))


def team_map_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's record on each map."""
    return s.team_map_records(read_events(spark, tables_dir, "rounds"))


def series_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games won by either team of each match, and its winner."""
    return s.series_results(read_events(spark, tables_dir, "rounds"))


def place_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves of living players between named places, per map and side."""
    return s.place_transitions(read_events(spark, tables_dir, "player_frames"))
