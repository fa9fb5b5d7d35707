"""Jobs for game statistics, ratings and the round win model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import stats as s
from ..sources.tables import read_events, read_table

_KEPT_ROUNDS_SQL = """
k AS (SELECT * FROM (SELECT archive, demo, roundNum, mapName, tTeam, ctTeam, winningSide,
                            CASE winningSide WHEN 'CT' THEN ctTeam WHEN 'T' THEN tTeam END AS winningTeam,
                            row_number() OVER (PARTITION BY archive, demo, roundNum ORDER BY pos) AS rn
                     FROM rounds WHERE roundNum IS NOT NULL) WHERE rn = 1)"""

GAME_RESULTS_SQL = "WITH " + _KEPT_ROUNDS_SQL + """,
g AS (SELECT archive, demo, arg_min_null(mapName, roundNum) AS map_name FROM k GROUP BY archive, demo),
t AS (SELECT DISTINCT archive, demo, team FROM (SELECT archive, demo, tTeam AS team FROM k
      UNION ALL SELECT archive, demo, ctTeam FROM k) WHERE team IS NOT NULL),
w AS (SELECT t.archive, t.demo, t.team, (SELECT count(*) FROM k WHERE k.archive = t.archive AND k.demo = t.demo
      AND k.winningTeam = t.team) AS wins FROM t),
a AS (SELECT archive, demo, max(wins) AS hi, min(wins) AS lo, count(*) AS n FROM w GROUP BY archive, demo),
top AS (SELECT w.archive, w.demo, w.team FROM w JOIN a USING (archive, demo) WHERE w.wins = a.hi),
win AS (SELECT archive, demo, CASE WHEN count(*) = 1 THEN min(team) END AS winner FROM top GROUP BY archive, demo)
SELECT g.archive, g.demo, g.map_name, win.winner, a.hi AS winner_rounds,
       CASE WHEN a.n = 1 THEN 0 ELSE a.lo END AS loser_rounds
FROM g LEFT JOIN a USING (archive, demo) LEFT JOIN win USING (archive, demo)
"""

PLAYER_GAME_STATS_SQL = """
WITH k AS (SELECT DISTINCT archive, demo, pos, attackerSteamID, victimSteamID, assisterSteamID, attackerSide,
                  victimSide, isHeadshot FROM kills),
d AS (SELECT DISTINCT archive, demo, pos, attackerSteamID, attackerSide, victimSide, hpDamageTaken FROM damages),
e AS (SELECT archive, demo, attackerSteamID AS steamID,
             CASE WHEN attackerSide IS NOT NULL AND victimSide IS NOT NULL AND attackerSide <> victimSide THEN 1 ELSE 0 END AS kills,
             0 AS deaths, 0 AS assists,
             CASE WHEN attackerSide IS NOT NULL AND victimSide IS NOT NULL AND attackerSide <> victimSide
                  AND isHeadshot THEN 1 ELSE 0 END AS headshots, 0 AS damage FROM k
      UNION ALL SELECT archive, demo, victimSteamID, 0, 1, 0, 0, 0 FROM k
      UNION ALL SELECT archive, demo, assisterSteamID, 0, 0, 1, 0, 0 FROM k
      UNION ALL SELECT archive, demo, attackerSteamID, 0, 0, 0, 0,
             CASE WHEN attackerSide IS NOT NULL AND victimSide IS NOT NULL AND attackerSide <> victimSide
                  THEN coalesce(hpDamageTaken, 0) ELSE 0 END FROM d)
SELECT archive, demo, steamID, sum(kills) AS kills, sum(deaths) AS deaths, sum(assists) AS assists,
       sum(headshots) AS headshots, sum(damage) AS damage
FROM e WHERE steamID IS NOT NULL GROUP BY archive, demo, steamID
"""

_FIRST_KILLS_SQL = """
fk AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY archive, demo, roundNum ORDER BY tick, pos) AS rn
       FROM (SELECT DISTINCT archive, demo, pos, tick, roundNum, mapName, attackerSteamID, victimSteamID FROM kills)
       WHERE tick IS NOT NULL AND roundNum IS NOT NULL) WHERE rn = 1)"""

OPENING_DUELS_SQL = "WITH " + _FIRST_KILLS_SQL + """,
r AS (SELECT mapName, attackerSteamID AS steamID, 1 AS k, 0 AS d FROM fk
      UNION ALL SELECT mapName, victimSteamID, 0, 1 FROM fk)
SELECT mapName, steamID, sum(k) AS opening_kills, sum(d) AS opening_deaths FROM r
WHERE steamID IS NOT NULL GROUP BY mapName, steamID
"""

TRADE_KILL_RATES_SQL = """
WITH k AS (SELECT DISTINCT archive, demo, pos, tick, roundNum, attackerSteamID, victimSteamID,
                  attackerSide, victimSide, attackerTeam FROM kills),
ok AS (SELECT * FROM k WHERE tick IS NOT NULL AND roundNum IS NOT NULL AND attackerSteamID IS NOT NULL
       AND victimSteamID IS NOT NULL AND attackerSide IS NOT NULL AND victimSide IS NOT NULL),
tr AS (SELECT DISTINCT kk.archive, kk.demo, kk.pos FROM ok kk JOIN ok e ON e.archive = kk.archive
       AND e.demo = kk.demo AND e.roundNum = kk.roundNum AND e.attackerSteamID = kk.victimSteamID
       AND e.victimSide = kk.attackerSide AND e.tick >= kk.tick - 384 AND e.tick < kk.tick
       WHERE kk.victimSide <> kk.attackerSide)
SELECT k.attackerTeam AS team, count(*) AS n_kills, count(tr.pos) AS n_trades,
       count(tr.pos) / count(*) AS trade_rate
FROM k LEFT JOIN tr USING (archive, demo, pos) WHERE k.attackerTeam IS NOT NULL GROUP BY k.attackerTeam
"""

_BUY = ("CASE WHEN {v} < 5000 THEN 'eco' WHEN {v} < 10000 THEN 'semi_eco' WHEN {v} < 20000 THEN 'semi_buy' "
        "WHEN {v} IS NOT NULL THEN 'full_buy' END")

BUY_TYPE_WIN_RATES_SQL = f"""
WITH r AS (SELECT DISTINCT archive, demo, pos, ctFreezeTimeEndEqVal, tFreezeTimeEndEqVal, winningSide FROM rounds
           WHERE winningSide IN ('CT', 'T')),
s AS (SELECT 'CT' AS side, {_BUY.format(v='ctFreezeTimeEndEqVal')} AS buy_type,
             CASE WHEN winningSide = 'CT' THEN 1 ELSE 0 END AS won FROM r
      UNION ALL SELECT 'T', {_BUY.format(v='tFreezeTimeEndEqVal')},
             CASE WHEN winningSide = 'T' THEN 1 ELSE 0 END FROM r)
SELECT side, buy_type, count(*) AS n_rounds, sum(won) AS n_wins, sum(won) / count(*) AS win_rate
FROM s WHERE buy_type IS NOT NULL GROUP BY side, buy_type
"""

BOMB_SITE_OUTCOMES_SQL = """
WITH p AS (SELECT DISTINCT archive, demo, roundNum, mapName, bombSite FROM bomb_events
           WHERE roundNum IS NOT NULL AND bombAction = 'plant' AND bombSite IS NOT NULL),
o AS (SELECT archive, demo, roundNum, max(CASE WHEN bombAction = 'defuse' THEN 1 ELSE 0 END) AS defused,
             max(CASE WHEN bombAction = 'explode' THEN 1 ELSE 0 END) AS exploded
      FROM bomb_events WHERE roundNum IS NOT NULL GROUP BY archive, demo, roundNum)
SELECT p.mapName, p.bombSite, count(*) AS n_planted, sum(coalesce(o.defused, 0)) AS n_defused,
       sum(coalesce(o.exploded, 0)) AS n_exploded
FROM p LEFT JOIN o USING (archive, demo, roundNum) GROUP BY p.mapName, p.bombSite
"""

UTILITY_USAGE_SQL = """
SELECT archive, demo, throwerTeam, grenadeType, count(*) AS n_thrown,
       avg((destroyTick - throwTick) / 128.0) AS mean_airtime_s
FROM (SELECT DISTINCT archive, demo, pos, throwerTeam, grenadeType, throwTick, destroyTick FROM grenades)
GROUP BY archive, demo, throwerTeam, grenadeType
"""

WEAPON_CLASS_KILLS_SQL = """
SELECT k.mapName, c.weapon_class AS weaponClass, count(*) AS n_kills
FROM (SELECT DISTINCT archive, demo, pos, weapon, mapName FROM kills) k
LEFT JOIN weapon_catalog c ON c.weapon = k.weapon GROUP BY k.mapName, c.weapon_class
"""

FLASH_EFFECTIVENESS_SQL = """
WITH f AS (SELECT DISTINCT archive, demo, pos, tick, roundNum, attackerSteamID, attackerName, attackerTeam,
                  attackerSide, playerSteamID, playerSide, flashDuration FROM flashes),
k AS (SELECT DISTINCT archive, demo, pos, tick, roundNum, victimSteamID FROM kills),
cov AS (SELECT k.archive, k.demo, k.pos, f.attackerSteamID,
               row_number() OVER (PARTITION BY k.archive, k.demo, k.pos ORDER BY f.tick DESC, f.pos DESC) AS rn
        FROM k JOIN f ON f.archive = k.archive AND f.demo = k.demo AND f.roundNum = k.roundNum
             AND f.playerSteamID = k.victimSteamID AND f.flashDuration IS NOT NULL AND NOT isnan(f.flashDuration)
             AND f.tick <= k.tick AND k.tick <= f.tick + f.flashDuration * 128),
fk AS (SELECT attackerSteamID AS steamID, count(*) AS n FROM cov WHERE rn = 1 AND attackerSteamID IS NOT NULL
       GROUP BY attackerSteamID),
t AS (SELECT attackerSteamID AS steamID,
             count(*) FILTER (WHERE attackerSide IS NOT NULL AND playerSide IS NOT NULL AND attackerSide <> playerSide)
               AS n_enemies_blinded,
             count(*) FILTER (WHERE attackerSide = playerSide AND playerSteamID <> attackerSteamID) AS n_team_blinded,
             coalesce(sum(flashDuration) FILTER (WHERE attackerSide IS NOT NULL AND playerSide IS NOT NULL
               AND attackerSide <> playerSide AND flashDuration IS NOT NULL AND NOT isnan(flashDuration)), 0.0)
               AS enemy_blind_s
      FROM f WHERE attackerSteamID IS NOT NULL GROUP BY attackerSteamID)
SELECT t.steamID, t.n_enemies_blinded, t.n_team_blinded, t.enemy_blind_s, coalesce(fk.n, 0) AS n_flash_kills
FROM t LEFT JOIN fk USING (steamID)
"""

AVERAGE_DAMAGE_PER_ROUND_SQL = """
WITH RECURSIVE h AS (SELECT DISTINCT archive, demo, pos, roundNum, victimSteamID, tick, hpDamage, attackerSteamID,
                            attackerSide, victimSide FROM damages),
o AS (SELECT *, row_number() OVER (PARTITION BY archive, demo, roundNum, victimSteamID ORDER BY tick, pos) AS i
      FROM h WHERE tick IS NOT NULL AND roundNum IS NOT NULL AND victimSteamID IS NOT NULL),
walk(archive, demo, roundNum, victimSteamID, i, pos, t, s) AS (
  SELECT archive, demo, roundNum, victimSteamID, i, pos,
         CASE WHEN hpDamage IS NOT NULL THEN least(hpDamage, 100) END,
         coalesce(CASE WHEN hpDamage IS NOT NULL THEN least(hpDamage, 100) END, 0)
  FROM o WHERE i = 1
  UNION ALL
  SELECT o.archive, o.demo, o.roundNum, o.victimSteamID, o.i, o.pos,
         CASE WHEN o.hpDamage IS NOT NULL THEN least(o.hpDamage, greatest(0, 100 - w.s)) END,
         w.s + coalesce(CASE WHEN o.hpDamage IS NOT NULL THEN least(o.hpDamage, greatest(0, 100 - w.s)) END, 0)
  FROM walk w JOIN o ON o.archive = w.archive AND o.demo = w.demo AND o.roundNum = w.roundNum
       AND o.victimSteamID = w.victimSteamID AND o.i = w.i + 1),
dmg AS (SELECT h.attackerSteamID AS steamID, sum(coalesce(w.t, 0)) AS damage FROM h
        LEFT JOIN walk w ON w.archive = h.archive AND w.demo = h.demo AND w.pos = h.pos
        WHERE h.attackerSteamID IS NOT NULL AND h.attackerSide IS NOT NULL AND h.victimSide IS NOT NULL
          AND h.attackerSide <> h.victimSide GROUP BY h.attackerSteamID),
rp AS (SELECT steamID, count(*) AS rounds_played FROM (SELECT DISTINCT archive, demo, roundNum, steamID
       FROM player_frames WHERE roundNum IS NOT NULL AND steamID IS NOT NULL) GROUP BY steamID)
SELECT rp.steamID, rp.rounds_played, coalesce(dmg.damage, 0) AS damage,
       coalesce(dmg.damage, 0) / rp.rounds_played AS adr
FROM rp LEFT JOIN dmg USING (steamID)
"""

HEADSHOT_RATE_BY_WEAPON_SQL = """
SELECT weapon, count(*) AS n_kills, count(*) FILTER (WHERE isHeadshot) AS n_headshots,
       count(*) FILTER (WHERE isHeadshot) / count(*) AS headshot_rate
FROM (SELECT DISTINCT archive, demo, pos, weapon, isHeadshot FROM kills) GROUP BY weapon
"""

POSITION_HEATMAP_SQL = """
SELECT mapName, side, CAST(floor(x / 256) AS BIGINT) AS cell_x, CAST(floor(y / 256) AS BIGINT) AS cell_y,
       count(*) AS n_states
FROM (SELECT DISTINCT archive, demo, pos, mapName, side, x, y, isAlive FROM player_frames)
WHERE isAlive AND x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)
  AND mapName IS NOT NULL AND side IS NOT NULL
GROUP BY ALL
"""

# Exact distinct counts; the job's estimates are checked against these within 5%.
EXACT_DISTINCT_PLAYERS_SQL = """
SELECT ds, count(DISTINCT steamID) AS n_players FROM player_frames GROUP BY ds
"""

# Exact quantiles by rank ceil(q * n); the job returns values within 1% of rank.
EXACT_ROUND_DURATION_QUANTILES_SQL = """
WITH r AS (SELECT DISTINCT archive, demo, pos, mapName, (endTick - freezeTimeEndTick) / 128.0 AS d FROM rounds
           WHERE mapName IS NOT NULL AND freezeTimeEndTick IS NOT NULL AND endTick IS NOT NULL),
o AS (SELECT mapName, d, row_number() OVER (PARTITION BY mapName ORDER BY d) AS i, count(*) OVER (PARTITION BY mapName) AS n
      FROM r)
SELECT mapName, max(n) AS n_rounds, max(CASE WHEN i = CAST(ceil(0.5 * n) AS BIGINT) THEN d END) AS p50_s,
       max(CASE WHEN i = CAST(ceil(0.9 * n) AS BIGINT) THEN d END) AS p90_s
FROM o GROUP BY mapName
"""


MULTI_KILL_ROUNDS_SQL = """
WITH k AS (SELECT DISTINCT archive, demo, pos, roundNum, attackerSteamID, attackerSide, victimSide FROM kills
           WHERE roundNum IS NOT NULL AND attackerSteamID IS NOT NULL AND attackerSide IS NOT NULL
             AND victimSide IS NOT NULL AND attackerSide <> victimSide),
r AS (SELECT archive, demo, roundNum, attackerSteamID, count(*) AS n FROM k GROUP BY ALL)
SELECT attackerSteamID AS steamID, count(*) AS n_rounds_with_kills, count(*) FILTER (WHERE n = 2) AS n_2k,
       count(*) FILTER (WHERE n = 3) AS n_3k, count(*) FILTER (WHERE n = 4) AS n_4k,
       count(*) FILTER (WHERE n >= 5) AS n_5k
FROM r GROUP BY attackerSteamID
"""


CLUTCH_ROUNDS_SQL = """
WITH r AS (SELECT DISTINCT archive, demo, pos, roundNum, tick, side, steamID, isAlive FROM player_frames
           WHERE roundNum IS NOT NULL AND tick IS NOT NULL AND steamID IS NOT NULL AND side IN ('CT', 'T')),
t AS (SELECT archive, demo, roundNum, tick,
             count(*) FILTER (WHERE side = 'CT' AND isAlive) AS ct, count(*) FILTER (WHERE side = 'T' AND isAlive) AS tt,
             max(CASE WHEN side = 'CT' AND isAlive THEN steamID END) AS ct_p,
             max(CASE WHEN side = 'T' AND isAlive THEN steamID END) AS t_p
      FROM r GROUP BY archive, demo, roundNum, tick),
s AS (SELECT archive, demo, roundNum, tick, 'CT' AS side, ct AS own, tt AS enemies, ct_p AS steamID FROM t
      UNION ALL SELECT archive, demo, roundNum, tick, 'T', tt, ct, t_p FROM t),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY archive, demo, roundNum, side ORDER BY tick) AS rn
                     FROM s WHERE own = 1 AND enemies >= 1) WHERE rn = 1),
w AS (SELECT * FROM (SELECT archive, demo, roundNum, winningSide,
                            row_number() OVER (PARTITION BY archive, demo, roundNum ORDER BY pos) AS rn
                     FROM rounds WHERE roundNum IS NOT NULL) WHERE rn = 1),
j AS (SELECT c.steamID, c.enemies, coalesce(w.winningSide = c.side, false) AS won
      FROM c LEFT JOIN w USING (archive, demo, roundNum))
SELECT steamID, count(*) AS n_clutches, count(*) FILTER (WHERE won) AS n_won,
       count(*) FILTER (WHERE won AND enemies >= 2) AS n_won_vs_two_or_more
FROM j GROUP BY steamID
"""


def game_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each game's winner (NULL on a tie) and final round score."""
    return s.game_results(read_events(spark, tables_dir, "rounds"))


def player_game_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player and game: kills, deaths, assists, headshots and damage to enemies."""
    return s.player_game_stats(read_events(spark, tables_dir, "kills"), read_events(spark, tables_dir, "damages"))


def opening_duels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per map and player: opening kills made and suffered."""
    return s.opening_duels(read_events(spark, tables_dir, "kills"))


def trade_kill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team, the share of its kills that were trades."""
    return s.trade_kill_rates(read_events(spark, tables_dir, "kills"))


def buy_type_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate of each side by buy type."""
    return s.buy_type_win_rates(read_events(spark, tables_dir, "rounds"))


def bomb_site_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per map and bomb site: planted rounds, defuses and explosions."""
    return s.bomb_site_outcomes(read_events(spark, tables_dir, "bomb_events"))


def utility_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game, team and grenade type: count and mean airtime."""
    return s.utility_usage(read_events(spark, tables_dir, "grenades"))


def weapon_class_kills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kills per map and weapon class."""
    return s.weapon_class_kills(read_events(spark, tables_dir, "kills"),
                                read_table(spark, tables_dir, "weapon_catalog"))


def flash_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flash thrower: players blinded, enemy blind time and kills on blinded victims."""
    return s.flash_effectiveness(read_events(spark, tables_dir, "flashes"), read_events(spark, tables_dir, "kills"))


def average_damage_per_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player, capped damage to enemies per round played."""
    return s.average_damage_per_round(read_events(spark, tables_dir, "damages"),
                                      read_events(spark, tables_dir, "player_frames"))


def headshot_rate_by_weapon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weapon, kills and headshot share."""
    return s.headshot_rate_by_weapon(read_events(spark, tables_dir, "kills"))


def approx_distinct_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct players per day."""
    return s.approx_distinct_players(read_events(spark, tables_dir, "player_frames"))


def approx_round_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of round playing time per map."""
    return s.approx_round_duration_quantiles(read_events(spark, tables_dir, "rounds"))


def position_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Living players per map, side and 256-unit grid cell."""
    return s.position_heatmap(read_events(spark, tables_dir, "player_frames"))


def round_win_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that CT wins each round, from both sides' equipment values."""
    return s.round_win_model(read_events(spark, tables_dir, "rounds"))


def team_elo_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team Elo ratings from all game results in time order."""
    return s.team_elo_ratings(read_events(spark, tables_dir, "rounds"))


def multi_kill_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player, rounds with two, three, four and five or more enemy kills."""
    return s.multi_kill_rounds(read_events(spark, tables_dir, "kills"))


def clutch_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player, clutches (last living player of the side against enemies) played and won."""
    return s.clutch_rounds(read_events(spark, tables_dir, "player_frames"), read_events(spark, tables_dir, "rounds"))
