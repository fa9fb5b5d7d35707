"""Jobs that derive the parser's game columns from the parsed event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import games as g
from ..operators.dedup import distinct_rows, union_all
from ..sources.tables import read_events, read_table

TICK_EVENT_TABLES = ("kills", "damages", "flashes", "weapon_fires", "bomb_events", "player_frames")


def _events_sql(tables, cols: str, tick_of=lambda t: "tick") -> str:
    return " UNION ALL ".join(
        f"SELECT DISTINCT '{t}' AS table_name, archive, demo, pos, {tick_of(t)} AS tick{cols} FROM {t}"
        for t in tables)


# --- reference SQL (DuckDB) -------------------------------------------------------------

SAMPLE_FRAMES_SQL = """
WITH r AS (SELECT DISTINCT archive, demo, pos, roundNum, tick, steamID FROM player_frames
           WHERE tick IS NOT NULL AND roundNum IS NOT NULL),
b AS (SELECT *, min(tick) OVER (PARTITION BY archive, demo, roundNum, floor(tick / 64)) AS first_tick FROM r)
SELECT archive, demo, pos, roundNum, tick, steamID FROM b WHERE tick = first_tick
"""

FLAG_TRADES_SQL = """
WITH k AS (SELECT DISTINCT archive, demo, pos, tick, roundNum, attackerSteamID, victimSteamID,
                  attackerSide, victimSide, victimName, victimTeam FROM kills),
ok AS (SELECT * FROM k WHERE tick IS NOT NULL AND roundNum IS NOT NULL AND attackerSteamID IS NOT NULL
       AND victimSteamID IS NOT NULL AND attackerSide IS NOT NULL AND victimSide IS NOT NULL),
m AS (SELECT kk.archive, kk.demo, kk.pos, e.victimSteamID, e.victimName, e.victimTeam, e.victimSide,
             row_number() OVER (PARTITION BY kk.archive, kk.demo, kk.pos ORDER BY e.tick DESC, e.pos DESC) AS rn
      FROM ok kk JOIN ok e ON e.archive = kk.archive AND e.demo = kk.demo AND e.roundNum = kk.roundNum
           AND e.attackerSteamID = kk.victimSteamID AND e.victimSide = kk.attackerSide
           AND e.tick >= kk.tick - 384 AND e.tick < kk.tick
      WHERE kk.victimSide <> kk.attackerSide)
SELECT k.archive, k.demo, k.pos, m.archive IS NOT NULL AS isTrade,
       m.victimSteamID AS playerTradedSteamID, m.victimName AS playerTradedName,
       m.victimTeam AS playerTradedTeam, m.victimSide AS playerTradedSide
FROM k LEFT JOIN (SELECT * FROM m WHERE rn = 1) m USING (archive, demo, pos)
"""

CLASSIFY_BUYS_SQL = """
WITH r AS (SELECT DISTINCT archive, demo, pos, ctFreezeTimeEndEqVal AS ct, tFreezeTimeEndEqVal AS t FROM rounds)
SELECT archive, demo, pos,
  CASE WHEN ct < 5000 THEN 'eco' WHEN ct < 10000 THEN 'semi_eco' WHEN ct < 20000 THEN 'semi_buy'
       WHEN ct IS NOT NULL THEN 'full_buy' END AS ctBuyType,
  CASE WHEN t < 5000 THEN 'eco' WHEN t < 10000 THEN 'semi_eco' WHEN t < 20000 THEN 'semi_buy'
       WHEN t IS NOT NULL THEN 'full_buy' END AS tBuyType
FROM r
"""

ASSIGN_ROUNDS_SQL = (
    "WITH ev AS (" + _events_sql(("kills", "damages", "flashes", "weapon_fires", "bomb_events",
                                   "player_frames", "grenades"), "",
                                  lambda t: "throwTick" if t == "grenades" else "tick") + "), "
    """r AS (SELECT DISTINCT archive, demo, roundNum, startTick, endOfficialTick FROM rounds
           WHERE roundNum IS NOT NULL AND startTick IS NOT NULL AND endOfficialTick IS NOT NULL),
m AS (SELECT ev.table_name, ev.archive, ev.demo, ev.pos, r.roundNum,
             row_number() OVER (PARTITION BY ev.table_name, ev.archive, ev.demo, ev.pos
                                ORDER BY r.startTick DESC, r.roundNum DESC) AS rn
      FROM ev JOIN r ON r.archive = ev.archive AND r.demo = ev.demo
           AND r.startTick <= ev.tick AND ev.tick <= r.endOfficialTick)
SELECT ev.table_name, ev.archive, ev.demo, ev.pos, m.roundNum
FROM ev LEFT JOIN (SELECT * FROM m WHERE rn = 1) m USING (table_name, archive, demo, pos)
""")

ROUND_CLOCK_SQL = (
    "WITH ev AS (" + _events_sql(TICK_EVENT_TABLES, ", roundNum") + "), "
    """r AS (SELECT archive, demo, roundNum, arg_min_null(freezeTimeEndTick, pos) AS fte
           FROM rounds WHERE roundNum IS NOT NULL GROUP BY archive, demo, roundNum),
s AS (SELECT ev.*, CASE WHEN ev.tick IS NOT NULL AND r.fte IS NOT NULL
                        THEN greatest(0.0, (ev.tick - r.fte) / 128.0) END AS seconds
      FROM ev LEFT JOIN r USING (archive, demo, roundNum)),
l AS (SELECT *, CAST(greatest(0, 115 - floor(seconds)) AS BIGINT) AS left_s FROM s)
SELECT table_name, archive, demo, pos, seconds,
       CASE WHEN seconds IS NOT NULL THEN printf('%02d:%02d', left_s // 60, left_s % 60) END AS clockTime
FROM l
""")

FLAG_FIRST_KILL_SQL = """
WITH k AS (SELECT DISTINCT archive, demo, pos, tick, roundNum FROM kills),
f AS (SELECT archive, demo, pos,
             row_number() OVER (PARTITION BY archive, demo, roundNum ORDER BY tick, pos) AS rn
      FROM k WHERE tick IS NOT NULL AND roundNum IS NOT NULL)
SELECT k.archive, k.demo, k.pos, coalesce(f.rn = 1, false) AS isFirstKill
FROM k LEFT JOIN f USING (archive, demo, pos)
"""

COMBAT_FLAGS_SQL = """
WITH k AS (SELECT DISTINCT archive, demo, pos, attackerSteamID a, victimSteamID v, attackerSide sa,
                  victimSide sv, penetratedObjects p FROM kills),
d AS (SELECT DISTINCT archive, demo, pos, attackerSteamID a, victimSteamID v, attackerSide sa,
             victimSide sv FROM damages)
SELECT 'kills' AS table_name, archive, demo, pos, coalesce(a = v, false) AS isSuicide,
       coalesce(sa = sv, false) AND NOT coalesce(a = v, false) AS isTeamkill,
       coalesce(p > 0, false) AS isWallbang, CAST(NULL AS BOOLEAN) AS isFriendlyFire FROM k
UNION ALL
SELECT 'damages', archive, demo, pos, NULL, NULL, NULL,
       coalesce(sa = sv, false) AND NOT coalesce(a = v, false) FROM d
"""

ATTACK_DISTANCE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, archive, demo, pos, "
    "sqrt((attackerX - victimX) ^ 2 + (attackerY - victimY) ^ 2 + (attackerZ - victimZ) ^ 2) AS distance "
    f"FROM (SELECT DISTINCT archive, demo, pos, attackerX, attackerY, attackerZ, victimX, victimY, victimZ FROM {t})"
    for t in ("kills", "damages"))

ATTACH_PLAYER_STATE_SQL = """
WITH k AS (SELECT DISTINCT archive, demo, pos, tick, roundNum, attackerSteamID, victimSteamID FROM kills),
kr AS (SELECT archive, demo, pos, tick, roundNum, 'attacker' AS role, attackerSteamID AS pid FROM k
       UNION ALL SELECT archive, demo, pos, tick, roundNum, 'victim', victimSteamID FROM k),
s AS (SELECT DISTINCT archive, demo, pos, roundNum, tick, steamID, name, team, side, x, y, z, viewX, viewY
      FROM player_frames WHERE tick IS NOT NULL AND roundNum IS NOT NULL AND steamID IS NOT NULL),
m AS (SELECT kr.archive, kr.demo, kr.pos, kr.role, s.tick AS state_tick, s.name, s.team, s.side,
             s.x, s.y, s.z, s.viewX, s.viewY,
             row_number() OVER (PARTITION BY kr.archive, kr.demo, kr.pos, kr.role
                                ORDER BY s.tick DESC, s.pos DESC) AS rn
      FROM kr JOIN s ON s.archive = kr.archive AND s.demo = kr.demo AND s.roundNum = kr.roundNum
           AND s.steamID = kr.pid AND s.tick <= kr.tick)
SELECT kr.archive, kr.demo, kr.pos, kr.role, m.state_tick, m.name, m.team, m.side, m.x, m.y, m.z,
       m.viewX, m.viewY
FROM kr LEFT JOIN (SELECT * FROM m WHERE rn = 1) m USING (archive, demo, pos, role)
"""

ATTRIBUTE_FLASHES_SQL = """
WITH k AS (SELECT DISTINCT archive, demo, pos, tick, roundNum, attackerSteamID, victimSteamID FROM kills),
f AS (SELECT DISTINCT archive, demo, pos, tick, roundNum, playerSteamID, flashDuration, attackerSteamID,
             attackerName, attackerTeam, attackerSide FROM flashes
      WHERE tick IS NOT NULL AND flashDuration IS NOT NULL AND NOT isnan(flashDuration)),
kr AS (SELECT archive, demo, pos, tick, roundNum, 'victim' AS role, victimSteamID AS pid FROM k
       UNION ALL SELECT archive, demo, pos, tick, roundNum, 'attacker', attackerSteamID FROM k),
cov AS (SELECT kr.archive, kr.demo, kr.pos, kr.role, f.tick AS ftick, f.pos AS fpos, f.attackerSteamID,
               f.attackerName, f.attackerTeam, f.attackerSide
        FROM kr JOIN f ON f.archive = kr.archive AND f.demo = kr.demo AND f.roundNum = kr.roundNum
             AND f.playerSteamID = kr.pid AND f.tick <= kr.tick AND kr.tick <= f.tick + f.flashDuration * 128),
vb AS (SELECT *, row_number() OVER (PARTITION BY archive, demo, pos ORDER BY ftick DESC, fpos DESC) AS rn
       FROM cov WHERE role = 'victim'),
ab AS (SELECT DISTINCT archive, demo, pos FROM cov WHERE role = 'attacker')
SELECT k.archive, k.demo, k.pos, vb.archive IS NOT NULL AS victimBlinded, ab.archive IS NOT NULL AS attackerBlinded,
       vb.attackerSteamID AS flashThrowerSteamID, vb.attackerName AS flashThrowerName,
       vb.attackerTeam AS flashThrowerTeam, vb.attackerSide AS flashThrowerSide
FROM k LEFT JOIN (SELECT * FROM vb WHERE rn = 1) vb USING (archive, demo, pos)
LEFT JOIN ab USING (archive, demo, pos)
"""

# Walks each victim's hits in order, carrying what was already taken.
CAP_DAMAGE_SQL = """
WITH RECURSIVE h AS (SELECT DISTINCT archive, demo, pos, roundNum, victimSteamID, tick, hpDamage, armorDamage
                     FROM damages),
o AS (SELECT *, row_number() OVER (PARTITION BY archive, demo, roundNum, victimSteamID ORDER BY tick, pos) AS i
      FROM h WHERE tick IS NOT NULL AND roundNum IS NOT NULL AND victimSteamID IS NOT NULL),
walk(archive, demo, roundNum, victimSteamID, i, pos, hp_t, ar_t, hp_s, ar_s) AS (
  SELECT archive, demo, roundNum, victimSteamID, i, pos,
         CASE WHEN hpDamage IS NOT NULL THEN least(hpDamage, 100) END,
         CASE WHEN armorDamage IS NOT NULL THEN least(armorDamage, 100) END,
         coalesce(CASE WHEN hpDamage IS NOT NULL THEN least(hpDamage, 100) END, 0),
         coalesce(CASE WHEN armorDamage IS NOT NULL THEN least(armorDamage, 100) END, 0)
  FROM o WHERE i = 1
  UNION ALL
  SELECT o.archive, o.demo, o.roundNum, o.victimSteamID, o.i, o.pos,
         CASE WHEN o.hpDamage IS NOT NULL THEN least(o.hpDamage, greatest(0, 100 - w.hp_s)) END,
         CASE WHEN o.armorDamage IS NOT NULL THEN least(o.armorDamage, greatest(0, 100 - w.ar_s)) END,
         w.hp_s + coalesce(CASE WHEN o.hpDamage IS NOT NULL THEN least(o.hpDamage, greatest(0, 100 - w.hp_s)) END, 0),
         w.ar_s + coalesce(CASE WHEN o.armorDamage IS NOT NULL THEN least(o.armorDamage, greatest(0, 100 - w.ar_s)) END, 0)
  FROM walk w JOIN o ON o.archive = w.archive AND o.demo = w.demo AND o.roundNum = w.roundNum
       AND o.victimSteamID = w.victimSteamID AND o.i = w.i + 1)
SELECT h.archive, h.demo, h.pos, CAST(w.hp_t AS INTEGER) AS hpDamageTaken, CAST(w.ar_t AS INTEGER) AS armorDamageTaken
FROM h LEFT JOIN walk w ON w.archive = h.archive AND w.demo = h.demo AND w.pos = h.pos
"""

ROUND_SCORES_SQL = """
WITH k AS (SELECT * FROM (SELECT archive, demo, roundNum, tTeam, ctTeam, winningSide,
                                 row_number() OVER (PARTITION BY archive, demo, roundNum ORDER BY pos) AS rn
                          FROM rounds WHERE roundNum IS NOT NULL) WHERE rn = 1),
w AS (SELECT *, CASE winningSide WHEN 'CT' THEN ctTeam WHEN 'T' THEN tTeam END AS winningTeam FROM k),
x AS (SELECT *, CASE WHEN winningTeam IS NOT NULL THEN CASE winningSide WHEN 'CT' THEN tTeam ELSE ctTeam END END
                AS losingTeam FROM w),
s AS (SELECT a.*,
        (SELECT count(*) FROM x b WHERE b.archive = a.archive AND b.demo = a.demo AND b.roundNum < a.roundNum
           AND b.winningTeam = a.tTeam) AS tScore,
        (SELECT count(*) FROM x b WHERE b.archive = a.archive AND b.demo = a.demo AND b.roundNum < a.roundNum
           AND b.winningTeam = a.ctTeam) AS ctScore
      FROM x a)
SELECT archive, demo, roundNum, winningTeam, losingTeam, CAST(tScore AS INTEGER) AS tScore,
       CAST(ctScore AS INTEGER) AS ctScore,
       CAST(tScore + CASE WHEN winningSide = 'T' THEN 1 ELSE 0 END AS INTEGER) AS endTScore,
       CAST(ctScore + CASE WHEN winningSide = 'CT' THEN 1 ELSE 0 END AS INTEGER) AS endCTScore
FROM s
"""

ROUND_ECONOMY_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY archive, demo, roundNum, steamID
                                                      ORDER BY tick DESC, pos DESC) AS rn
                          FROM player_frames WHERE roundNum IS NOT NULL AND tick IS NOT NULL
                               AND steamID IS NOT NULL AND side IS NOT NULL) WHERE rn = 1)
SELECT archive, demo, roundNum,
  CAST(sum(CASE WHEN side = 'CT' THEN equipmentValueRoundStart END) AS BIGINT) AS ctRoundStartEqVal,
  CAST(sum(CASE WHEN side = 'CT' THEN equipmentValueFreezetimeEnd END) AS BIGINT) AS ctFreezeTimeEndEqVal,
  CAST(sum(CASE WHEN side = 'CT' THEN cashSpendThisRound END) AS BIGINT) AS ctRoundSpendMoney,
  CAST(sum(CASE WHEN side = 'T' THEN equipmentValueRoundStart END) AS BIGINT) AS tRoundStartEqVal,
  CAST(sum(CASE WHEN side = 'T' THEN equipmentValueFreezetimeEnd END) AS BIGINT) AS tFreezeTimeEndEqVal,
  CAST(sum(CASE WHEN side = 'T' THEN cashSpendThisRound END) AS BIGINT) AS tRoundSpendMoney
FROM l GROUP BY archive, demo, roundNum
"""

TEAM_FRAMES_SQL = """
WITH r AS (SELECT DISTINCT archive, demo, pos, roundNum, tick, side, teamName, isAlive, equipmentValue,
                  coalesce(flashGrenades, 0) + coalesce(smokeGrenades, 0) + coalesce(heGrenades, 0)
                  + coalesce(fireGrenades, 0) AS utility
           FROM player_frames WHERE tick IS NOT NULL AND roundNum IS NOT NULL)
SELECT archive, demo, roundNum, tick,
  min(CASE WHEN side = 'CT' THEN teamName END) AS ctTeamName,
  CAST(coalesce(sum(CASE WHEN side = 'CT' AND isAlive THEN coalesce(equipmentValue, 0) END), 0) AS INTEGER) AS ctEqVal,
  CAST(count(*) FILTER (WHERE side = 'CT' AND isAlive) AS INTEGER) AS ctAlivePlayers,
  CAST(coalesce(sum(CASE WHEN side = 'CT' AND isAlive THEN utility END), 0) AS INTEGER) AS ctUtility,
  min(CASE WHEN side = 'T' THEN teamName END) AS tTeamName,
  CAST(coalesce(sum(CASE WHEN side = 'T' AND isAlive THEN coalesce(equipmentValue, 0) END), 0) AS INTEGER) AS tEqVal,
  CAST(count(*) FILTER (WHERE side = 'T' AND isAlive) AS INTEGER) AS tAlivePlayers,
  CAST(coalesce(sum(CASE WHEN side = 'T' AND isAlive THEN utility END), 0) AS INTEGER) AS tUtility
FROM r GROUP BY archive, demo, roundNum, tick
"""

CLASSIFY_WEAPONS_SQL = (
    "WITH ev AS (" + " UNION ALL ".join(
        f"SELECT DISTINCT '{t}' AS table_name, archive, demo, pos, weapon FROM {t}"
        for t in ("kills", "damages", "weapon_fires")) + ") "
    "SELECT ev.table_name, ev.archive, ev.demo, ev.pos, ev.weapon, c.weapon_class AS weaponClass "
    "FROM ev LEFT JOIN weapon_catalog c ON c.weapon = ev.weapon"
)

PAIR_GRENADES_SQL = """
WITH g AS (SELECT DISTINCT archive, demo, pos, roundNum, entityId, throwTick, destroyTick FROM grenades),
ok AS (SELECT * FROM g WHERE roundNum IS NOT NULL AND entityId IS NOT NULL AND throwTick IS NOT NULL),
ev AS (SELECT archive, demo, roundNum, entityId, throwTick AS t, 0 AS kind, pos FROM ok
       UNION ALL SELECT archive, demo, roundNum, entityId, destroyTick, 1, pos FROM ok WHERE destroyTick IS NOT NULL),
n AS (SELECT *, lead(kind) OVER w AS nkind, lead(t) OVER w AS nt FROM ev
      WINDOW w AS (PARTITION BY archive, demo, roundNum, entityId ORDER BY t, kind, pos))
SELECT g.archive, g.demo, g.pos, CASE WHEN n.nkind = 1 THEN n.nt END AS destroyTick
FROM g LEFT JOIN (SELECT * FROM n WHERE kind = 0) n ON n.archive = g.archive AND n.demo = g.demo AND n.pos = g.pos
"""


# --- jobs ---------------------------------------------------------------------------------

def sample_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player states thinned to the parser's 64-tick sampling rate."""
    return g.sample_frames(read_events(spark, tables_dir, "player_frames"))


def flag_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kills that avenge a team mate within three seconds, and the avenged player."""
    return g.flag_trades(read_events(spark, tables_dir, "kills"))


def classify_buys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each side's buy type per round from its freeze-time-end equipment value."""
    return g.classify_buys(read_events(spark, tables_dir, "rounds"))


def _tables(spark, tables_dir, names):
    return {n: read_events(spark, tables_dir, n) for n in names}


def assign_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event's round, by an interval match against its game's rounds."""
    names = (*TICK_EVENT_TABLES, "grenades")
    events = g.event_ticks(_tables(spark, tables_dir, names))
    return g.assign_rounds(events, read_events(spark, tables_dir, "rounds"))


def round_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds since freeze time and the players' round clock for every event."""
    parts = [read_events(spark, tables_dir, t).select(F.lit(t).alias("table_name"), "archive", "demo", "pos",
                                                     "tick", "roundNum")
             for t in TICK_EVENT_TABLES]
    return g.round_clock(union_all(parts), read_events(spark, tables_dir, "rounds"))


def flag_first_kill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The opening kill of every round."""
    return g.flag_first_kill(read_events(spark, tables_dir, "kills")).select(
        "archive", "demo", "pos", "isFirstKill")


def combat_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suicide, team-kill, wall-bang and friendly-fire flags of kills and hits."""
    return g.combat_flags(read_events(spark, tables_dir, "kills"), read_events(spark, tables_dir, "damages"))


def attack_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attacker-to-victim distance of every kill and hit."""
    return g.attack_distance(read_events(spark, tables_dir, "kills"), read_events(spark, tables_dir, "damages"))


def attach_player_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attacker's and victim's latest recorded state at each kill."""
    return g.attach_player_state(read_events(spark, tables_dir, "kills"),
                                 read_events(spark, tables_dir, "player_frames"))


def attribute_flashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blinded victims and attackers at each kill, and the victim's flash thrower."""
    return g.attribute_flashes(read_events(spark, tables_dir, "kills"), read_events(spark, tables_dir, "flashes"))


def pair_grenades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each grenade throw paired with its destruction, when that is the entity's next event."""
    return g.pair_grenades(read_events(spark, tables_dir, "grenades"))


def cap_damage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit damage capped at the victim's remaining health and armour in the round."""
    return g.cap_damage(read_events(spark, tables_dir, "damages"))


def round_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round winners and per-team scores before and after every round."""
    return g.round_scores(read_events(spark, tables_dir, "rounds"))


def round_economy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each side's equipment values and spending per round from players' last states."""
    return g.round_economy(read_events(spark, tables_dir, "player_frames"))


def team_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The team state table: per tick and side, team, living players, equipment and utility."""
    return g.team_frames(read_events(spark, tables_dir, "player_frames"))


def classify_weapons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weapon class of every kill, hit and shot from the weapon catalog."""
    parts = [distinct_rows(read_events(spark, tables_dir, t), ["weapon"]).select(
        F.lit(t).alias("table_name"), "archive", "demo", "pos", "weapon")
        for t in ("kills", "damages", "weapon_fires")]
    return g.classify_weapons(union_all(parts), read_table(spark, tables_dir, "weapon_catalog"))
