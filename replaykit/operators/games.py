"""Derived game columns: the values a replay parser computes, as Spark jobs.

A game is ``(archive, demo)`` and a round is ``(archive, demo, roundNum)``. Every
operator first collapses the parser's repeated rows (same ``archive, demo,
pos``) and keeps its groups bounded by a game, a round or a player within a
round, so no task ever holds more than one such group per key.

Patterns used throughout:

* *Co-partitioned dedup*: rows are hash-partitioned on the round (or game) and
  deduplicated there, so the following window or aggregation needs no second
  shuffle.
* *As-of lookups* (latest earlier event of a player) are a union of both sides
  and a running ``last(..., ignorenulls)`` window; no pairwise join.
* *Interval matches* (event inside a round, kill inside a flash) are equi-joins
  on fixed-width tick buckets; intervals too long to bucket take an exact
  equi-join on the game or round instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import DEFAULT_BUY_BANDS, TOP_BUY_TYPE, buy_type, mmss
from .dedup import ROW_ID, distinct_rows, union_all
from .sizing import spread_by_rows

GAME = ("archive", "demo")
ROUND = ("archive", "demo", "roundNum")
TICK_RATE = 128

UNBOUNDED_TO_HERE = (Window.unboundedPreceding, Window.currentRow)


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _null_as(col: str, dtype: str) -> Column:
    return F.lit(None).cast(dtype).alias(col)


# --- sample_frames -------------------------------------------------------------------

def sample_frames(states: DataFrame, parse_rate: int = 64) -> DataFrame:
    """Per round and ``parse_rate``-tick bucket, keep every row of the bucket's earliest tick."""
    rows = distinct_rows(states.filter(F.col("tick").isNotNull() & F.col("roundNum").isNotNull()),
                         ["roundNum", "tick", "steamID"], cluster_by=ROUND)
    rows = rows.withColumn("_bucket", F.floor(F.col("tick") / F.lit(parse_rate)))
    w = Window.partitionBy(*ROUND, "_bucket")
    return (rows.withColumn("_first", F.min("tick").over(w))
            .filter(F.col("tick") == F.col("_first"))
            .select("archive", "demo", "pos", "roundNum", "tick", "steamID"))


# --- flag_trades ---------------------------------------------------------------------

TRADE_FIELDS = ("playerTradedSteamID", "playerTradedName", "playerTradedTeam", "playerTradedSide")


def flag_trades(kills: DataFrame, trade_time: float = 3, tick_rate: int = TICK_RATE,
                carry: Sequence[str] = ()) -> DataFrame:
    """Mark kills that avenge a team mate and name the avenged player.

    Kill K is a trade when its sides differ and, earlier in the round and at most
    ``trade_time`` seconds before, the victim of K killed someone on K's
    attacker's side; the latest such casualty is the traded player. Each kill
    appears twice in one stream keyed by (round, player, side): as a possible
    earlier casualty-maker and as the kill to check. A running ``last`` over that
    stream finds the latest earlier casualty without pairing kills.
    """
    window_ticks = trade_time * tick_rate
    needed = ("tick", "roundNum", "attackerSteamID", "victimSteamID", "attackerSide", "victimSide")
    ok = _all_not_null(needed)
    carry = tuple(carry)
    earlier = kills.filter(ok).select(
        *ROUND, F.col("attackerSteamID").alias("_p"), F.col("victimSide").alias("_s"),
        "tick", F.lit(1).alias("_kind"), "pos",
        F.struct("tick", "pos", F.col("victimSteamID").alias("playerTradedSteamID"),
                 F.col("victimName").alias("playerTradedName"),
                 F.col("victimTeam").alias("playerTradedTeam"),
                 F.col("victimSide").alias("playerTradedSide")).alias("_casualty"),
        F.lit(None).cast("boolean").alias("_sides_differ"),
        *[F.lit(None).alias(c) for c in carry])
    checked = kills.filter(ok).select(
        *ROUND, F.col("victimSteamID").alias("_p"), F.col("attackerSide").alias("_s"),
        "tick", F.lit(0).alias("_kind"), "pos",
        F.lit(None).cast(earlier.schema["_casualty"].dataType).alias("_casualty"),
        (F.col("victimSide") != F.col("attackerSide")).alias("_sides_differ"),
        *[F.col(c) for c in carry])
    if carry:
        earlier = earlier.select(*[F.col(c).cast(checked.schema[c].dataType) if c in carry else F.col(c)
                                   for c in earlier.columns])
    stream = (earlier.unionByName(checked)
              .repartition(*ROUND, "_p", "_s")
              .distinct())
    w = (Window.partitionBy(*ROUND, "_p", "_s")
         .orderBy("tick", "_kind", "pos").rowsBetween(*UNBOUNDED_TO_HERE))
    found = F.last("_casualty", ignorenulls=True).over(w)
    judged = (stream.withColumn("_found", found).filter(F.col("_kind") == 0)
              .withColumn("isTrade", F.coalesce(F.col("_sides_differ")
                                                & (F.col("_found.tick") >= F.col("tick") - F.lit(window_ticks)),
                                                F.lit(False))))
    traded = judged.select(
        "archive", "demo", "pos", "isTrade",
        *[F.when(F.col("isTrade"), F.col(f"_found.{c}")).alias(c) for c in TRADE_FIELDS],
        *carry)
    rest = distinct_rows(kills.filter(~ok), carry).select(
        "archive", "demo", "pos", F.lit(False).alias("isTrade"),
        *[_null_as(c, "string") for c in TRADE_FIELDS], *carry)
    return traded.unionByName(rest)


# --- classify_buys -------------------------------------------------------------------

def classify_buys(rounds: DataFrame, bands=DEFAULT_BUY_BANDS, top: str = TOP_BUY_TYPE) -> DataFrame:
    """Each side's buy type from its equipment value at the end of freeze time."""
    rows = distinct_rows(rounds, ["ctFreezeTimeEndEqVal", "tFreezeTimeEndEqVal"])
    return rows.select("archive", "demo", "pos",
                       buy_type("ctFreezeTimeEndEqVal", bands, top).alias("ctBuyType"),
                       buy_type("tFreezeTimeEndEqVal", bands, top).alias("tBuyType"))


# --- interval matching on tick buckets ----------------------------------------------------

def _bucket_range(start: Column, end: Column, width: int) -> tuple[Column, Column]:
    return F.floor(start / F.lit(width)), F.floor(end / F.lit(width))


def split_intervals(intervals: DataFrame, start: str, end: str, width: int, max_buckets: int):
    """Split intervals into those spanning at most ``max_buckets`` tick buckets, one
    row per bucket, and the rest, which are matched without buckets."""
    lo, hi = _bucket_range(F.col(start), F.col(end), width)
    valid = intervals.filter(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end)))
    spans = valid.withColumn("_lo", lo).withColumn("_hi", hi)
    short = (spans.filter(F.col("_hi") - F.col("_lo") < max_buckets)
             .withColumn("_bucket", F.explode(F.sequence(F.col("_lo"), F.col("_hi"))))
             .drop("_lo", "_hi"))
    long_ = spans.filter(F.col("_hi") - F.col("_lo") >= max_buckets).drop("_lo", "_hi")
    return short, long_


def _has_rows(df: DataFrame) -> bool:
    return len(df.limit(1).collect()) > 0


def has_long_intervals(intervals: DataFrame, start: Column, end: Column, width: int, max_buckets: int) -> bool:
    """Whether any interval spans more tick buckets than the bucketed join takes.

    Checked on the raw rows (copies do not change the answer), so the check
    reads the scan until the first hit and shuffles nothing.
    """
    lo, hi = _bucket_range(start, end, width)
    cond = start.isNotNull() & end.isNotNull() & (start <= end) & (hi - lo >= max_buckets)
    return _has_rows(intervals.filter(cond).select(F.lit(1)))


# --- assign_rounds -----------------------------------------------------------------------

ROUND_BUCKET_TICKS = 2048
ROUND_MAX_BUCKETS = 64


def event_ticks(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, archive, demo, pos, tick)`` of all tick-stamped events; grenades use the throw."""
    parts = []
    for name, df in tables.items():
        tick = "throwTick" if name == "grenades" else "tick"
        parts.append(df.select(F.lit(name).alias("table_name"), "archive", "demo", "pos",
                               F.col(tick).alias("tick")))
    return union_all(parts)


def assign_rounds(events: DataFrame, rounds: DataFrame, width: int = ROUND_BUCKET_TICKS,
                  max_buckets: int = ROUND_MAX_BUCKETS) -> DataFrame:
    """Assign each event to the round of its game whose ``[startTick, endOfficialTick]``
    contains its tick; on overlap the largest ``startTick``, then ``roundNum``, wins.

    ``events`` has ``table_name, archive, demo, pos, tick``. Events and rounds meet on
    (game, tick bucket), so each event is compared with the one or two rounds around it.
    """
    spans = distinct_rows(rounds, ["roundNum", "startTick", "endOfficialTick"]).filter(
        F.col("roundNum").isNotNull()).select(*GAME, "roundNum", "startTick", "endOfficialTick")
    short, long_ = split_intervals(spans, "startTick", "endOfficialTick", width, max_buckets)
    timed = (events.filter(F.col("tick").isNotNull())
             .withColumn("_bucket", F.floor(F.col("tick") / F.lit(width)))
             .repartition(*GAME, "_bucket")
             .distinct())
    e, r = timed.alias("e"), short.alias("r")
    cond = ((F.col("e.archive") == F.col("r.archive")) & (F.col("e.demo") == F.col("r.demo"))
            & (F.col("e._bucket") == F.col("r._bucket"))
            & (F.col("r.startTick") <= F.col("e.tick")) & (F.col("e.tick") <= F.col("r.endOfficialTick")))
    pick = F.max(F.when(F.col("r.roundNum").isNotNull(), F.struct(F.col("r.startTick"), F.col("r.roundNum"))))
    best = (e.join(r, cond, "left")
            .groupBy(F.col("e.archive").alias("archive"), F.col("e.demo").alias("demo"),
                     F.col("e._bucket").alias("_bucket"), F.col("e.table_name").alias("table_name"),
                     F.col("e.pos").alias("pos"), F.col("e.tick").alias("tick"))
            .agg(pick.alias("_best")))
    if has_long_intervals(rounds.filter(F.col("roundNum").isNotNull()), F.col("startTick"),
                          F.col("endOfficialTick"), width, max_buckets):
        lr = long_.alias("l")
        b = best.alias("b")
        lcond = ((F.col("b.archive") == F.col("l.archive")) & (F.col("b.demo") == F.col("l.demo"))
                 & (F.col("l.startTick") <= F.col("b.tick")) & (F.col("b.tick") <= F.col("l.endOfficialTick")))
        best = (b.join(lr, lcond, "left")
                .groupBy(*[F.col(f"b.{c}").alias(c) for c in ("archive", "demo", "_bucket", "table_name", "pos", "tick", "_best")])
                .agg(F.max(F.when(F.col("l.roundNum").isNotNull(),
                                  F.struct(F.col("l.startTick"), F.col("l.roundNum")))).alias("_long"))
                .withColumn("_best", F.greatest("_best", "_long")))
    matched = best.select("table_name", "archive", "demo", "pos", F.col("_best.roundNum").alias("roundNum"))
    untimed = (events.filter(F.col("tick").isNull()).select("table_name", "archive", "demo", "pos").distinct()
               .withColumn("roundNum", F.lit(None).cast("int")))
    return matched.unionByName(untimed)


# --- round_clock -------------------------------------------------------------------------

def round_clock(events: DataFrame, rounds: DataFrame, tick_rate: int = TICK_RATE,
                round_seconds: int = 115) -> DataFrame:
    """Seconds since freeze time ended and the round clock shown to players.

    ``events`` has ``table_name, archive, demo, pos, tick, roundNum``. The round is
    the rounds row of the same game and number with the smallest ``pos``.
    """
    first_round = (rounds.filter(F.col("roundNum").isNotNull())
                   .groupBy(*ROUND)
                   .agg(F.min_by("freezeTimeEndTick", "pos").alias("freezeTimeEndTick")))
    ev = events.repartition(*ROUND).distinct()
    joined = ev.join(first_round, list(ROUND), "left")
    known = F.col("tick").isNotNull() & F.col("freezeTimeEndTick").isNotNull()
    seconds = F.when(known, F.greatest(F.lit(0.0), (F.col("tick") - F.col("freezeTimeEndTick")) / F.lit(float(tick_rate))))
    left = F.greatest(F.lit(0), F.lit(round_seconds) - F.floor(F.col("seconds")))
    return (joined.withColumn("seconds", seconds)
            .withColumn("clockTime", F.when(F.col("seconds").isNotNull(), mmss(left)))
            .select("table_name", "archive", "demo", "pos", "seconds", "clockTime"))


# --- flag_first_kill ---------------------------------------------------------------------

def flag_first_kill(kills: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Mark the earliest kill (by tick, then pos) of every round."""
    rows = distinct_rows(kills, ["tick", "roundNum", *carry], cluster_by=ROUND)
    timed = F.col("tick").isNotNull() & F.col("roundNum").isNotNull()
    me = F.struct("tick", "pos")
    first = F.min(F.when(timed, me)).over(Window.partitionBy(*ROUND))
    return rows.select("archive", "demo", "pos",
                       F.coalesce(timed & (first == me), F.lit(False)).alias("isFirstKill"),
                       *carry, "roundNum", "tick")


# --- combat_flags, attack_distance ----------------------------------------------------

def _same(a: str, b: str) -> Column:
    return F.coalesce(F.col(a) == F.col(b), F.lit(False))


def combat_flags(kills: DataFrame, damages: DataFrame) -> DataFrame:
    """Suicide, team-kill and wall-bang flags of kills and friendly fire of hits.
    Any NULL operand makes a flag false."""
    cols = ["attackerSteamID", "victimSteamID", "attackerSide", "victimSide"]
    same_player = _same("attackerSteamID", "victimSteamID")
    same_side = _same("attackerSide", "victimSide")
    k = distinct_rows(kills, [*cols, "penetratedObjects"]).select(
        F.lit("kills").alias("table_name"), *ROW_ID,
        same_player.alias("isSuicide"), (same_side & ~same_player).alias("isTeamkill"),
        F.coalesce(F.col("penetratedObjects") > 0, F.lit(False)).alias("isWallbang"),
        F.lit(None).cast("boolean").alias("isFriendlyFire"))
    d = distinct_rows(damages, cols).select(
        F.lit("damages").alias("table_name"), *ROW_ID,
        F.lit(None).cast("boolean").alias("isSuicide"), F.lit(None).cast("boolean").alias("isTeamkill"),
        F.lit(None).cast("boolean").alias("isWallbang"), (same_side & ~same_player).alias("isFriendlyFire"))
    return k.unionByName(d)


def distance_expr(prefix_a: str = "attacker", prefix_b: str = "victim") -> Column:
    """Straight-line 3-D distance; NULL if a coordinate is NULL, NaN if one is NaN."""
    sq = [(F.col(f"{prefix_a}{axis}") - F.col(f"{prefix_b}{axis}")) ** 2 for axis in "XYZ"]
    return F.sqrt(sq[0] + sq[1] + sq[2])


def attack_distance(kills: DataFrame, damages: DataFrame) -> DataFrame:
    """Distance from attacker to victim for every kill and hit, in map units."""
    coords = [f"{p}{a}" for p in ("attacker", "victim") for a in "XYZ"]
    parts = [distinct_rows(df, coords).select(F.lit(name).alias("table_name"), *ROW_ID,
                                              distance_expr().alias("distance"))
             for name, df in (("kills", kills), ("damages", damages))]
    return parts[0].unionByName(parts[1])


# --- attach_player_state -------------------------------------------------------------------

STATE_FIELDS = ("name", "team", "side", "x", "y", "z", "viewX", "viewY")
ROLES = ("attacker", "victim")


def attach_player_state(kills: DataFrame, states: DataFrame) -> DataFrame:
    """Attacker's and victim's latest state in the round at or before each kill.

    States and kill roles share one stream keyed by (round, player); a running
    ``last`` over it, ordered by tick with states before kills on a tie, is an
    as-of join without pairing rows. Repeated states tie and don't change it, so
    only the kills are deduplicated.
    """
    state_rows = states.filter(_all_not_null(["tick", "roundNum", "steamID"])).select(
        *ROUND, F.col("steamID").alias("_p"), "tick", F.lit(0).alias("_kind"), "pos",
        F.lit(None).cast("string").alias("role"),
        F.struct(F.col("tick").alias("state_tick"), *STATE_FIELDS).alias("_state"))
    state_type = state_rows.schema["_state"].dataType
    role_rows = kills.select(*ROW_ID, "roundNum", "tick",
                             F.explode(F.array(*[F.struct(F.lit(r).alias("role"), F.col(f"{r}SteamID").alias("_p"))
                                                 for r in ROLES])).alias("_r")).select(
        *ROW_ID, "roundNum", "tick", "_r.role", "_r._p")
    ok = _all_not_null(["tick", "roundNum", "_p"])
    kill_rows = role_rows.filter(ok).select(
        *ROUND, "_p", "tick", F.lit(1).alias("_kind"), "pos", "role",
        F.lit(None).cast(state_type).alias("_state")).distinct()
    rows = states.count() + len(ROLES) * kills.count()
    stream = spread_by_rows(state_rows.unionByName(kill_rows), rows, *ROUND, "_p")
    w = (Window.partitionBy(*ROUND, "_p").orderBy("tick", "_kind", "pos").rowsBetween(*UNBOUNDED_TO_HERE))
    found = (stream.withColumn("_found", F.last("_state", ignorenulls=True).over(w))
             .filter(F.col("_kind") == 1)
             .select("archive", "demo", "pos", "role", "_found.*"))
    missing = role_rows.filter(~ok).select("archive", "demo", "pos", "role").distinct()
    for f in state_type.fields:
        missing = missing.withColumn(f.name, F.lit(None).cast(f.dataType))
    return found.unionByName(missing)


# --- attribute_flashes --------------------------------------------------------------------

FLASH_BUCKET_TICKS = 512
FLASH_MAX_BUCKETS = 64
THROWER_FIELDS = ("flashThrowerSteamID", "flashThrowerName", "flashThrowerTeam", "flashThrowerSide")


def attribute_flashes(kills: DataFrame, flashes: DataFrame, tick_rate: int = TICK_RATE,
                      width: int = FLASH_BUCKET_TICKS, max_buckets: int = FLASH_MAX_BUCKETS) -> DataFrame:
    """Whether each kill's victim and attacker were blinded, and who flashed the victim.

    A flash covers a player from its tick through ``flashDuration`` seconds later,
    inclusive. Kill roles meet flashes on (round, player, tick bucket); the
    thrower is that of the covering flash with the largest tick, then pos.
    """
    f = distinct_rows(flashes, ["tick", "roundNum", "playerSteamID", "flashDuration",
                                "attackerSteamID", "attackerName", "attackerTeam", "attackerSide"])
    usable = (f.filter(F.col("tick").isNotNull() & F.col("roundNum").isNotNull()
                       & F.col("playerSteamID").isNotNull() & F.col("flashDuration").isNotNull()
                       & ~F.isnan("flashDuration"))
              .select(*ROUND, F.col("playerSteamID").alias("_p"),
                      F.col("tick").alias("_start"),
                      (F.col("tick") + F.col("flashDuration") * F.lit(float(tick_rate))).alias("_end"),
                      F.struct(F.col("tick").alias("t"), F.col("pos").alias("p")).alias("_order"),
                      F.struct(*[F.col(src).alias(dst) for src, dst in zip(
                          ("attackerSteamID", "attackerName", "attackerTeam", "attackerSide"), THROWER_FIELDS)]
                               ).alias("_thrower")))
    short, long_ = split_intervals(usable, "_start", "_end", width, max_buckets)
    roles = kills.select(*ROW_ID, "roundNum", "tick",
                         F.explode(F.array(*[F.struct(F.lit(r).alias("role"), F.col(f"{r}SteamID").alias("_p"))
                                             for r in ("victim", "attacker")])).alias("_r")).select(
        *ROW_ID, "roundNum", "tick", "_r.role", "_r._p")
    ok = _all_not_null(["tick", "roundNum", "_p"])
    points = (roles.filter(ok).withColumn("_bucket", F.floor(F.col("tick") / F.lit(width)))
              .repartition(*ROUND, "_p", "_bucket").distinct())

    def per_point(pts: DataFrame, ivs: DataFrame, bucketed: bool) -> DataFrame:
        p, i = pts.alias("p"), ivs.alias("i")
        cond = ((F.col("p.archive") == F.col("i.archive")) & (F.col("p.demo") == F.col("i.demo"))
                & (F.col("p.roundNum") == F.col("i.roundNum")) & (F.col("p._p") == F.col("i._p"))
                & (F.col("i._start") <= F.col("p.tick")) & (F.col("p.tick") <= F.col("i._end")))
        if bucketed:
            cond = cond & (F.col("p._bucket") == F.col("i._bucket"))
        keys = [F.col(f"p.{c}").alias(c) for c in ("archive", "demo", "roundNum", "_p", "_bucket", "pos", "role")]
        return (p.join(i, cond, "left").groupBy(*keys)
                .agg(F.max(F.col("i._order").isNotNull()).alias("_covered"),
                     F.max_by(F.col("i._thrower"), F.col("i._order")).alias("_thrower"),
                     F.max(F.col("i._order")).alias("_order")))

    parts = [per_point(points, short, True)]
    raw_ok = (F.col("tick").isNotNull() & F.col("roundNum").isNotNull() & F.col("playerSteamID").isNotNull()
              & F.col("flashDuration").isNotNull() & ~F.isnan("flashDuration"))
    if has_long_intervals(flashes.filter(raw_ok), F.col("tick"),
                          F.col("tick") + F.col("flashDuration") * F.lit(float(tick_rate)), width, max_buckets):
        parts.append(per_point(points, long_, False))
    stubs = roles.filter(~ok).select(*ROW_ID, "role", F.lit(False).alias("_covered"),
                                     F.lit(None).cast(usable.schema["_thrower"].dataType).alias("_thrower"),
                                     F.lit(None).cast(usable.schema["_order"].dataType).alias("_order"))
    merged = union_all([p.select(*ROW_ID, "role", "_covered", "_thrower", "_order") for p in parts] + [stubs])
    victim = F.col("role") == "victim"
    out = (merged.groupBy(*ROW_ID)
           .agg(F.max(victim & F.col("_covered")).alias("victimBlinded"),
                F.max((F.col("role") == "attacker") & F.col("_covered")).alias("attackerBlinded"),
                F.max_by(F.when(victim, F.col("_thrower")), F.when(victim & F.col("_covered"), F.col("_order")))
                .alias("_thrower")))
    return out.select(*ROW_ID, "victimBlinded", "attackerBlinded",
                      *[F.when(F.col("victimBlinded"), F.col(f"_thrower.{c}")).alias(c) for c in THROWER_FIELDS])


# --- pair_grenades ------------------------------------------------------------------------

def pair_grenades(grenades: DataFrame, tick_rate: int = TICK_RATE) -> DataFrame:
    """Pair each throw with the next event of its entity in the round when that event
    is its destruction.

    The parser's rows give a per-entity event stream (a throw at ``throwTick`` and,
    when known, a destroy at ``destroyTick``). Ordered by tick, the event after a
    throw is its pair only if it is a destroy; a second throw of the same entity
    in between leaves the first throw unpaired. On one tick, the destruction of an
    earlier throw comes before a new throw, and a throw before its own destruction.
    """
    g = distinct_rows(grenades, ["roundNum", "entityId", "throwTick", "destroyTick", "grenadeType"],
                      cluster_by=(*ROUND, "entityId"))
    ok = _all_not_null(["roundNum", "entityId", "throwTick"])
    throws = g.filter(ok).select(*ROUND, "entityId", F.col("throwTick").alias("_t"), F.lit(0).alias("_kind"),
                                 F.lit(1).alias("_turn"), "pos", "throwTick", "destroyTick", "grenadeType")
    destroys = g.filter(ok & F.col("destroyTick").isNotNull()).select(
        *ROUND, "entityId", F.col("destroyTick").alias("_t"), F.lit(1).alias("_kind"),
        F.when(F.col("destroyTick") > F.col("throwTick"), 0).otherwise(2).alias("_turn"), "pos",
        F.lit(None).cast("int").alias("throwTick"), F.lit(None).cast("int").alias("destroyTick"),
        F.lit(None).cast("string").alias("grenadeType"))
    stream = throws.unionByName(destroys)
    w = Window.partitionBy(*ROUND, "entityId").orderBy("_t", "_turn", "pos")
    nxt = F.lead(F.struct("_kind", "_t")).over(w)
    paired = (stream.withColumn("_next", nxt).filter(F.col("_kind") == 0)
              .withColumn("pairedDestroyTick", F.when(F.col("_next._kind") == 1, F.col("_next._t"))))
    rest = g.filter(~ok).select(*ROW_ID, "roundNum", "entityId", "grenadeType", "throwTick", "destroyTick",
                                F.lit(None).cast("int").alias("pairedDestroyTick"))
    out = paired.select(*ROW_ID, "roundNum", "entityId", "grenadeType", "throwTick", "destroyTick",
                        "pairedDestroyTick").unionByName(rest)
    return (out.withColumnRenamed("destroyTick", "parserDestroyTick")
            .withColumnRenamed("pairedDestroyTick", "destroyTick")
            .withColumn("airtime_s", (F.col("destroyTick") - F.col("throwTick")) / F.lit(float(tick_rate))))


# --- cap_damage ---------------------------------------------------------------------------

def cap_damage(damages: DataFrame, hp: int = 100, armor: int = 100, carry: Sequence[str] = ()) -> DataFrame:
    """Cap each hit's health and armour damage at what the victim had left in the round.

    Hits of a victim in a round are ordered by (tick, pos). The capped amounts
    come from running sums and maxima, so each victim-round is one window pass.
    """
    key = (*ROUND, "victimSteamID")
    carry = [c for c in carry if c not in ("roundNum", "victimSteamID", "tick", "hpDamage", "armorDamage")]
    rows = distinct_rows(damages, ["roundNum", "victimSteamID", "tick", "hpDamage", "armorDamage", *carry],
                         cluster_by=key)
    ok = _all_not_null(["tick", "roundNum", "victimSteamID"])
    w = Window.partitionBy(*key).orderBy("tick", "pos").rowsBetween(*UNBOUNDED_TO_HERE)
    w_lag = Window.partitionBy(*key).orderBy("tick", "pos")
    timed = rows.filter(ok)
    for raw, budget in (("hpDamage", hp), ("armorDamage", armor)):
        timed = (timed.withColumn(f"_d_{raw}", F.sum(F.coalesce(F.col(raw), F.lit(0)).cast("long")).over(w))
                 .withColumn(f"_m_{raw}", F.max(f"_d_{raw}").over(w))
                 .withColumn(f"_s_{raw}", F.col(f"_d_{raw}") - F.greatest(F.lit(0), F.col(f"_m_{raw}") - F.lit(budget)))
                 .withColumn(f"_t_{raw}", F.col(f"_s_{raw}") - F.lag(f"_s_{raw}", 1, 0).over(w_lag)))
    capped = timed.select(
        *ROW_ID,
        F.when(F.col("hpDamage").isNotNull(), F.col("_t_hpDamage")).cast("int").alias("hpDamageTaken"),
        F.when(F.col("armorDamage").isNotNull(), F.col("_t_armorDamage")).cast("int").alias("armorDamageTaken"),
        *carry)
    rest = rows.filter(~ok).select(*ROW_ID, F.lit(None).cast("int").alias("hpDamageTaken"),
                                   F.lit(None).cast("int").alias("armorDamageTaken"), *carry)
    return capped.unionByName(rest)


# --- round_scores -------------------------------------------------------------------------

def kept_rounds(rounds: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rounds with a number, the smallest ``pos`` per (game, roundNum), partitioned by game.

    Partitioning by game once lets every later step on the game (or finer) run
    without another shuffle.
    """
    rows = rounds.filter(F.col("roundNum").isNotNull()).select(*ROW_ID, "roundNum", *columns).repartition(*GAME)
    w = Window.partitionBy(*ROUND).orderBy("pos")
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def winner_columns(df: DataFrame) -> DataFrame:
    side = F.col("winningSide")
    winner = F.when(side == "CT", F.col("ctTeam")).when(side == "T", F.col("tTeam"))
    loser = F.when(side == "CT", F.col("tTeam")).when(side == "T", F.col("ctTeam"))
    return df.withColumn("winningTeam", winner).withColumn(
        "losingTeam", F.when(winner.isNotNull(), loser))


def round_scores(rounds: DataFrame) -> DataFrame:
    """Winner, loser and both scores before and after every round, counted per team
    so they survive side swaps.

    Each kept round emits a score lookup for each of its two teams and a win event
    for its winning team; a running count per (game, team) answers the lookups.
    Everything runs inside one partitioning by game (one shuffle).
    """
    kept = winner_columns(kept_rounds(rounds, ["tTeam", "ctTeam", "winningSide"]))
    info = F.struct("winningTeam", "losingTeam", "winningSide")
    events = kept.select(*ROUND, F.explode(F.array(
        F.struct(F.lit("t").alias("_side"), F.col("tTeam").alias("_team"), F.lit(0).alias("_kind"), info.alias("_info")),
        F.struct(F.lit("ct").alias("_side"), F.col("ctTeam").alias("_team"), F.lit(0).alias("_kind"), info.alias("_info")),
        F.struct(F.lit(None).cast("string").alias("_side"), F.col("winningTeam").alias("_team"), F.lit(1).alias("_kind"),
                 F.lit(None).cast(kept.select(info.alias("i")).schema["i"].dataType).alias("_info")))).alias("_e")
    ).select(*ROUND, "_e.*").filter((F.col("_kind") == 0) | F.col("_team").isNotNull())
    w = (Window.partitionBy(*GAME, "_team").orderBy("roundNum", "_kind").rowsBetween(*UNBOUNDED_TO_HERE))
    counted = (events.withColumn("_before", F.sum("_kind").over(w)).filter(F.col("_kind") == 0)
               .withColumn("_before", F.when(F.col("_team").isNull(), F.lit(0)).otherwise(F.col("_before"))))
    scores = counted.groupBy(*ROUND).agg(
        F.max(F.when(F.col("_side") == "t", F.col("_before"))).alias("tScore"),
        F.max(F.when(F.col("_side") == "ct", F.col("_before"))).alias("ctScore"),
        F.first("_info").alias("_info"))
    return scores.select(
        *ROUND, "_info.winningTeam", "_info.losingTeam",
        F.col("tScore").cast("int").alias("tScore"), F.col("ctScore").cast("int").alias("ctScore"),
        (F.col("tScore") + F.when(F.col("_info.winningSide") == "T", 1).otherwise(0)).cast("int").alias("endTScore"),
        (F.col("ctScore") + F.when(F.col("_info.winningSide") == "CT", 1).otherwise(0)).cast("int").alias("endCTScore"))


# --- round_economy ------------------------------------------------------------------------

ECONOMY = (("RoundStartEqVal", "equipmentValueRoundStart"),
           ("FreezeTimeEndEqVal", "equipmentValueFreezetimeEnd"),
           ("RoundSpendMoney", "cashSpendThisRound"))


def round_economy(states: DataFrame) -> DataFrame:
    """Per round and side, sums over each player's last state in the round.

    The last state per (round, player) is a ``max_by`` combined map-side, so the
    shuffle carries one row per player and round however many states there are.
    """
    ok = _all_not_null(["roundNum", "tick", "steamID", "side"])
    last = (states.filter(ok).groupBy(*ROUND, "steamID")
            .agg(F.max_by(F.struct("side", *[src for _, src in ECONOMY]), F.struct("tick", "pos")).alias("_s")))
    aggs = []
    for side, prefix in (("CT", "ct"), ("T", "t")):
        for name, src in ECONOMY:
            aggs.append(F.sum(F.when(F.col("_s.side") == side, F.col(f"_s.{src}"))).cast("long")
                        .alias(f"{prefix}{name}"))
    out = last.groupBy(*ROUND).agg(*aggs)
    order = ["ctRoundStartEqVal", "ctFreezeTimeEndEqVal", "ctRoundSpendMoney",
             "tRoundStartEqVal", "tFreezeTimeEndEqVal", "tRoundSpendMoney"]
    return out.select(*ROUND, *order)


# --- team_frames --------------------------------------------------------------------------

def team_frames(states: DataFrame, with_lineage: bool = False) -> DataFrame:
    """Per tick and side: team name, living players, their equipment value and utility.

    With ``with_lineage`` the day (smallest ``ds``) and game time (smallest
    ``seconds``) of the tick are added, as the Frames table stores them.
    """
    key = (*ROUND, "tick")
    cols = ["roundNum", "tick", "side", "teamName", "isAlive", "equipmentValue",
            "flashGrenades", "smokeGrenades", "heGrenades", "fireGrenades"]
    if with_lineage:
        cols += ["ds", "seconds"]
    rows = distinct_rows(states.filter(F.col("tick").isNotNull() & F.col("roundNum").isNotNull()),
                         cols, cluster_by=key)
    utility = sum(F.coalesce(F.col(c), F.lit(0)) for c in ("flashGrenades", "smokeGrenades", "heGrenades", "fireGrenades"))
    alive = F.col("isAlive") == F.lit(True)
    aggs = []
    for side, p in (("CT", "ct"), ("T", "t")):
        on = F.col("side") == side
        aggs += [
            F.min(F.when(on, F.col("teamName"))).alias(f"{p}TeamName"),
            F.sum(F.when(on & alive, F.coalesce(F.col("equipmentValue"), F.lit(0))).otherwise(0)).cast("int").alias(f"{p}EqVal"),
            F.sum(F.when(on & alive, 1).otherwise(0)).cast("int").alias(f"{p}AlivePlayers"),
            F.sum(F.when(on & alive, utility).otherwise(0)).cast("int").alias(f"{p}Utility"),
        ]
    if with_lineage:
        aggs += [F.min("ds").alias("ds"), F.min("seconds").alias("seconds")]
    return rows.groupBy(*key).agg(*aggs)


# --- classify_weapons ---------------------------------------------------------------------

def classify_weapons(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Weapon class of each event from the catalog, matched on the exact name.

    ``events`` has ``table_name, archive, demo, pos, weapon``. The catalog is a
    fixed lookup; it is broadcast when its planned size is small.
    """
    from .sizing import broadcast_if_small

    cat = catalog.select("weapon", F.col("weapon_class").alias("weaponClass")).dropDuplicates(["weapon"])
    rows = events.distinct()
    return rows.join(broadcast_if_small(cat), "weapon", "left").select(*events.columns, "weaponClass")
