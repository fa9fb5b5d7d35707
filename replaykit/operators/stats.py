"""Game statistics over parsed events and derived columns.

Counting aggregations first collapse repeated parser rows, then group with
map-side partial aggregation, so a hot group (a popular map cell, a busy
player) is combined before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import DEFAULT_BUY_BANDS, TOP_BUY_TYPE, buy_type
from . import games as g
from .dedup import distinct_rows

GAME = g.GAME
ROUND = g.ROUND


def _enemy():
    return (F.col("attackerSide").isNotNull() & F.col("victimSide").isNotNull()
            & (F.col("attackerSide") != F.col("victimSide")))


def game_summary(rounds: DataFrame) -> DataFrame:
    """Per game: map, teams, winner and final round score (see ``game_results``).

    Each kept round emits one row per team side and one per win; all steps run
    inside one partitioning by game.
    """
    kept = g.winner_columns(g.kept_rounds(rounds, ["mapName", "tTeam", "ctTeam", "winningSide"]))
    first = F.struct("roundNum", "mapName")
    events = kept.select(*GAME, F.explode(F.array(
        F.struct(F.col("tTeam").alias("team"), F.lit(1).alias("_is_team"), F.lit(0).alias("_win"), first.alias("_f")),
        F.struct(F.col("ctTeam").alias("team"), F.lit(1).alias("_is_team"), F.lit(0).alias("_win"), first.alias("_f")),
        F.struct(F.col("winningTeam").alias("team"), F.lit(0).alias("_is_team"), F.lit(1).alias("_win"),
                 first.alias("_f")))).alias("_e")).select(*GAME, "_e.*")
    per_team = (events.groupBy(*GAME, "team")
                .agg(F.max("_is_team").alias("_is_team"), F.sum("_win").alias("wins"), F.min("_f").alias("_f")))
    team = (F.col("_is_team") == 1) & F.col("team").isNotNull()
    ranked = per_team.withColumn("_top", F.max(F.when(team, F.col("wins"))).over(Window.partitionBy(*GAME)))
    top = team & (F.col("wins") == F.col("_top"))
    summary = ranked.groupBy(*GAME).agg(
        F.min("_f").alias("_f"),
        F.max(F.when(team, F.col("wins"))).alias("winner_rounds"),
        F.min(F.when(team, F.col("wins"))).alias("_lo"),
        F.sum(team.cast("int")).alias("_n"),
        F.sum(top.cast("int")).alias("_n_top"),
        F.max(F.when(top, F.col("team"))).alias("_top_team"),
        F.sort_array(F.collect_list(F.when(team, F.col("team")))).alias("teams"))
    return summary.select(
        *GAME, F.col("_f.mapName").alias("map_name"),
        F.when(F.col("_n_top") == 1, F.col("_top_team")).alias("winner"),
        F.col("winner_rounds").cast("long").alias("winner_rounds"),
        F.when(F.col("_n") == 1, F.lit(0)).otherwise(F.col("_lo")).cast("long").alias("loser_rounds"),
        "teams")


def game_results(rounds: DataFrame) -> DataFrame:
    """Winner and final round score of each game, from the round winners.

    Rounds are partitioned by game once; team lists, win counts and the final
    pick all run inside those partitions. A tie leaves the winner NULL.
    """
    return game_summary(rounds).drop("teams")


def _counts(player: str, deaths: int = 0, assists: int = 0):
    return F.struct(F.col(player).alias("steamID"), F.lit(0).cast("long").alias("kills"),
                    F.lit(deaths).cast("long").alias("deaths"), F.lit(assists).cast("long").alias("assists"),
                    F.lit(0).cast("long").alias("headshots"))


def player_game_stats(kills: DataFrame, damages: DataFrame) -> DataFrame:
    """Per player and game: kills on enemies, deaths, assists, headshot kills, damage to enemies."""
    k = distinct_rows(kills, ["attackerSteamID", "victimSteamID", "assisterSteamID", "attackerSide",
                              "victimSide", "isHeadshot"])
    enemy = _enemy()
    hs = enemy & F.coalesce(F.col("isHeadshot"), F.lit(False))
    roles = k.select(*GAME, F.explode(F.array(
        F.struct(F.col("attackerSteamID").alias("steamID"), enemy.cast("long").alias("kills"),
                 F.lit(0).cast("long").alias("deaths"), F.lit(0).cast("long").alias("assists"),
                 hs.cast("long").alias("headshots")),
        _counts("victimSteamID", deaths=1), _counts("assisterSteamID", assists=1))).alias("_r")).select(
        *GAME, "_r.*").withColumn("damage", F.lit(0).cast("long"))
    d = distinct_rows(damages, ["attackerSteamID", "attackerSide", "victimSide", "hpDamageTaken"]).select(
        *GAME, F.col("attackerSteamID").alias("steamID"),
        *[F.lit(0).cast("long").alias(c) for c in ("kills", "deaths", "assists", "headshots")],
        F.when(enemy, F.coalesce(F.col("hpDamageTaken"), F.lit(0))).otherwise(0).cast("long").alias("damage"))
    both = roles.unionByName(d).filter(F.col("steamID").isNotNull())
    return both.groupBy(*GAME, "steamID").agg(
        *[F.sum(c).alias(c) for c in ("kills", "deaths", "assists", "headshots", "damage")])


def opening_duels(kills: DataFrame) -> DataFrame:
    """Per map and player: first kills made and suffered."""
    first = g.flag_first_kill(kills, carry=["mapName", "attackerSteamID", "victimSteamID"]).filter("isFirstKill")
    roles = first.select("mapName", F.explode(F.array(
        F.struct(F.col("attackerSteamID").alias("steamID"), F.lit(1).alias("k"), F.lit(0).alias("d")),
        F.struct(F.col("victimSteamID").alias("steamID"), F.lit(0).alias("k"), F.lit(1).alias("d")))).alias("_r")
    ).select("mapName", "_r.*")
    return (roles.filter(F.col("steamID").isNotNull()).groupBy("mapName", "steamID")
            .agg(F.sum("k").cast("long").alias("opening_kills"), F.sum("d").cast("long").alias("opening_deaths")))


def trade_kill_rates(kills: DataFrame, trade_time: float = 3, tick_rate: int = g.TICK_RATE) -> DataFrame:
    """Per attacking team, the share of its kills that were trades."""
    t = g.flag_trades(kills, trade_time, tick_rate, carry=["attackerTeam"])
    return (t.filter(F.col("attackerTeam").isNotNull()).groupBy(F.col("attackerTeam").alias("team"))
            .agg(F.count(F.lit(1)).alias("n_kills"), F.sum(F.col("isTrade").cast("long")).alias("n_trades"))
            .withColumn("trade_rate", F.col("n_trades") / F.col("n_kills")))


def buy_type_win_rates(rounds: DataFrame, bands=DEFAULT_BUY_BANDS, top: str = TOP_BUY_TYPE) -> DataFrame:
    """Win rate of each side by its buy type."""
    r = distinct_rows(rounds, ["ctFreezeTimeEndEqVal", "tFreezeTimeEndEqVal", "winningSide"]).filter(
        F.col("winningSide").isin("CT", "T"))
    sides = r.select(F.explode(F.array(
        F.struct(F.lit("CT").alias("side"), buy_type("ctFreezeTimeEndEqVal", bands, top).alias("buy_type"),
                 (F.col("winningSide") == "CT").cast("long").alias("won")),
        F.struct(F.lit("T").alias("side"), buy_type("tFreezeTimeEndEqVal", bands, top).alias("buy_type"),
                 (F.col("winningSide") == "T").cast("long").alias("won")))).alias("_s")).select("_s.*")
    return (sides.filter(F.col("buy_type").isNotNull()).groupBy("side", "buy_type")
            .agg(F.count(F.lit(1)).alias("n_rounds"), F.sum("won").alias("n_wins"))
            .withColumn("win_rate", F.col("n_wins") / F.col("n_rounds")))


def bomb_site_outcomes(bomb_events: DataFrame) -> DataFrame:
    """Per map and site: planted rounds, and how many ended in a defuse or an explosion."""
    ev = bomb_events.filter(F.col("roundNum").isNotNull())
    plants = (ev.filter((F.col("bombAction") == "plant") & F.col("bombSite").isNotNull())
              .select(*ROUND, "mapName", "bombSite").distinct())
    outcomes = ev.groupBy(*ROUND).agg(
        F.max((F.col("bombAction") == "defuse").cast("int")).alias("_defused"),
        F.max((F.col("bombAction") == "explode").cast("int")).alias("_exploded"))
    return (plants.join(outcomes, list(ROUND), "left").groupBy("mapName", "bombSite")
            .agg(F.count(F.lit(1)).alias("n_planted"),
                 F.sum(F.coalesce("_defused", F.lit(0))).cast("long").alias("n_defused"),
                 F.sum(F.coalesce("_exploded", F.lit(0))).cast("long").alias("n_exploded")))


def utility_usage(grenades: DataFrame, tick_rate: int = g.TICK_RATE) -> DataFrame:
    """Per game, team and grenade type: grenades thrown and mean time in the air."""
    key = (*GAME, "throwerTeam", "grenadeType")
    r = distinct_rows(grenades, ["throwerTeam", "grenadeType", "throwTick", "destroyTick"], cluster_by=GAME)
    air = (F.col("destroyTick") - F.col("throwTick")) / F.lit(float(tick_rate))
    return r.groupBy(*key).agg(F.count(F.lit(1)).alias("n_thrown"), F.avg(air).alias("mean_airtime_s"))


def weapon_class_kills(kills: DataFrame, catalog: DataFrame) -> DataFrame:
    """Kills per map and weapon class (from the catalog)."""
    ev = distinct_rows(kills, ["weapon", "mapName"]).select(
        F.lit("kills").alias("table_name"), "archive", "demo", "pos", "weapon", "mapName")
    classed = g.classify_weapons(ev, catalog)
    return classed.groupBy("mapName", "weaponClass").agg(F.count(F.lit(1)).alias("n_kills"))


def flash_effectiveness(flashes: DataFrame, kills: DataFrame, tick_rate: int = g.TICK_RATE) -> DataFrame:
    """Per flash thrower: enemies and team mates blinded, enemy blind time, kills on blinded victims."""
    f = distinct_rows(flashes, ["attackerSteamID", "attackerSide", "playerSide", "playerSteamID",
                                "flashDuration"]).filter(F.col("attackerSteamID").isNotNull())
    enemy = (F.col("attackerSide").isNotNull() & F.col("playerSide").isNotNull()
             & (F.col("attackerSide") != F.col("playerSide")))
    mate = (F.col("attackerSide") == F.col("playerSide")) & (F.col("playerSteamID") != F.col("attackerSteamID"))
    dur = F.when(enemy & F.col("flashDuration").isNotNull() & ~F.isnan("flashDuration"), F.col("flashDuration"))
    throws = f.select(F.col("attackerSteamID").alias("steamID"), F.lit(1).alias("_thrower"),
                      F.coalesce(enemy, F.lit(False)).cast("long").alias("e"),
                      F.coalesce(mate, F.lit(False)).cast("long").alias("m"),
                      dur.alias("s"), F.lit(0).cast("long").alias("k"))
    credited = (g.attribute_flashes(kills, flashes, tick_rate)
                .filter(F.col("flashThrowerSteamID").isNotNull())
                .select(F.col("flashThrowerSteamID").alias("steamID"), F.lit(0).alias("_thrower"),
                        F.lit(0).cast("long").alias("e"), F.lit(0).cast("long").alias("m"),
                        F.lit(None).cast("double").alias("s"), F.lit(1).cast("long").alias("k")))
    return (throws.unionByName(credited).groupBy("steamID")
            .agg(F.max("_thrower").alias("_thrower"), F.sum("e").alias("n_enemies_blinded"),
                 F.sum("m").alias("n_team_blinded"), F.coalesce(F.sum("s"), F.lit(0.0)).alias("enemy_blind_s"),
                 F.sum("k").alias("n_flash_kills"))
            .filter(F.col("_thrower") == 1).drop("_thrower"))


def average_damage_per_round(damages: DataFrame, states: DataFrame) -> DataFrame:
    """Per player, capped health damage to enemies per round played."""
    played = (states.filter(F.col("roundNum").isNotNull() & F.col("steamID").isNotNull())
              .select(*ROUND, "steamID").distinct()
              .select("steamID", F.lit(1).cast("long").alias("r"), F.lit(0).cast("long").alias("d")))
    capped = g.cap_damage(damages, carry=["attackerSteamID", "attackerSide", "victimSide"])
    dealt = (capped.filter(F.col("attackerSteamID").isNotNull() & _enemy())
             .select(F.col("attackerSteamID").alias("steamID"), F.lit(0).cast("long").alias("r"),
                     F.coalesce(F.col("hpDamageTaken"), F.lit(0)).cast("long").alias("d")))
    out = (played.unionByName(dealt).groupBy("steamID")
           .agg(F.sum("r").alias("rounds_played"), F.sum("d").alias("damage"))
           .filter(F.col("rounds_played") > 0))
    return out.withColumn("adr", F.col("damage") / F.col("rounds_played"))


def headshot_rate_by_weapon(kills: DataFrame) -> DataFrame:
    """Per weapon, kills and the share of them that were headshots."""
    k = distinct_rows(kills, ["weapon", "isHeadshot"])
    return (k.groupBy("weapon").agg(F.count(F.lit(1)).alias("n_kills"),
                                     F.sum(F.when(F.col("isHeadshot") == F.lit(True), 1).otherwise(0))
                                     .cast("long").alias("n_headshots"))
            .withColumn("headshot_rate", F.col("n_headshots") / F.col("n_kills")))


def approx_distinct_players(states: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct players per day (HyperLogLog++, mergeable map-side sketches)."""
    return states.groupBy("ds").agg(F.approx_count_distinct("steamID", rsd).cast("long").alias("n_players"))


def approx_round_duration_quantiles(rounds: DataFrame, tick_rate: int = g.TICK_RATE,
                                    accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of playing time per round, per map.

    ``percentile_approx`` returns values seen in the data with a rank error of at
    most ``n / accuracy``; its sketches merge map-side.
    """
    r = distinct_rows(rounds, ["mapName", "freezeTimeEndTick", "endTick"]).filter(
        F.col("mapName").isNotNull() & F.col("freezeTimeEndTick").isNotNull() & F.col("endTick").isNotNull())
    dur = (F.col("endTick") - F.col("freezeTimeEndTick")) / F.lit(float(tick_rate))
    q = F.percentile_approx(dur, [0.5, 0.9], accuracy)
    return (r.groupBy("mapName").agg(F.count(F.lit(1)).alias("n_rounds"), q.alias("_q"))
            .select("mapName", "n_rounds", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s")))


def position_heatmap(states: DataFrame, cell: float = 256.0) -> DataFrame:
    """Living players per map, side and square grid cell."""
    r = distinct_rows(states, ["mapName", "side", "x", "y", "isAlive"]).filter(
        (F.col("isAlive") == F.lit(True)) & F.col("x").isNotNull() & F.col("y").isNotNull()
        & ~F.isnan("x") & ~F.isnan("y") & F.col("mapName").isNotNull() & F.col("side").isNotNull())
    return (r.groupBy("mapName", "side", F.floor(F.col("x") / cell).alias("cell_x"),
                      F.floor(F.col("y") / cell).alias("cell_y"))
            .agg(F.count(F.lit(1)).alias("n_states")))


def round_win_model(rounds: DataFrame) -> DataFrame:
    """Probability that the CT side wins a round, from both sides' freeze-time-end
    equipment values, by logistic regression trained with MLlib (distributed
    gradient aggregation). Equal features get equal scores."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    r = (distinct_rows(rounds, ["winningSide", "ctFreezeTimeEndEqVal", "tFreezeTimeEndEqVal"])
         .filter(F.col("winningSide").isin("CT", "T") & F.col("ctFreezeTimeEndEqVal").isNotNull()
                 & F.col("tFreezeTimeEndEqVal").isNotNull())
         .withColumn("label", (F.col("winningSide") == "CT").cast("double"))
         .withColumn("ct", F.col("ctFreezeTimeEndEqVal").cast("double"))
         .withColumn("t", F.col("tFreezeTimeEndEqVal").cast("double")))
    assembled = VectorAssembler(inputCols=["ct", "t"], outputCol="features").transform(r)
    model = LogisticRegression(maxIter=100, regParam=0.0, tol=1e-9).fit(assembled)
    scored = model.transform(assembled)
    return scored.select("archive", "demo", "pos", vector_to_array("probability")[1].alias("p_ct_win"))


def team_components(games: DataFrame) -> DataFrame:
    """Label each team with the smallest team name reachable through played games.

    Label propagation over the team graph with DataFrame joins, run until no
    label changes (labels only decrease, so it always ends; pointer jumping
    keeps the number of rounds near the logarithm of the graph's diameter).
    Teams that never met, even indirectly, get different labels and can be
    rated independently.
    """
    edges = games.select(F.col("team_a").alias("a"), F.col("team_b").alias("b"))
    edges = (edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
             .checkpoint(eager=True))
    labels = edges.select(F.col("a").alias("team")).distinct().withColumn("label", F.col("team"))
    while True:
        proposed = (edges.join(labels.withColumnRenamed("team", "b"), "b")
                    .groupBy(F.col("a").alias("team")).agg(F.min("label").alias("cand")))
        hop = (labels.join(proposed, "team", "left")
               .select("team", F.least("label", F.coalesce("cand", F.col("label"))).alias("label")))
        # Pointer jumping: take the label of the label, halving the distance to
        # the component's smallest name each round.
        jumped = (hop.join(hop.select(F.col("team").alias("label"), F.col("label").alias("_via")), "label", "left")
                  .select("team", F.least("label", F.coalesce("_via", F.col("label"))).alias("label")))
        updated = (jumped.join(labels.withColumnRenamed("label", "_old"), "team")
                   .withColumn("_changed", F.col("label") != F.col("_old"))
                   .select("team", "label", "_changed").checkpoint(eager=True))
        labels = updated.select("team", "label")
        if not updated.filter("_changed").limit(1).collect():
            break
    return labels


def team_elo_ratings(rounds: DataFrame, k_factor: float = 32.0, start: float = 1000.0) -> DataFrame:
    """Elo ratings from all game results replayed in (ds, archive, demo) order.

    A rating depends on every earlier game of the team and of its opponents, so
    the replay is sequential within a group of teams that met directly or
    indirectly. Teams are split into such groups by label propagation and each
    group is replayed by ``applyInPandas`` over its games (one row per game, not
    per event). A replay delivered again on a later day is counted once.
    """
    import pandas as pd

    from ..functions.columns import match_id_from_path

    summary = game_summary(rounds).filter(F.size("teams") == 2)
    first_day = (rounds.groupBy(*GAME).agg(F.min("ds").alias("ds"))
                 .withColumn("match_id", match_id_from_path("archive")))
    w = Window.partitionBy("match_id", "demo").orderBy("ds", "archive")
    firsts = first_day.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
    games = (summary.join(firsts, list(GAME))
             .select("ds", *GAME, F.col("teams")[0].alias("team_a"), F.col("teams")[1].alias("team_b"),
                     "winner"))
    labels = team_components(games)
    grouped = games.join(labels.withColumnRenamed("team", "team_a"), "team_a")

    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        ratings: dict[str, float] = {}
        played: dict[str, int] = {}
        for row in pdf.sort_values(["ds", "archive", "demo"]).itertuples(index=False):
            a, b = row.team_a, row.team_b
            ra, rb = ratings.get(a, start), ratings.get(b, start)
            ea = 1.0 / (1.0 + 10.0 ** ((rb - ra) / 400.0))
            sa = 0.5 if row.winner is None or pd.isna(row.winner) else (1.0 if row.winner == a else 0.0)
            ratings[a] = ra + k_factor * (sa - ea)
            ratings[b] = rb + k_factor * ((1.0 - sa) - (1.0 - ea))
            played[a] = played.get(a, 0) + 1
            played[b] = played.get(b, 0) + 1
        return pd.DataFrame({"team": list(ratings), "rating": list(ratings.values()),
                             "n_games": [played[t] for t in ratings]})

    return grouped.groupBy("label").applyInPandas(replay, "team STRING, rating DOUBLE, n_games BIGINT")


def multi_kill_rounds(kills: DataFrame) -> DataFrame:
    """Per player: rounds with at least one enemy kill and rounds with 2, 3, 4 and
    5 or more enemy kills. Counts per (round, player) combine map-side."""
    k = distinct_rows(kills, ["roundNum", "attackerSteamID", "attackerSide", "victimSide"]).filter(
        F.col("roundNum").isNotNull() & F.col("attackerSteamID").isNotNull() & _enemy())
    per_round = k.groupBy(*ROUND, "attackerSteamID").agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    return (per_round.groupBy(F.col("attackerSteamID").alias("steamID"))
            .agg(F.count(F.lit(1)).alias("n_rounds_with_kills"),
                 F.sum((n == 2).cast("long")).alias("n_2k"), F.sum((n == 3).cast("long")).alias("n_3k"),
                 F.sum((n == 4).cast("long")).alias("n_4k"), F.sum((n >= 5).cast("long")).alias("n_5k")))


def clutch_rounds(states: DataFrame, rounds: DataFrame) -> DataFrame:
    """Per player: clutches played and won.

    A side is in a clutch from the first tick of a round at which it has exactly
    one living player and the other side at least one; that player is the
    clutcher, and the clutch is won when the side wins the round (winner from
    the round's rows, smallest ``pos`` per round number). Player states are
    partitioned by round once; counts per tick, the first clutch tick per side
    and its player all run inside that partitioning.
    """
    ok = (F.col("roundNum").isNotNull() & F.col("tick").isNotNull() & F.col("steamID").isNotNull()
          & F.col("side").isin("CT", "T"))
    rows = distinct_rows(states.filter(ok), ["roundNum", "tick", "side", "steamID", "isAlive"], cluster_by=ROUND)
    alive = F.col("isAlive") == F.lit(True)
    per_tick = rows.groupBy(*ROUND, "tick").agg(
        *[F.sum(F.when((F.col("side") == s) & alive, 1).otherwise(0)).alias(f"_{s}") for s in ("CT", "T")],
        *[F.max(F.when((F.col("side") == s) & alive, F.col("steamID"))).alias(f"_{s}_player") for s in ("CT", "T")])
    sides = per_tick.select(*ROUND, "tick", F.explode(F.array(*[
        F.struct(F.lit(own).alias("side"), F.col(f"_{own}").alias("own"), F.col(f"_{other}").alias("enemies"),
                 F.col(f"_{own}_player").alias("steamID"))
        for own, other in (("CT", "T"), ("T", "CT"))])).alias("_s")).select(*ROUND, "tick", "_s.*")
    clutches = (sides.filter((F.col("own") == 1) & (F.col("enemies") >= 1))
                .groupBy(*ROUND, "side")
                .agg(F.min_by(F.struct("steamID", "enemies"), "tick").alias("_c")))
    winners = g.kept_rounds(rounds, ["winningSide"]).select(*ROUND, "winningSide")
    judged = clutches.join(winners, list(ROUND), "left").select(
        F.col("_c.steamID").alias("steamID"), F.col("_c.enemies").alias("enemies"),
        F.coalesce(F.col("winningSide") == F.col("side"), F.lit(False)).alias("won"))
    return judged.groupBy("steamID").agg(
        F.count(F.lit(1)).alias("n_clutches"), F.sum(F.col("won").cast("long")).alias("n_won"),
        F.sum((F.col("won") & (F.col("enemies") >= 2)).cast("long")).alias("n_won_vs_two_or_more"))
