"""Statistics for preparing a match: how consistent players are, how teams do on each map
and against each other, what an advantage is worth and which routes are taken."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import match_id_from_path
from . import games as g
from .dedup import distinct_rows
from .stats import GAME, ROUND, _enemy, game_summary


def player_kast(kills: DataFrame, states: DataFrame) -> DataFrame:
    """Per player, the share of rounds with a kill, an assist, survival or a traded death.

    A player's rounds are those with a recorded state. States, kills and trades become marks
    of one (round, player) and meet in one aggregation that combines map-side, so repeated
    rows change nothing and no kills are paired with states.
    """
    def marks(df: DataFrame, player: str, kind: str) -> DataFrame:
        return df.filter(F.col("roundNum").isNotNull() & F.col(player).isNotNull()).select(
            *ROUND, F.col(player).alias("steamID"),
            *[F.lit(name == kind).alias(name) for name in ("played", "helped", "died")])

    trades = g.flag_trades(kills.withColumn("_round", F.col("roundNum")), carry=("_round",)).filter(
        "isTrade").withColumnRenamed("_round", "roundNum")
    rounds = (marks(states, "steamID", "played")
              .unionByName(marks(kills.filter(_enemy()), "attackerSteamID", "helped"))
              .unionByName(marks(kills, "assisterSteamID", "helped"))
              .unionByName(marks(trades, "playerTradedSteamID", "helped"))
              .unionByName(marks(kills, "victimSteamID", "died"))
              .groupBy(*ROUND, "steamID")
              .agg(*[F.max(name).alias(name) for name in ("played", "helped", "died")]))
    return (rounds.filter("played").groupBy("steamID")
            .agg(F.count(F.lit(1)).alias("rounds_played"),
                 F.sum((F.col("helped") | ~F.col("died")).cast("long")).alias("kast_rounds"))
            .withColumn("kast", F.col("kast_rounds") / F.col("rounds_played")))


def decided_rounds(rounds: DataFrame) -> DataFrame:
    """Rounds that a side won, with ``ct_won`` 1 or 0. Each round's first row decides."""
    return g.kept_rounds(rounds, ["winningSide"]).filter(F.col("winningSide").isin("CT", "T")).select(
        *ROUND, (F.col("winningSide") == "CT").cast("long").alias("ct_won"))


def advantage_win_rates(states: DataFrame, rounds: DataFrame) -> DataFrame:
    """How often CT wins a round in which so many players are alive on each side.

    A round counts once in every state that it reaches. States are partitioned by round
    once; living players per tick and the distinct states come from that partitioning.
    """
    timed = states.filter(F.col("tick").isNotNull() & F.col("roundNum").isNotNull())
    rows = distinct_rows(timed, ["roundNum", "tick", "side", "isAlive"], cluster_by=ROUND)

    def living(side: str):
        return F.count(F.when((F.col("side") == side) & F.col("isAlive"), 1)).cast("int")

    reached = rows.groupBy(*ROUND, "tick").agg(living("CT").alias("ct_alive"), living("T").alias("t_alive")).select(
        *ROUND, "ct_alive", "t_alive").distinct()
    return (reached.join(decided_rounds(rounds), list(ROUND)).groupBy("ct_alive", "t_alive")
            .agg(F.count(F.lit(1)).alias("n_rounds"), F.sum("ct_won").alias("ct_wins"))
            .withColumn("ct_win_rate", F.col("ct_wins") / F.col("n_rounds")))


def kill_impact(kills: DataFrame, rounds: DataFrame) -> DataFrame:
    """Per player, by how much their kills changed their side's chance to win the round.

    The chance at so many deaths on each side is the share of rounds reaching that state that
    CT won. Kills are counted per player and step between states before the chances are
    joined, so that join sees few rows however many kills there are.
    """
    usable = kills.filter(F.col("roundNum").isNotNull() & F.col("tick").isNotNull() & F.col("victimSide").isin("CT", "T"))
    won = decided_rounds(rounds)
    so_far = Window.partitionBy(*ROUND).orderBy("tick", "pos").rowsBetween(*g.UNBOUNDED_TO_HERE)
    lost = {side: (F.col("victimSide") == side).cast("int") for side in ("CT", "T")}
    deaths = distinct_rows(usable, ["roundNum", "tick", "victimSide", "attackerSide", "attackerSteamID"], cluster_by=ROUND).withColumns(
        {"ct": F.sum(lost["CT"]).over(so_far), "t": F.sum(lost["T"]).over(so_far)}).join(won, list(ROUND))
    start = won.select(F.lit(0).cast("long").alias("ct"), F.lit(0).cast("long").alias("t"), "ct_won")
    chances = deaths.select("ct", "t", "ct_won").unionAll(start).groupBy("ct", "t").agg(F.avg("ct_won").alias("chance"))
    steps = (deaths.filter(F.col("attackerSide").isin("CT", "T") & F.col("attackerSteamID").isNotNull())
             .groupBy(F.col("attackerSteamID").alias("steamID"), "attackerSide", "victimSide", "ct", "t")
             .agg(F.count(F.lit(1)).alias("n"))
             .withColumns({"ct_before": F.col("ct") - lost["CT"], "t_before": F.col("t") - lost["T"]}))
    before = chances.select(F.col("ct").alias("ct_before"), F.col("t").alias("t_before"), F.col("chance").alias("chance_before"))
    swing = (F.col("chance") - F.col("chance_before")) * F.when(F.col("attackerSide") == "CT", 1).otherwise(-1)
    return (steps.join(chances, ["ct", "t"]).join(before, ["ct_before", "t_before"]).groupBy("steamID")
            .agg(F.sum("n").alias("n_kills"), F.round(F.sum(swing * F.col("n")), 9).alias("impact")))


def team_games(rounds: DataFrame) -> DataFrame:
    """Games between two teams with their match id, day, teams, winner and score.

    A replay that was listed again counts on its first day only.
    """
    listings = Window.partitionBy("match_id", "demo")
    days = (rounds.groupBy(*GAME).agg(F.min("ds").alias("ds"))
            .withColumn("match_id", match_id_from_path("archive"))
            .withColumn("_first", F.min("ds").over(listings)).filter("ds = _first").drop("_first"))
    return game_summary(rounds).filter(F.size("teams") == 2).join(days, list(GAME))


def team_map_records(rounds: DataFrame) -> DataFrame:
    """Each team's games, wins, ties and rounds won and lost on each map."""
    won = F.coalesce(F.col("winner") == F.col("team"), F.lit(False))
    sides = team_games(rounds).withColumn("team", F.explode("teams"))
    return (sides.groupBy("map_name", "team").agg(
        F.count(F.lit(1)).alias("n_games"), F.sum(won.cast("long")).alias("n_wins"),
        F.sum(F.col("winner").isNull().cast("long")).alias("n_ties"),
        F.sum(F.when(won, F.col("winner_rounds")).otherwise(F.col("loser_rounds"))).alias("rounds_won"),
        F.sum(F.when(won, F.col("loser_rounds")).otherwise(F.col("winner_rounds"))).alias("rounds_lost"))
        .withColumn("win_rate", F.col("n_wins") / F.col("n_games")))


def series_results(rounds: DataFrame) -> DataFrame:
    """Each match between two teams: games won by either and the winner, NULL if they won as many."""
    def wins(team: str):
        return F.count(F.when(F.col("winner") == F.col(team), 1))

    games = team_games(rounds).withColumns({"team_a": F.col("teams")[0], "team_b": F.col("teams")[1]})
    return (games.groupBy("match_id", "team_a", "team_b")
            .agg(F.min("ds").alias("ds"), F.count(F.lit(1)).alias("n_games"),
                 wins("team_a").alias("wins_a"), wins("team_b").alias("wins_b"))
            .withColumn("winner", F.when(F.col("wins_a") > F.col("wins_b"), F.col("team_a"))
                        .when(F.col("wins_b") > F.col("wins_a"), F.col("team_b"))))


def place_transitions(states: DataFrame) -> DataFrame:
    """How often living players move from one named place to another, per map and side.

    States without a place are passed over. Moves are counted per round first, so that the
    number of rounds needs no distinct count over a popular route.
    """
    usable = states.filter(F.col("roundNum").isNotNull() & F.col("tick").isNotNull() & F.col("steamID").isNotNull()
                           & F.col("isAlive") & (F.col("lastPlaceName") != ""))
    one = (*ROUND, "steamID")
    rows = distinct_rows(usable, ["roundNum", "tick", "steamID", "mapName", "side", "lastPlaceName"], cluster_by=one)
    route = ["mapName", "side", "from_place", "to_place"]
    moves = (rows.withColumnRenamed("lastPlaceName", "to_place")
             .withColumn("from_place", F.lag("to_place").over(Window.partitionBy(*one).orderBy("tick", "pos")))
             .filter("from_place <> to_place"))
    return (moves.groupBy(*route, *ROUND).agg(F.count(F.lit(1)).alias("n"))
            .groupBy(*route).agg(F.sum("n").alias("n_moves"), F.count(F.lit(1)).alias("n_rounds")))
