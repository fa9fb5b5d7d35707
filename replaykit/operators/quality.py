"""Data-quality reports over the parsed event tables: what the loads would refuse,
which rows escape deduplication, what was delivered twice, and an index of replays."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import match_id_from_path
from ..schemas import MAX_TEXT, spec
from .dedup import distinct_rows, union_all

GAME = ("archive", "demo")


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per parsed row and column that its declared table would refuse:
    a NULL required boolean or a text longer than 255 characters."""
    parts = []
    for name, df in tables.items():
        t = spec(name)
        present = set(df.columns)
        checks = []
        for c in t.required:
            cond = F.col(c).isNull() if c in present else F.lit(True)
            checks.append(F.when(cond, F.struct(F.lit(c).alias("column_name"), F.lit("null").alias("reason"))))
        for c in t.text_columns:
            if c in present:
                checks.append(F.when(F.length(c) > MAX_TEXT,
                                     F.struct(F.lit(c).alias("column_name"), F.lit("too_long").alias("reason"))))
        if not checks:
            continue
        found = F.filter(F.array(*checks), lambda v: v.isNotNull())
        parts.append(df.select(F.lit(name).alias("table_name"), "archive", "demo", "pos",
                               F.explode(found).alias("_v")).select("table_name", "archive", "demo", "pos", "_v.*"))
    return union_all(parts).distinct()


def null_key_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and declared key column (the match id aside): distinct rows whose
    value is NULL, which therefore never conflict and load again on every rerun."""
    parts = []
    for name, df in tables.items():
        cols = [c for c in spec(name).key if c != "matchID"]
        some_null = reduce(or_, [F.col(c).isNull() for c in cols])
        flags = distinct_rows(df.filter(some_null), [F.col(c).isNull().alias(c) for c in cols])
        sums = flags.agg(*[F.sum(F.col(c).cast("long")).alias(c) for c in cols])
        parts.append(sums.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("key_column"),
                     F.coalesce(F.col(c), F.lit(0)).alias("n_null")) for c in cols])).alias("_r")).select("_r.*"))
    return union_all(parts)


def relisted_replays(tables: dict[str, DataFrame]) -> DataFrame:
    """Replays (match id, member) delivered under more than one day."""
    days = union_all([df.select(match_id_from_path("archive").alias("match_id"), "demo", "ds").distinct()
                      for df in tables.values()]).distinct()
    return (days.groupBy("match_id", "demo")
            .agg(F.count(F.lit(1)).alias("n_days"), F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"))
            .filter(F.col("n_days") > 1))


MANIFEST_COUNTS = (("rounds", "n_rounds"), ("kills", "n_kills"), ("damages", "n_damages"),
                   ("grenades", "n_grenades"), ("flashes", "n_flashes"), ("weapon_fires", "n_weapon_fires"),
                   ("bomb_events", "n_bomb_events"), ("player_frames", "n_player_frames"))


def replay_manifest(tables: dict[str, DataFrame]) -> DataFrame:
    """One line per parsed replay: day, match, most frequent map and rows per table.

    All eight tables are projected to a few columns, partitioned by replay once,
    and every count, the map vote and the final join run inside that partitioning.
    """
    parts = []
    for name, _ in MANIFEST_COUNTS:
        df = tables[name]
        map_col = F.col("mapName") if name == "rounds" else F.lit(None).cast("string")
        parts.append(df.select(F.lit(name).alias("table_name"), "archive", "demo", "pos", "ds",
                               map_col.alias("mapName")))
    rows = union_all(parts).repartition(*GAME).distinct()
    counts = rows.groupBy(*GAME).agg(
        F.min("ds").alias("ds"),
        *[F.sum(F.when(F.col("table_name") == t, 1).otherwise(0)).cast("long").alias(c) for t, c in MANIFEST_COUNTS])
    votes = (rows.filter((F.col("table_name") == "rounds") & F.col("mapName").isNotNull())
             .groupBy(*GAME, "mapName").agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(*GAME).orderBy(F.col("_n").desc(), F.col("mapName").asc())
    top = (votes.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1)
           .select(*GAME, F.col("mapName").alias("map_name")))
    out = counts.join(top, list(GAME), "left")
    return out.select(*GAME, "ds", match_id_from_path("archive").alias("match_id"), "map_name",
                      *[c for _, c in MANIFEST_COUNTS])


def archive_match_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """Archives that delivered event rows: match id, first landing day, replays."""
    replays = union_all([df.groupBy(*GAME).agg(F.min("ds").alias("ds")) for df in tables.values()])
    per_replay = replays.groupBy(*GAME).agg(F.min("ds").alias("ds"))
    return (per_replay.groupBy("archive").agg(F.min("ds").alias("ds"), F.count(F.lit(1)).alias("n_replays"))
            .select("archive", match_id_from_path("archive").alias("match_id"), "ds", "n_replays"))


def player_name_variants(states: DataFrame) -> DataFrame:
    """Player ids seen under several names, and whether the names differ only in
    case or surrounding white space (Unicode white space and case mapping)."""
    names = states.filter(F.col("steamID").isNotNull() & F.col("name").isNotNull()).select("steamID", "name").distinct()
    folded = F.lower(F.regexp_replace("name", r"(?U)^\s+|\s+$", ""))
    return (names.groupBy("steamID")
            .agg(F.count(F.lit(1)).alias("n_names"), F.sort_array(F.collect_list("name")).alias("names"),
                 (F.count_distinct(folded) == 1).alias("trivial"))
            .filter(F.col("n_names") > 1))


def column_profile(rows: DataFrame) -> DataFrame:
    """Per column of ``rows``: ``position`` from 1, ``column_name``, ``n_rows``, ``n_nulls``, ``n_nans``
    and ``n_distinct`` (exact, NULL left out; all NaN are one value and 0.0 equals -0.0).

    Equal values of a column are counted map-side before they are shuffled, so a flag or a map name
    costs a few rows per task. A table without rows still gives a row for every column.
    """
    cells = []
    for position, field in enumerate(rows.schema.fields, 1):
        value, double = F.col(f"`{field.name}`"), field.dataType.typeName() == "double"
        cells.append(F.struct(F.lit(position).alias("position"), (value + F.lit(0.0) if double else value).cast("string").alias("value"),
                              (F.coalesce(F.isnan(value), F.lit(False)) if double else F.lit(False)).alias("nan")))
    values = rows.select(F.explode(F.array(*cells)).alias("cell")).groupBy("cell.position", "cell.value", "cell.nan").agg(
        F.count(F.lit(1)).alias("n"))
    counts = values.groupBy("position").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_nulls"),
        F.sum(F.when(F.col("nan"), F.col("n"))).alias("n_nans"), F.count("value").alias("n_distinct"))
    names = rows.sparkSession.createDataFrame(list(enumerate(rows.columns, 1)), "position INT, column_name STRING")
    return names.join(counts, "position", "left").select("position", "column_name", *[
        F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_nulls", "n_nans", "n_distinct")])
