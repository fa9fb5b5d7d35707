"""Load jobs: the eight table loads, the reload check and the whole-batch ingest.

Each job writes real target tables into a fresh folder under the shared root and
returns what it reads back, so the result is what a later reader would see.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import match_id_from_path
from ..operators.dedup import distinct_rows, union_all
from ..operators.load import (
    REJECT_SCHEMA,
    batch_match_ids,
    create_tables,
    insert_ignore,
    load_table,
    plan_load,
    read_target,
    replay_item,
)
from ..schemas import MAX_TEXT, TABLES, spec
from ..session import new_run_folder
from ..sources.tables import read_events

# --- reference SQL (DuckDB), built from the declared schemas -----------------------

MATCH_ID_SQL = "regexp_extract(replace(archive, '.rar', ''), '[^/]*$')"


def _kept_rows_sql(table: str, keys: str = "declared") -> str:
    """DuckDB SQL for the rows a load into an empty target keeps, with row id."""
    t = spec(table)
    key = t.key_for(keys)
    checks = [f"{c} IS NULL" for c in t.required] + [f"length({c}) > {MAX_TEXT}" for c in t.text_columns]
    cols = []
    for f in t.schema.fields:
        if f.name == "matchID":
            cols.append(f"{MATCH_ID_SQL} AS matchID")
        elif f.name in t.fill_zero:
            cols.append(f"CAST(coalesce(CASE WHEN isnan({f.name}) THEN 0 ELSE {f.name} END, 0) AS INTEGER) AS {f.name}")
        else:
            cols.append(f.name)
    bad = " OR ".join(checks)
    order = "ORDER BY archive, demo, pos"
    if keys == "wide":
        dedup = (f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(key)} {order}) AS rn "
                 f"FROM shaped) WHERE rn = 1")
    else:
        notnull = " AND ".join(f"{c} IS NOT NULL" for c in key)
        anynull = " OR ".join(f"{c} IS NULL" for c in key)
        dedup = (f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(key)} {order}) AS rn "
                 f"FROM shaped WHERE {notnull}) WHERE rn = 1 "
                 f"UNION ALL SELECT *, 1 AS rn FROM shaped WHERE {anynull}")
    return (
        f"WITH bad AS (SELECT DISTINCT archive, demo FROM {table} WHERE {bad}), "
        f"shaped AS (SELECT {', '.join(cols)}, archive, demo, pos FROM {table} t "
        f"WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.archive = t.archive AND b.demo = t.demo)), "
        f"kept AS ({dedup}) "
    )


def _load_sql(table: str, keys: str = "declared") -> str:
    cols = ", ".join(spec(table).columns)
    return _kept_rows_sql(table, keys) + f"SELECT {cols} FROM kept"


LOAD_BOMB_EVENTS_SQL = _load_sql("bomb_events")
LOAD_DAMAGES_SQL = _load_sql("damages")
LOAD_FLASHES_SQL = _load_sql("flashes")
LOAD_GRENADES_SQL = _load_sql("grenades")
LOAD_KILLS_SQL = _load_sql("kills")
LOAD_PLAYER_FRAMES_SQL = _load_sql("player_frames")
LOAD_ROUNDS_SQL = _load_sql("rounds")
LOAD_WEAPON_FIRES_SQL = _load_sql("weapon_fires")
LOAD_KILLS_WIDE_SQL = _load_sql("kills", "wide")
LOAD_PLAYER_FRAMES_WIDE_SQL = _load_sql("player_frames", "wide")

# Two loads of the same kills: the second adds back every NULL-key row.
KILL_COUNTS_AFTER_RELOAD_SQL = (
    _kept_rows_sql("kills")
    + ", stored AS (SELECT ds, matchID, mapName FROM kept UNION ALL "
      "SELECT ds, matchID, mapName FROM kept WHERE tick IS NULL OR mapName IS NULL) "
      "SELECT ds, matchID, mapName, count(*) AS n_kills FROM stored GROUP BY ds, matchID, mapName"
)


def _key_collisions_part(table: str) -> str:
    key = spec(table).key
    return (
        f"(SELECT '{table}' AS table_name, o.match_id, o.n_offered, coalesce(k.n_kept, 0) AS n_kept "
        f"FROM (SELECT {MATCH_ID_SQL} AS match_id, count(*) AS n_offered FROM "
        f"(SELECT DISTINCT archive, demo, pos FROM {table}) GROUP BY 1) o LEFT JOIN "
        f"({_kept_rows_sql(table)} SELECT matchID AS match_id, count(*) AS n_kept FROM kept GROUP BY 1) k "
        f"ON o.match_id = k.match_id)"
    ) if key else ""


KEY_COLLISIONS_SQL = (
    "SELECT table_name, match_id, n_offered, n_kept, n_offered - n_kept AS n_lost FROM ("
    + " UNION ALL ".join(_key_collisions_part(t) for t in TABLES) + ")"
)


def _reload_part(table: str) -> str:
    anynull = " OR ".join(f"{c} IS NULL" for c in spec(table).key)
    return (f"({_kept_rows_sql(table)} SELECT '{table}' AS table_name, count(*) AS rows_first, "
            f"count(*) + count(*) FILTER (WHERE {anynull}) AS rows_second FROM kept)")


RELOAD_SAME_BATCH_SQL = " UNION ALL ".join(_reload_part(t) for t in TABLES)


def _ingest_part(table: str) -> str:
    return (f"({_kept_rows_sql(table)} SELECT ds, '{table}' AS table_name, count(*) AS n FROM kept GROUP BY ds)")


INGEST_DAYS_SQL = (
    "WITH days AS (" + " UNION ".join(f"SELECT DISTINCT ds FROM {t}" for t in TABLES) + "), "
    "grid AS (SELECT ds, unnest(['" + "', '".join(TABLES) + "']) AS table_name FROM days), "
    "counts AS (" + " UNION ALL ".join(_ingest_part(t) for t in TABLES) + ") "
    "SELECT g.ds, g.table_name, coalesce(c.n, 0) AS n_inserted FROM grid g "
    "LEFT JOIN counts c ON c.ds = g.ds AND c.table_name = g.table_name"
)


LOAD_FRAMES_SQL = """
WITH r AS (SELECT DISTINCT archive, demo, pos, ds, roundNum, tick, seconds, side, teamName, isAlive, equipmentValue,
                  coalesce(flashGrenades, 0) + coalesce(smokeGrenades, 0) + coalesce(heGrenades, 0)
                  + coalesce(fireGrenades, 0) AS utility
           FROM player_frames WHERE tick IS NOT NULL AND roundNum IS NOT NULL),
t AS (SELECT archive, demo, roundNum, tick, min(ds) AS ds, min(seconds) AS seconds,
  min(CASE WHEN side = 'CT' THEN teamName END) AS ctTeamName,
  CAST(coalesce(sum(CASE WHEN side = 'CT' AND isAlive THEN coalesce(equipmentValue, 0) END), 0) AS INTEGER) AS ctEqVal,
  CAST(count(*) FILTER (WHERE side = 'CT' AND isAlive) AS INTEGER) AS ctAlivePlayers,
  CAST(coalesce(sum(CASE WHEN side = 'CT' AND isAlive THEN utility END), 0) AS INTEGER) AS ctUtility,
  min(CASE WHEN side = 'T' THEN teamName END) AS tTeamName,
  CAST(coalesce(sum(CASE WHEN side = 'T' AND isAlive THEN coalesce(equipmentValue, 0) END), 0) AS INTEGER) AS tEqVal,
  CAST(count(*) FILTER (WHERE side = 'T' AND isAlive) AS INTEGER) AS tAlivePlayers,
  CAST(coalesce(sum(CASE WHEN side = 'T' AND isAlive THEN utility END), 0) AS INTEGER) AS tUtility
  FROM r GROUP BY archive, demo, roundNum, tick),
m AS (SELECT *, """ + MATCH_ID_SQL + """ AS matchID,
             row_number() OVER (PARTITION BY """ + MATCH_ID_SQL + """, tick, roundNum ORDER BY archive, demo) AS rn FROM t)
SELECT ds, matchID, roundNum, tick, seconds, ctTeamName, ctEqVal, ctAlivePlayers, ctUtility, tTeamName, tEqVal,
       tAlivePlayers, tUtility FROM m WHERE rn = 1
"""


# --- jobs ------------------------------------------------------------------------------

def load_into_fresh_target(spark: SparkSession, tables_dir: str, table: str,
                           keys: str = "declared") -> DataFrame:
    """Load one parsed table into an empty target and return the stored rows."""
    location = new_run_folder(spark, f"load-{table}")
    rows = read_events(spark, tables_dir, table)
    load_table(spark, rows, location, table, keys, rejects_path=f"{location}/_rejects")
    return read_target(spark, location, table)


def load_bomb_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bomb actions into BombEvents, first row per (matchID, tick, mapName)."""
    return load_into_fresh_target(spark, tables_dir, "bomb_events")


def load_damages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits into Damages, unknown zoom level stored as 0, first row per (matchID, tick, mapName)."""
    return load_into_fresh_target(spark, tables_dir, "damages")


def load_flashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blindings into Flashes, the parser's own match label dropped."""
    return load_into_fresh_target(spark, tables_dir, "flashes")


def load_grenades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grenades into Grenades, first row per (matchID, throwTick, mapName)."""
    return load_into_fresh_target(spark, tables_dir, "grenades")


def load_kills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kills into Kills, first row per (matchID, tick, mapName)."""
    return load_into_fresh_target(spark, tables_dir, "kills")


def load_player_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player states into PlayerFrames; the declared key keeps one player per tick."""
    return load_into_fresh_target(spark, tables_dir, "player_frames")


def load_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounds into Rounds, first row per (matchID, startTick)."""
    return load_into_fresh_target(spark, tables_dir, "rounds")


def load_weapon_fires(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shots into WeaponFires, first row per (matchID, tick, playerSteamID, mapName)."""
    return load_into_fresh_target(spark, tables_dir, "weapon_fires")


def load_kills_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kills under the wide key (adds the victim), so same-tick kills all survive."""
    return load_into_fresh_target(spark, tables_dir, "kills", keys="wide")


def load_player_frames_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player states under the wide key (adds the player): all ten players per tick."""
    return load_into_fresh_target(spark, tables_dir, "player_frames", keys="wide")


def ingest_replays(spark: SparkSession, replays: DataFrame, location: str, days: DataFrame | None = None) -> DataFrame:
    """Load decoded replay documents (see ``sources.replays.read_replays``) into the eight targets.

    Replays that did not decode, and archives that could not be read, are recorded as rejects.
    Returns rows inserted per day and table, for ``days`` or else the days of the documents.
    """
    from ..sources.replays import split_tables

    # Every document is decoded once and stored by column: each table then reads its own array only.
    path = f"{location}/_documents"
    replays.write.mode("overwrite").parquet(path)
    documents = spark.read.schema(replays.schema).parquet(path)
    archive = F.col("member").isNull()
    documents.filter("error is not null").select(
        "ds", F.when(archive, F.lit("extract_archives")).otherwise(F.lit("load_tables")).alias("stage"),
        F.when(archive, F.col("path")).otherwise(replay_item("path", "member")).alias("item"),
        F.col("error").alias("reason")).write.mode("append").parquet(f"{location}/_rejects/table=replays")
    return load_days(spark, split_tables(documents), location, documents.select("ds") if days is None else days)


def load_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill the Frames table, which the parsed tables never load, from player states.

    Team state per tick and side comes from ``team_frames``; the match id is
    stamped from the archive and the first game (by archive, demo) wins each
    declared key ``(matchID, tick, roundNum)``.
    """
    from ..operators.dedup import dedup_first
    from ..operators.games import team_frames
    from ..schemas import FRAMES

    location = new_run_folder(spark, "load-frames")
    states = read_events(spark, tables_dir, "player_frames")
    rows = team_frames(states, with_lineage=True)
    stamped = rows.withColumn("matchID", match_id_from_path("archive"))
    kept = dedup_first(stamped, FRAMES.key, ("archive", "demo"))
    create_tables(spark, location, ["frames"])
    insert_ignore(spark, kept.select(*FRAMES.columns, "archive", "demo"), location, "frames",
                  match_ids=batch_match_ids(states))
    return read_target(spark, location, "frames")


def kill_counts_after_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the same kills twice, then count stored kills per day, match and map.

    The smallest end-to-end check of lineage, first-wins and the anti-join: the
    second load adds back only rows with a NULL key part.
    """
    location = new_run_folder(spark, "kills-reload")
    rows = read_events(spark, tables_dir, "kills")
    for _ in range(2):
        load_table(spark, rows, location, "kills")
    return (read_target(spark, location, "kills")
            .groupBy("ds", "matchID", "mapName").agg(F.count(F.lit(1)).alias("n_kills")))


def for_each_table(fn, tables=tuple(TABLES), workers: int = 8) -> list:
    """Run ``fn(table)`` for independent tables as concurrent Spark jobs.

    Each table has its own target and reject folders, so the jobs never share
    an output directory; the scheduler interleaves their tasks on the cluster.
    """
    with ThreadPoolExecutor(max_workers=min(workers, len(tables))) as pool:
        return list(pool.map(fn, tables))


def reload_same_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every table twice in full into empty targets and count rows after each load."""
    location = new_run_folder(spark, "reload")

    def twice(table: str) -> tuple[str, int, int]:
        rows = read_events(spark, tables_dir, table)
        sizes = []
        for _ in range(2):
            load_table(spark, rows, location, table, rejects_path=f"{location}/_rejects/table={table}")
            sizes.append(read_target(spark, location, table).count())
        return table, sizes[0], sizes[1]

    counts = for_each_table(twice)
    return spark.createDataFrame(counts, "table_name STRING, rows_first BIGINT, rows_second BIGINT")


def key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and match: distinct parsed rows offered, rows the declared key keeps, rows lost."""
    parts = []
    for table in TABLES:
        rows = read_events(spark, tables_dir, table)
        offered = (distinct_rows(rows).groupBy(match_id_from_path("archive").alias("match_id"))
                   .agg(F.count(F.lit(1)).alias("n_offered")))
        kept = (plan_load(rows, table).kept.groupBy(F.col("matchID").alias("match_id"))
                .agg(F.count(F.lit(1)).alias("n_kept")))
        parts.append(offered.join(kept, "match_id", "left")
                     .select(F.lit(table).alias("table_name"), "match_id", "n_offered",
                             F.coalesce("n_kept", F.lit(0)).alias("n_kept")))
    out = union_all(parts)
    return out.withColumn("n_lost", F.col("n_offered") - F.col("n_kept"))


def ingest_days(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """The whole daily load for every day in one batch. Returns rows inserted per day and table (0 when none)."""
    parts = {t: read_events(spark, tables_dir, t) for t in TABLES}
    return load_days(spark, parts, location or new_run_folder(spark, "ingest"), union_all([p.select("ds") for p in parts.values()]))


def load_days(spark: SparkSession, parts: dict[str, DataFrame], location: str, days: DataFrame,
              completed: DataFrame | None = None) -> DataFrame:
    """Load the parsed rows of all eight tables for ``days`` (``ds``), of which all or those in ``completed`` succeed.

    Creates the nine targets if absent, appends the eight parsed tables with
    first-wins keys checked against all stored history, records rejected replays,
    and writes one completion row per day last. Returns rows inserted per day and
    table (0 when none).
    """
    create_tables(spark, location)

    def load_one(table: str) -> DataFrame:
        # Counts before the append are materialised first; the new rows per day
        # are the difference after it. Only the batch's own days (a short list) can
        # change, so no other partition is read.
        rows = parts[table]
        touched = F.col("ds").isin([r["ds"] for r in rows.select("ds").distinct().collect() if r["ds"] is not None])
        before = _counts_by_day(read_target(spark, location, table).filter(touched), table).checkpoint(eager=True)
        plan = plan_load(rows, table)
        insert_ignore(spark, plan.kept, location, table, match_ids=batch_match_ids(rows))
        plan.rejects.write.mode("append").partitionBy("ds").parquet(f"{location}/_rejects/table={table}")
        after = _counts_by_day(read_target(spark, location, table).filter(touched), table)
        return (after.join(before.withColumnRenamed("n", "n0"), ["ds", "table_name"], "left")
                .select("ds", "table_name", (F.col("n") - F.coalesce("n0", F.lit(0))).alias("n")))

    inserted = for_each_table(load_one)
    grid = days.select("ds").distinct().select("ds", F.explode(F.array(*[F.lit(t) for t in TABLES])).alias("table_name"))
    report = (grid.join(union_all(inserted), ["ds", "table_name"], "left")
              .select("ds", "table_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_inserted")))
    result_path = f"{location}/_report"
    report.write.mode("overwrite").parquet(result_path)
    # Completion is logged last, once every table of the day is appended.
    ((spark.read.parquet(result_path) if completed is None else completed).select("ds").distinct()
     .withColumn("completed_at", F.current_timestamp())
     .write.mode("append").parquet(f"{location}/_completed"))
    return spark.read.parquet(result_path)


def _counts_by_day(target: DataFrame, table: str) -> DataFrame:
    return target.groupBy("ds").agg(F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit(table))


def read_completed(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema("ds STRING, completed_at TIMESTAMP").parquet(f"{location}/_completed")


__all__ = [
    "REJECT_SCHEMA", "ingest_days", "key_collisions", "kill_counts_after_reload",
    "load_bomb_events", "load_damages", "load_flashes", "load_grenades", "load_kills",
    "load_kills_wide", "load_player_frames", "load_player_frames_wide", "load_rounds",
    "load_weapon_fires", "read_completed", "reload_same_batch",
]
