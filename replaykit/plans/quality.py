"""Jobs for data-quality reports over the parsed event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as q
from ..operators.dedup import union_all
from ..operators.load import create_tables, load_table, read_target
from ..schemas import MAX_TEXT, TABLES, spec
from ..session import new_run_folder
from ..sources.tables import read_all_events, read_events
from .loads import for_each_table

MATCH_ID_SQL = "regexp_extract(replace(archive, '.rar', ''), '[^/]*$')"


def _violations_part(table: str) -> str:
    t = spec(table)
    checks = [f"SELECT '{table}' AS table_name, archive, demo, pos, '{c}' AS column_name, 'null' AS reason "
              f"FROM {table} WHERE {c} IS NULL" for c in t.required]
    checks += [f"SELECT '{table}' AS table_name, archive, demo, pos, '{c}' AS column_name, 'too_long' AS reason "
               f"FROM {table} WHERE length({c}) > {MAX_TEXT}" for c in t.text_columns]
    return " UNION ALL ".join(checks)


CONSTRAINT_VIOLATIONS_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(_violations_part(t) for t in TABLES) + ")"

NULL_KEY_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS key_column, count(*) FILTER (WHERE {c} IS NULL) AS n_null "
    f"FROM (SELECT DISTINCT archive, demo, pos, {c} FROM {t})"
    for t in TABLES for c in spec(t).key if c != "matchID")

RELISTED_REPLAYS_SQL = (
    "SELECT match_id, demo, count(DISTINCT ds) AS n_days, min(ds) AS first_ds, max(ds) AS last_ds FROM ("
    + " UNION ALL ".join(f"SELECT {MATCH_ID_SQL} AS match_id, demo, ds FROM {t}" for t in TABLES)
    + ") GROUP BY match_id, demo HAVING count(DISTINCT ds) > 1"
)

REPLAY_MANIFEST_SQL = (
    "WITH r AS (" + " UNION ALL ".join(
        f"SELECT DISTINCT '{t}' AS table_name, archive, demo, pos, ds, "
        + ("mapName" if t == "rounds" else "CAST(NULL AS VARCHAR) AS mapName") + f" FROM {t}" for t in TABLES)
    + "), v AS (SELECT archive, demo, mapName, row_number() OVER (PARTITION BY archive, demo "
      "ORDER BY count(*) DESC, mapName) AS rk FROM r WHERE table_name = 'rounds' AND mapName IS NOT NULL "
      "GROUP BY archive, demo, mapName) "
      f"SELECT r.archive, r.demo, min(r.ds) AS ds, {MATCH_ID_SQL.replace('archive', 'r.archive')} AS match_id, "
      "any_value(v.mapName) AS map_name, "
    + ", ".join(f"count(*) FILTER (WHERE table_name = '{t}') AS {c}" for t, c in q.MANIFEST_COUNTS)
    + " FROM r LEFT JOIN (SELECT * FROM v WHERE rk = 1) v USING (archive, demo) GROUP BY r.archive, r.demo"
)

ARCHIVE_MATCH_IDS_SQL = (
    f"SELECT archive, {MATCH_ID_SQL} AS match_id, min(ds) AS ds, count(DISTINCT demo) AS n_replays FROM ("
    + " UNION ALL ".join(f"SELECT archive, demo, ds FROM {t}" for t in TABLES) + ") GROUP BY archive"
)


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows and columns the target tables would refuse."""
    return q.constraint_violations(read_all_events(spark, tables_dir))


def null_key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per table and key column whose key part is NULL."""
    return q.null_key_rows(read_all_events(spark, tables_dir))


def relisted_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays delivered again on a later day."""
    return q.relisted_replays(read_all_events(spark, tables_dir))


def replay_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per parsed replay with its rows per table."""
    return q.replay_manifest(read_all_events(spark, tables_dir))


def archive_match_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index of archives that delivered rows: match id, first day, replays."""
    return q.archive_match_ids(read_all_events(spark, tables_dir))


def player_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player ids recorded under several names."""
    return q.player_name_variants(read_events(spark, tables_dir, "player_frames"))


def profile_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the eight event tables once, then count missing and different values of every stored column."""
    location = new_run_folder(spark, "profile")
    create_tables(spark, location)

    def profile(table: str) -> DataFrame:
        load_table(spark, read_events(spark, tables_dir, table), location, table, rejects_path=f"{location}/_rejects/table={table}")
        return q.column_profile(read_target(spark, location, table)).select(F.lit(table).alias("table_name"), "*")

    return union_all(for_each_table(profile))
