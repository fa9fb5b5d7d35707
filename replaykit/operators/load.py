"""Shape parsed rows into a declared table and append only unseen keys.

One recipe serves all eight tables: drop the parser's own columns, stamp the match
id from the archive path, fill defaults, reject whole replays that break a
constraint, conform to the declared schema, keep the first row per key and append
what the target does not hold yet. Each table append is separately repeatable:
rerunning a load adds only rows whose key has a NULL part.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import match_id_from_path
from ..schemas import ALL_TARGETS, LINEAGE, MAX_TEXT, TABLES, TableSpec, spec
from .dedup import ROW_ID, dedup_first, new_rows
from .sizing import stored_side

REJECT_SCHEMA = "ds STRING, stage STRING, item STRING, reason STRING"


@dataclass
class LoadPlan:
    """Rows a load would keep (with their row id) and the replays it rejects."""

    kept: DataFrame      # declared columns plus archive, demo, pos
    rejects: DataFrame   # ds, stage, item, reason


def replay_item(archive: Column | str = "archive", demo: Column | str = "demo") -> Column:
    """Name of a replay in reject rows: its path in the unpacked staging tree."""
    a = F.col(archive) if isinstance(archive, str) else archive
    d = F.col(demo) if isinstance(demo, str) else demo
    return F.concat(F.replace(a, F.lit(".rar"), F.lit("")), F.lit("/"), d)


def stamp_lineage(rows: DataFrame, table: TableSpec) -> DataFrame:
    """Drop the parser's own columns, then set ``matchID`` from the archive path.

    The drop must come first: Spark resolves names case-insensitively, so the
    parser's ``matchId`` and the stamped ``matchID`` would be taken for one column.
    """
    out = rows
    for c in table.drop_parser:
        if c in out.columns:
            out = out.drop(c)
    if "matchID" in table.columns:
        out = out.withColumn("matchID", match_id_from_path("archive"))
    return out


def fill_defaults(rows: DataFrame, table: TableSpec) -> DataFrame:
    """Replace NULL and NaN by 0 in the table's defaulted columns."""
    out = rows
    for c in table.fill_zero:
        if c not in out.columns:
            continue
        col = F.col(c)
        if isinstance(out.schema[c].dataType, (T.DoubleType, T.FloatType)):
            col = F.nanvl(col, F.lit(0.0))
        out = out.withColumn(c, F.coalesce(col, F.lit(0)))
    return out


def violation_reason(table: TableSpec, present: dict[str, T.DataType]) -> Column:
    """Why a row breaks a declared constraint, or NULL: a NULL required boolean
    (an absent column counts as NULL), a text over 255 characters or a number that
    a 32-bit integer column cannot hold. ``present`` has the rows' columns and types."""
    checks: list[Column] = []
    for c in table.required:
        cond = F.col(c).isNull() if c in present else F.lit(True)
        checks.append(F.when(cond, F.lit(f"null {c}")))
    for c in table.text_columns:
        if c in present:
            checks.append(F.when(F.length(c) > MAX_TEXT, F.lit(f"too_long {c}")))
    for f in table.schema.fields:
        if isinstance(f.dataType, T.IntegerType) and isinstance(present.get(f.name), (T.LongType, T.DoubleType, T.FloatType)):
            checks.append(F.when(~F.col(f.name).between(-2**31, 2**31 - 1), F.lit(f"out_of_range {f.name}")))
    return F.coalesce(*checks) if checks else F.lit(None).cast("string")


def conform(rows: DataFrame, table: TableSpec, keep: tuple[str, ...] = ROW_ID) -> DataFrame:
    """Select the declared columns, in declared order, cast to declared types.

    Absent columns become NULL; a column the declaration does not know is an
    error rather than being dropped silently.
    """
    declared = {f.name: f.dataType for f in table.schema.fields}
    known = set(declared) | set(LINEAGE) | set(table.drop_parser)
    unknown = [c for c in rows.columns if c not in known]
    if unknown:
        raise ValueError(f"{table.target}: columns not in the declared schema: {unknown}")
    present = set(rows.columns)
    # Rows whose numbers don't fit are refused, but Spark may cast them before it drops them.
    cols = [(F.col(n).try_cast(t) if isinstance(t, T.IntegerType) and n in present else (F.col(n) if n in present else F.lit(None)).cast(t)).alias(n)
            for n, t in declared.items()]
    return rows.select(*cols, *[F.col(c) for c in keep if c not in declared])


def plan_load(rows: DataFrame, table: str, keys: str = "declared", on_error: str = "reject") -> LoadPlan:
    """Shape one parsed table for loading and keep the first row per key.

    ``keys="declared"`` is the declared unique key, whose NULL parts never
    conflict. ``keys="wide"`` adds the player or entity so same-tick rows all
    survive, and compares NULLs as equal. A replay with a row the table would
    refuse loads no rows of that table: ``on_error="reject"`` records it as a
    reject, ``"fail"`` fails the job as the database would.
    """
    if on_error not in ("reject", "fail"):
        raise ValueError("on_error must be 'reject' or 'fail'")
    t = spec(table)
    stamped = fill_defaults(stamp_lineage(rows, t), t)
    reason = violation_reason(t, {f.name: f.dataType for f in stamped.schema.fields})
    if on_error == "fail":
        reason = F.when(reason.isNotNull(), F.raise_error(F.concat(
            F.lit(f"{t.target} refuses a row of "), replay_item(), F.lit(": "), reason))).cast("string")
    flagged = stamped.withColumn("_reason", reason)
    # One small row per offending replay (combined map-side), stored first: sent to
    # every task, it filters the wide rows where they are read.
    bad = (flagged.filter(F.col("_reason").isNotNull())
           .groupBy("archive", "demo")
           .agg(F.min("ds").alias("ds"), F.min("_reason").alias("reason")))
    bad = stored_side(bad, "refused-replays")
    rejects = bad.select("ds", F.lit(f"load_{table}").alias("stage"),
                         replay_item().alias("item"), "reason")
    good = stamped.join(bad.select("archive", "demo"), ["archive", "demo"], "left_anti")
    shaped = conform(good, t)
    kept = dedup_first(shaped, t.key_for(keys), ROW_ID, null_safe=(keys == "wide"))
    return LoadPlan(kept=kept, rejects=rejects)


# --- targets -------------------------------------------------------------------------

def target_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{ALL_TARGETS[table].target}"


def create_tables(spark: SparkSession, location: str, tables=None) -> None:
    """Create the target tables (all nine by default) if absent.

    Each is a Parquet folder partitioned by ``ds``. Appending no rows creates a
    missing table and leaves an existing one unchanged.
    """
    for name in tables or ALL_TARGETS:
        t = ALL_TARGETS[name]
        (spark.createDataFrame([], t.schema).write.mode("append")
         .partitionBy("ds").parquet(target_path(location, name)))


def read_target(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read a target table with its declared schema and column order."""
    t = ALL_TARGETS[table]
    return spark.read.schema(t.schema).parquet(target_path(location, table)).select(*t.columns)


def batch_match_ids(rows: DataFrame) -> DataFrame:
    """Distinct match ids of parsed rows, from the archive column alone."""
    return rows.select(match_id_from_path("archive").alias("matchID")).distinct()


def insert_ignore(spark: SparkSession, batch: DataFrame, location: str, table: str,
                  keys: str = "declared", match_ids: DataFrame | None = None) -> None:
    """Append the rows of ``batch`` whose key the target does not hold yet.

    ``batch`` holds declared columns plus the row id, already first-wins within
    itself. Keys are checked against the whole stored table, on any day: a day
    is never pruned from the check because keys ignore the day. One writer per
    table at a time. ``match_ids`` (a superset of the batch's match ids, e.g. from
    ``batch_match_ids`` of the raw rows) limits which stored keys are read.
    """
    t = ALL_TARGETS[table]
    key = t.key_for(keys)
    fresh = new_rows(batch, stored_keys_for(spark, batch, location, table, key, match_ids), key,
                     null_safe=(keys == "wide"))
    write_target(fresh.select(*t.columns), location, table, key)


def stored_keys_for(spark: SparkSession, batch: DataFrame, location: str, table: str, key,
                    match_ids: DataFrame | None = None) -> DataFrame:
    """Stored key columns, limited to the match ids present in ``batch``.

    Every key starts with ``matchID``, so only stored keys of those matches can
    conflict. The batch's match ids are stored and sent to every task, so the
    rest of the stored keys are dropped before any shuffle.
    """
    existing = read_target(spark, location, table).select(*key)
    if "matchID" not in key:
        return existing
    ids = match_ids if match_ids is not None else batch.select("matchID").distinct()
    ids = stored_side(ids.filter(F.col("matchID").isNotNull()), "batch-matches")
    return existing.join(ids, "matchID", "left_semi")


def write_target(rows: DataFrame, location: str, table: str, key=()) -> None:
    """Append rows to a target, partitioned by ``ds``.

    Rows are rebalanced on ``ds`` first, so adaptive execution splits a hot day
    across several files and merges small ones, and sorted by key within each
    file so row-group statistics on the key stay narrow.
    """
    ordered = rows.hint("rebalance", "ds").sortWithinPartitions("ds", *[k for k in key if k != "ds"])
    ordered.write.mode("append").partitionBy("ds").parquet(target_path(location, table))


def load_table(spark: SparkSession, rows: DataFrame, location: str, table: str,
               keys: str = "declared", rejects_path: str | None = None) -> None:
    """Load one parsed table into its target: plan, append unseen keys, record rejects."""
    plan = plan_load(rows, table, keys)
    create_tables(spark, location, [table])
    insert_ignore(spark, plan.kept, location, table, keys, batch_match_ids(rows))
    if rejects_path:
        plan.rejects.write.mode("append").partitionBy("ds").parquet(rejects_path)


def read_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    return spark.read.schema(REJECT_SCHEMA).parquet(rejects_path).select("ds", "stage", "item", "reason")


__all__ = [
    "LoadPlan", "REJECT_SCHEMA", "TABLES", "conform", "create_tables", "fill_defaults",
    "insert_ignore", "load_table", "plan_load", "read_rejects", "read_target",
    "replay_item", "stamp_lineage", "target_path", "violation_reason",
]
