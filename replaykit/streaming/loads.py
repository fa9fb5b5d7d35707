"""Incremental loads as restartable streams that end where one batch load would.

Whether a row is stored depends on other rows of its match only: an earlier row with the same key
takes its place, and a replay with one bad row loads none. Either may arrive later than the rows
that it changes. So every micro-batch first keeps its parsed rows as they came, in groups by
match id, and then plans the load of its matches anew from all rows kept so far. Matches that the
target doesn't hold yet are appended. For the others, only days on which the plan differs from
what is stored are written again.

No watermark discards late days. A micro-batch that runs again finds its own traces and ends
with the same tables, whatever part of it had been written before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import match_id_from_path
from ..operators.load import REJECT_SCHEMA, create_tables, plan_load, read_target, target_path, write_target
from ..operators.sizing import stored_side
from ..schemas import TABLES
from ..session import new_run_folder
from ..sources.tables import stream_table

# Kept rows lie in so many folders by match id; a micro-batch opens those of its own matches.
MATCH_GROUPS = 1024
COUNT_SCHEMA = "matchID STRING, days ARRAY<STRUCT<ds: STRING, n: BIGINT>>"


def keep_rows(spark: SparkSession, batch: DataFrame, parsed: str, batch_id: int) -> DataFrame:
    """Keep a micro-batch's parsed rows; returns all rows of its matches that are kept so far."""
    match = match_id_from_path("archive")
    grouped = batch.withColumn("match_group", F.pmod(F.xxhash64(match), F.lit(MATCH_GROUPS)).cast("int"))
    (grouped.hint("rebalance", "match_group").sortWithinPartitions("match_group", "archive").write.mode("overwrite")
     .partitionBy("match_group").parquet(f"{parsed}/batch={batch_id}"))
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in batch.schema.fields)}, batch BIGINT, match_group INT"
    kept = spark.read.schema(schema).parquet(parsed).filter(F.col("batch") <= batch_id)
    own = kept.filter(F.col("batch") == batch_id)
    groups = [r[0] for r in own.select("match_group").distinct().collect()]
    ids = stored_side(own.select(match.alias("_match")).distinct(), "batch-matches")
    found = kept.filter(F.col("match_group").isin(groups)).withColumn("_match", match).join(ids, "_match", "left_semi")
    return found.select(*batch.columns)


def day_marks(rows: DataFrame, name: str) -> DataFrame:
    """One row per day that tells any two tables apart: how many rows, and a sum over their hashes."""
    return rows.groupBy("ds").agg(F.struct(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).alias(name))


def on_days(days: list[str | None]) -> Column:
    """Whether a row is of one of these days; partitions of other days aren't read."""
    named = F.col("ds").isin([d for d in days if d is not None])
    return F.coalesce(named, F.lit(None in days))


def replace_matches(spark: SparkSession, planned: DataFrame, ids: DataFrame, location: str, table: str, key) -> None:
    """Make the target hold exactly the ``planned`` rows of the matches ``ids`` (``matchID``).

    Rows of matches that are new to the target are appended. Days on which stored rows of the
    others differ from the plan are written again, each as a whole.
    """
    target = read_target(spark, location, table)
    stored = target.join(ids, "matchID", "left_semi").select(*target.columns)
    known = stored_side(stored.select("matchID").distinct(), "known-matches")
    old, new = day_marks(stored, "old"), day_marks(planned.join(known, "matchID", "left_semi").select(*target.columns), "new")
    marks = old.join(new, old["ds"].eqNullSafe(new["ds"]), "full").select(F.coalesce(old["ds"], new["ds"]).alias("ds"), "old", "new")
    # A short list of days; most often there are none.
    days = [r["ds"] for r in marks.filter(~F.col("old").eqNullSafe(F.col("new"))).select("ds").collect()]
    again = on_days(days)
    if days:
        # Written aside first: the days are read from the table that they replace.
        aside = new_run_folder(spark, "changed-days")
        others = target.filter(again).join(ids, "matchID", "left_anti").select(*target.columns)
        write_target(others.unionByName(planned.filter(again)), aside, table, key)
        whole = read_target(spark, aside, table)
        emptied = [d for d in days if d not in {r["ds"] for r in whole.select("ds").distinct().collect()}]
        (whole.hint("rebalance", "ds").sortWithinPartitions("ds", *key).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("ds").parquet(target_path(location, table)))
        for day in emptied:
            # Nothing is left of the day: an empty file takes the place of its rows.
            folder = "__HIVE_DEFAULT_PARTITION__" if day is None else day
            (spark.createDataFrame([], target.drop("ds").schema).write.mode("overwrite")
             .parquet(f"{target_path(location, table)}/ds={folder}"))
    write_target(planned.filter(~again).join(known, "matchID", "left_anti").select(*target.columns), location, table, key)


def load_batch_fn(spark: SparkSession, table: str, location: str, keys: str = "declared", counts_path: str | None = None):
    """The ``foreachBatch`` function that loads one micro-batch of a parsed table."""
    spec = TABLES[table]
    key = spec.key_for(keys)
    # Each table has its own folders, so the streams of several tables can run at once.
    rejects = f"{location}/_rejects/table={table}"
    spark.createDataFrame([], REJECT_SCHEMA).write.mode("append").parquet(rejects)

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = keep_rows(spark, batch, f"{location}/_parsed/{table}", batch_id)
        plan = plan_load(rows, table, keys)
        path = new_run_folder(spark, "planned-rows")
        plan.kept.select(*spec.columns).write.parquet(path)
        planned = spark.read.schema(spec.schema).parquet(path)
        ids = stored_side(rows.select(match_id_from_path("archive").alias("matchID")).distinct(), "batch-matches")
        replace_matches(spark, planned, ids, location, table, key)
        if counts_path:
            per_day = planned.groupBy("matchID", "ds").agg(F.count(F.lit(1)).alias("n"))
            per_match = per_day.groupBy("matchID").agg(F.collect_list(F.struct("ds", "n")).alias("days"))
            ids.join(per_match, "matchID", "left").write.mode("overwrite").parquet(f"{counts_path}/batch={batch_id}")
        seen = spark.read.schema(REJECT_SCHEMA).parquet(rejects)
        plan.rejects.join(seen, ["stage", "item"], "left_anti").select("ds", "stage", "item", "reason").write.mode("append").parquet(rejects)

    return run


def start_load_stream(spark: SparkSession, source: DataFrame, table: str, location: str, checkpoint: str,
                      keys: str = "declared", counts_path: str | None = None):
    """Start draining ``source`` into the target table (``availableNow``)."""
    create_tables(spark, location, [table])
    return (source.writeStream.foreachBatch(load_batch_fn(spark, table, location, keys, counts_path))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True)
            .start())


def run_load_stream(spark: SparkSession, source: DataFrame, table: str, location: str, checkpoint: str,
                    keys: str = "declared", counts_path: str | None = None) -> None:
    """Drain ``source`` into the target table and wait for it."""
    start_load_stream(spark, source, table, location, checkpoint, keys, counts_path).awaitTermination()


def ingest_stream_into(spark: SparkSession, tables_dir: str, location: str, restarts: int = 1) -> DataFrame:
    """Stream all eight parsed tables into their targets, one concurrent stream per
    table; run once more per restart from the same checkpoints (which finds
    nothing new) and return row counts."""
    for _ in range(1 + restarts):
        running = [start_load_stream(spark, stream_table(spark, tables_dir, table), table, location,
                                     f"{location}/_checkpoints/{table}") for table in TABLES]
        for query in running:
            query.awaitTermination()
    counts = [(t, read_target(spark, location, t).count()) for t in TABLES]
    return spark.createDataFrame(counts, "table_name STRING, n_rows BIGINT")


def kill_counts(spark: SparkSession, counts: str) -> DataFrame:
    """Stored kills per day and match. The latest count of a match replaces its earlier ones."""
    latest = (spark.read.schema(f"{COUNT_SCHEMA}, batch BIGINT").parquet(counts)
              .groupBy("matchID").agg(F.max_by("days", "batch").alias("days")))
    return latest.select("matchID", F.inline("days")).select("ds", "matchID", F.col("n").alias("n_kills"))


def stream_kill_counts_into(spark: SparkSession, tables_dir: str, location: str) -> DataFrame:
    """Stream parsed kills into the Kills table, keeping a running count of stored kills per day and match."""
    counts = f"{location}/_kill_counts"
    spark.createDataFrame([], COUNT_SCHEMA).write.mode("overwrite").parquet(f"{counts}/batch=-1")
    run_load_stream(spark, stream_table(spark, tables_dir, "kills"), "kills", location,
                    f"{location}/_checkpoints/kills", counts_path=counts)
    return kill_counts(spark, counts)
