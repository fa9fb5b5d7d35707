"""The daily job over many days at once: how far each day got, and the load of those that succeeded.

A day runs task by task: read its listing page, its statistics pages, its match pages, and
download the archives that these offer. The first failure ends the day, and a day that failed
loads nothing. It can run again later, as every step is found by day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import error_text
from ..operators.dedup import union_all
from ..operators.load import replay_item
from ..operators.sizing import stored_side
from ..schemas import TABLES
from ..session import new_run_folder
from ..sources import archives as a
from ..sources.tables import read_events, read_table
from .crawl import DEFAULT_BASE_URL, listing_pages, resolve
from .loads import load_days


@dataclass
class Days:
    """Days of a crawl: their outcomes and the download links of those whose pages could all be read."""

    outcomes: DataFrame  # ds, n_links, n_archives, failed_task, failed_url, reason
    links: DataFrame     # ds, pos, stats_url, match_url, demo_url


def follow_days(pages: DataFrame, responses: DataFrame, base_url: str = DEFAULT_BASE_URL) -> Days:
    """Follow every listed day to its archives; a day has one failure at most, the first."""
    resolved = resolve(pages, base_url)
    links = resolved.links.checkpoint(eager=True)
    winners, missing = a.choose_downloads(links, responses)
    # Each failed page with the status of its response: a page may be there and lack what is asked of it.
    status = pages.select(F.col("url").alias("item"), "status")
    page = resolved.rejects.select("ds", "stage", "item").join(status, "item", "left").select(
        "ds", F.col("stage").alias("failed_task"), F.col("item").alias("failed_url"), error_text("status", "item").alias("reason"))
    at = links.groupBy("ds", F.col("demo_url").alias("item")).agg(F.min("pos").alias("pos"))
    download = missing.join(at, ["ds", "item"]).groupBy("ds").agg(
        F.min_by(F.struct(F.col("stage").alias("failed_task"), F.col("item").alias("failed_url"), "reason"), "pos").alias("first")).select("ds", "first.*")
    counts = [df.groupBy("ds").agg(F.count(F.lit(1)).alias(name)) for df, name in ((links, "n_links"), (winners, "n_archives"))]
    days = listing_pages(pages, base_url).select("ds").distinct().join(counts[0], "ds", "left").join(counts[1], "ds", "left")
    outcomes = days.join(page.unionByName(download), "ds", "left").select(
        "ds", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("n_archives", F.lit(0)).cast("long").alias("n_archives"),
        "failed_task", "failed_url", "reason")
    return Days(outcomes, links)


def stored_days(spark: SparkSession, tables_dir: str, location: str) -> Days:
    """``follow_days`` with the outcomes and a reject for each failed day stored."""
    days = follow_days(read_table(spark, tables_dir, "crawl_pages"), read_table(spark, tables_dir, "download_responses"))
    days.outcomes.write.mode("overwrite").parquet(f"{location}/_outcomes")
    outcomes = spark.read.schema(days.outcomes.schema).parquet(f"{location}/_outcomes")
    outcomes.filter("failed_task is not null").select(
        "ds", F.col("failed_task").alias("stage"), F.col("failed_url").alias("item"), "reason").write.mode("append").parquet(f"{location}/_rejects/table=days")
    return Days(outcomes, days.links)


def day_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the daily job got on every listed day, and the first failure of those that failed."""
    return stored_days(spark, tables_dir, new_run_folder(spark, "days")).outcomes


def ingest_crawl(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """The whole daily job for every listed day, from crawled pages to the eight filled tables.

    Replays are the top-level ``.dem`` members of the archives that successful days land; their
    parsed rows are looked up in the event tables, in place of a parser. Failed days, unreadable
    archives, replays without any row and refused replays are recorded; successful days are logged
    as completed last. Returns rows inserted per listed day and table (0 when none).
    """
    location = location or new_run_folder(spark, "crawl")
    days = stored_days(spark, tables_dir, location)
    good = days.outcomes.filter("failed_task is null").select("ds")
    landed, _ = a.land(days.links.join(good, "ds", "left_semi"), read_table(spark, tables_dir, "download_responses"))
    a.write_landed(landed, f"{location}/landed")
    members = a.list_members(a.read_landed(spark, f"{location}/landed"))
    members.write.mode("overwrite").parquet(f"{location}/_members")
    members = spark.read.schema(members.schema).parquet(f"{location}/_members")
    replays = a.select_members(members).select("ds", F.col("path").alias("archive"), F.col("member").alias("demo")).distinct()
    # One small row for each replay: sent to every task, it filters the event tables where they are read.
    wanted = stored_side(replays, "landed-replays")
    parts = {}
    for table in TABLES:
        rows = read_events(spark, tables_dir, table)
        parts[table] = rows.drop("ds").join(wanted, ["archive", "demo"]).select(*rows.columns)
    parsed = union_all([p.select("archive", "demo").distinct() for p in parts.values()]).distinct()
    skipped = replays.join(parsed, ["archive", "demo"], "left_anti").select(
        "ds", F.lit("load_tables").alias("stage"), replay_item().alias("item"), F.lit("replay without parsed rows").alias("reason"))
    unread = members.filter("error is not null").select(
        "ds", F.lit("extract_archives").alias("stage"), F.col("path").alias("item"), F.col("error").alias("reason"))
    skipped.unionByName(unread).write.mode("append").parquet(f"{location}/_rejects/table=replays")
    return load_days(spark, parts, location, days.outcomes.select("ds"), completed=good)
