"""The per-day download report, maintained incrementally as crawled pages arrive.

Each micro-batch appends its pages to a page store, finds the days it can
affect (days of listings in the batch, and days whose earlier resolution visited
a URL in the batch), resolves only those days again and replaces their report
rows. Pages are unique by URL, so a day can only move from rejected (a page still
missing) to accepted, never back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.crawl import DEFAULT_BASE_URL, listing_pages, resolve
from ..sources.tables import stream_table

MARKER_SCHEMA = "table_name STRING, batch_id BIGINT"
PAGE_SCHEMA = "url STRING, status INT, html STRING, fetched_at TIMESTAMP"
VISIT_SCHEMA = "ds STRING, url STRING"
REPORT_SCHEMA = "ds STRING, n_demos BIGINT, demo_urls ARRAY<STRING>"


def committed_batch(spark: SparkSession, markers: str, table: str, batch_id: int) -> bool:
    seen = (spark.read.schema(MARKER_SCHEMA).parquet(markers)
            .filter((F.col("table_name") == table) & (F.col("batch_id") == batch_id)).limit(1).collect())
    return len(seen) > 0


def mark_batch(spark: SparkSession, markers: str, table: str, batch_id: int) -> None:
    spark.createDataFrame([(table, batch_id)], MARKER_SCHEMA).write.mode("append").parquet(markers)


def report_batch_fn(spark: SparkSession, location: str, base_url: str = DEFAULT_BASE_URL):
    store, visits, report = f"{location}/pages", f"{location}/visits", f"{location}/report"
    spark.createDataFrame([], VISIT_SCHEMA).write.mode("append").parquet(visits)
    spark.createDataFrame([], PAGE_SCHEMA + ", batch_id BIGINT").write.mode("append").partitionBy(
        "batch_id").parquet(store)
    spark.createDataFrame([], REPORT_SCHEMA).write.mode("append").partitionBy("ds").parquet(report)

    markers = f"{location}/_stream_batches/pages"
    spark.createDataFrame([], MARKER_SCHEMA).write.mode("append").parquet(markers)

    def run(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch re-run after a failure is skipped once it has committed,
        # so the page store holds every page once and is read without a dedup
        # (which would shuffle all stored HTML on every batch).
        if committed_batch(spark, markers, "pages", batch_id):
            return
        batch = batch.select("url", "status", "html", "fetched_at")
        # Each batch owns one folder, overwritten if the batch runs again.
        batch.write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}")
        pages = (spark.read.schema(PAGE_SCHEMA + ", batch_id BIGINT").parquet(store)
                 .select("url", "status", "html", "fetched_at"))
        arrived = batch.select("url").distinct()
        listed = listing_pages(batch, base_url).select("ds")
        touched = (spark.read.schema(VISIT_SCHEMA).parquet(visits).join(arrived, "url", "left_semi").select("ds"))
        days = listed.unionByName(touched).distinct().persist()
        try:
            r = resolve(pages, base_url, days)
            # Statistics and match pages of rejected days are visited too: a later
            # arrival of one of them must re-trigger its day.
            r.visited.write.mode("append").parquet(visits)
            accepted = days.join(r.rejects.select("ds").distinct(), "ds", "left_anti")
            per_day = (r.links.groupBy("ds")
                       .agg(F.count(F.lit(1)).alias("n_demos"),
                            F.sort_array(F.collect_list(F.struct("pos", "demo_url"))).alias("_l")))
            rows = (accepted.join(per_day, "ds", "left")
                    .select("ds", F.coalesce("n_demos", F.lit(0)).cast("long").alias("n_demos"),
                            F.coalesce(F.transform("_l", lambda x: x["demo_url"]),
                                       F.array().cast("array<string>")).alias("demo_urls")))
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("ds").parquet(report))
        finally:
            days.unpersist()
        mark_batch(spark, markers, "pages", batch_id)

    return run


def stream_download_report_into(spark: SparkSession, tables_dir: str, location: str,
                                base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Drain the crawled pages stream into the report and return the report."""
    source = stream_table(spark, tables_dir, "crawl_pages")
    query = (source.writeStream.foreachBatch(report_batch_fn(spark, location, base_url))
             .option("checkpointLocation", f"{location}/_checkpoints/pages").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{location}/report").select("ds", "n_demos", "demo_urls")
