"""Streaming jobs over the tables folder: each table is read as a file stream and
drained with an ``availableNow`` trigger into tables under the shared root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_run_folder
from ..streaming.loads import ingest_stream_into, stream_kill_counts_into
from ..streaming.reports import stream_download_report_into


def ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the eight parsed tables into their targets, restart once, and count rows."""
    return ingest_stream_into(spark, tables_dir, new_run_folder(spark, "ingest-stream"))


def stream_kill_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of newly stored kills per day and match from a kills stream."""
    return stream_kill_counts_into(spark, tables_dir, new_run_folder(spark, "kill-stream"))


def stream_download_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-day download report maintained from a stream of crawled pages."""
    return stream_download_report_into(spark, tables_dir, new_run_folder(spark, "report-stream"))
