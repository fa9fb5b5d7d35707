"""Read the input tables of a tables folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TABLES

EVENT_TABLES = tuple(TABLES)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_events(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one parsed event table (lineage columns plus the parser's columns)."""
    if name not in TABLES:
        raise ValueError(f"unknown event table {name!r}")
    return read_table(spark, tables_dir, name)


def read_all_events(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_events(spark, tables_dir, name) for name in EVENT_TABLES}


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


# Micro-batches take files up to this size together, so their number follows the data, not the files.
BATCH_BYTES = 64 * 1024 ** 3


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Read one input table as a file stream: new files are picked up as they land.

    A table stored as a folder streams that folder; a table stored as one file
    streams the tables folder filtered to that file name. The schema is taken
    from the table once, never inferred per file. A micro-batch takes whole files.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))
