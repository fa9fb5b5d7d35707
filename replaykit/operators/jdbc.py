"""Conflict-ignore loads into a relational database over JDBC.

The database's unique index is the final guard; Spark's JDBC writer has no
``ON CONFLICT DO NOTHING``, so the keys already stored are read first (only the
key columns) and removed with an anti-join, and the rest is appended with at
most ``max_connections`` concurrent connections. Run one writer per table at a
time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import spec
from .dedup import new_rows
from .load import plan_load


def stored_keys(spark: SparkSession, url: str, table: str, keys: str = "declared",
                properties: dict[str, str] | None = None, max_connections: int = 5) -> DataFrame:
    """Key columns of the rows a database table already holds."""
    t = spec(table)
    key = t.key_for(keys)
    query = f"(SELECT {', '.join(key)} FROM {t.target}) stored_keys"
    return (spark.read.format("jdbc").option("url", url).option("dbtable", query)
            .option("numPartitions", max_connections).options(**(properties or {})).load())


def insert_ignore_jdbc(spark: SparkSession, rows: DataFrame, url: str, table: str, keys: str = "declared",
                       properties: dict[str, str] | None = None, max_connections: int = 5,
                       batch_size: int = 1000) -> DataFrame:
    """Load one parsed table into its database table, appending only unseen keys.

    Returns the rejected replays (``ds, stage, item, reason``).
    """
    t = spec(table)
    plan = plan_load(rows, table, keys)
    existing = stored_keys(spark, url, table, keys, properties, max_connections)
    fresh = new_rows(plan.kept, existing, t.key_for(keys), null_safe=(keys == "wide")).select(*t.columns)
    (fresh.coalesce(max_connections).write.format("jdbc").mode("append")
     .option("url", url).option("dbtable", t.target).option("batchsize", batch_size)
     .option("numPartitions", max_connections).options(**(properties or {})).save())
    return plan.rejects
