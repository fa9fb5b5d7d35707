"""Size checks before broadcasting a join side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_folder

# Broadcast a side only when the optimizer's size estimate is below this bound.
DEFAULT_BROADCAST_BYTES = 8 * 1024 * 1024


def planned_size(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, or None when unavailable."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


# With more parts than this (spark.shuffle.sort.bypassMergeThreshold), Spark sorts all rows that a
# task writes by their part, in memory, before it writes them.
UNSORTED_PARTS = 200


def spread_by_rows(df: DataFrame, rows: int, *keys: str, task_rows: int = 400_000) -> DataFrame:
    """Hash-partition ``df``, which has about ``rows`` rows, on ``keys`` into parts of about
    ``task_rows`` rows, so that a task's part stays the same when the input grows. File sizes
    can't tell this: repetitive rows take a fraction of a byte on disk and are whole in memory.

    From ``UNSORTED_PARTS`` parts on, the parts first grow tenfold before there are more of them.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // task_rows))
    if parts > UNSORTED_PARTS:
        parts = max(UNSORTED_PARTS, -(-rows // (10 * task_rows)))
    return df.repartition(parts, *keys)


def stored_side(df: DataFrame, job: str, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Store ``df`` in the shared folder and broadcast it if its rows, as measured, fit in ``max_bytes``.

    The other side of a join is then filtered in place instead of being shuffled
    first. A larger ``df`` comes back without a hint and joins by a shuffle.
    """
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    rows = df.sparkSession.read.schema(df.schema).parquet(path)
    width = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in rows.columns),
                F.lit(16 * (1 + len(rows.columns))))
    return F.broadcast(rows) if (rows.agg(F.sum(width)).first()[0] or 0) <= max_bytes else rows


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast only when the planned size is known and below ``max_bytes``.

    Otherwise the join is left to the planner and adaptive execution, which
    switches to a broadcast at run time when the measured side is small.
    """
    size = planned_size(df)
    if size is not None and size <= max_bytes:
        return F.broadcast(df)
    return df
