"""Global row numbers and running sums without gathering rows in one task.

Rows are range-partitioned by their order and kept as a table in the shared folder, so
that later passes see the same partitions even if executors are lost. Each partition is
numbered or summed on its own and then shifted by the total of the partitions before it;
only one row per partition (and group) goes through the step that adds up the totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replaykit.session import new_run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared folder and read it back."""
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_sum(df: DataFrame, value: Column, order: list[str], name: str, group: list[str] | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before a row in ``order``, within
    its ``group``. Rows that tie in the whole order must be interchangeable."""
    group = group or []
    keys = [F.col(c) for c in [*group, *order]]
    spread = stored(df.withColumn("__value", value).repartitionByRange(*keys)
                    .withColumn("__part", F.spark_partition_id()), "running-sum")
    before = Window.partitionBy("__part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = spread.groupBy("__part", *group).agg(F.sum("__value").alias("__total"))
    earlier = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select(F.struct("__part", *group).alias("__key"),
                           F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__shift"))
    local = spread.withColumn(name, F.coalesce(F.sum("__value").over(before), F.lit(0)))
    here = F.struct("__part", *group)
    return local.withColumn("__key", here).join(shifts.withColumnRenamed("__key", "__other"),
                                                F.col("__key").eqNullSafe(F.col("__other"))).withColumn(
        name, F.col(name) + F.col("__shift")).drop("__key", "__other", "__shift", "__value", "__part")


def row_numbers(df: DataFrame, order: list[str], name: str = "row_number") -> DataFrame:
    """Add the place of each row in ``order``, from 0, without gaps."""
    return running_sum(df, F.lit(1).cast("long"), order, name)
