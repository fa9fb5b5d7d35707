"""Row identity, first-wins deduplication and the anti-join against stored keys.

The parser sometimes emits a row twice; copies share ``(archive, demo, pos)`` and
all other values, so deduplicating a projection that includes those three columns
is the same as deduplicating whole rows, and much cheaper.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW_ID = ("archive", "demo", "pos")


def distinct_rows(df: DataFrame, columns: Sequence[str | Column] = (),
                  cluster_by: Sequence[str] | None = None) -> DataFrame:
    """Distinct parsed rows, keeping only ``columns`` besides the row id.

    With ``cluster_by`` the rows are first hash-partitioned on those columns (a
    subset of the output), so that the deduplication and a following window or
    aggregation on the same columns share one shuffle. Use it only for columns
    whose groups are bounded (a game, a round); otherwise leave it out and let the
    aggregation combine map-side.
    """
    cols: list[str | Column] = []
    seen = set()
    for c in (*ROW_ID, *columns):
        name = c if isinstance(c, str) else None
        if name is not None:
            if name in seen:
                continue
            seen.add(name)
        cols.append(c)
    out = df.select(*cols)
    if cluster_by:
        out = out.repartition(*cluster_by)
    return out.distinct()


def any_null(columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def dedup_first(df: DataFrame, key: Sequence[str], order: Sequence[str] = ROW_ID,
                null_safe: bool = False) -> DataFrame:
    """Keep the first row per key, first by ``order``.

    With ``null_safe=False`` (the unique-index rule) rows with any NULL key part
    never conflict: they all stay, copies included, and skip the shuffle. With
    ``null_safe=True`` NULLs compare equal and such rows collapse like any other.
    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so a hot key is reduced map-side.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc() for c in order])

    def ranked(d: DataFrame) -> DataFrame:
        return d.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")

    if null_safe:
        return ranked(df)
    keyed = df.filter(~any_null(key))
    unkeyed = df.filter(any_null(key))
    return ranked(keyed).unionByName(unkeyed)



def new_rows(batch: DataFrame, existing: DataFrame, key: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Rows of ``batch`` whose key is not stored yet, on any day.

    Under the unique-index rule a NULL key part never matches, so such rows are
    always new. Only the key columns of the stored table are read.
    """
    stored = existing.select(*key).distinct()
    if not null_safe:
        # Rows with a NULL key part are always new; keeping them out of the join
        # also keeps them from hashing into one shuffle partition.
        keyed = batch.filter(~any_null(key)).join(stored, list(key), "left_anti")
        return keyed.unionByName(batch.filter(any_null(key)))
    b, s = batch.alias("b"), stored.alias("s")
    cond = reduce(lambda a, c: a & c, [F.col(f"b.{c}").eqNullSafe(F.col(f"s.{c}")) for c in key])
    return b.join(s, cond, "left_anti").select(*[F.col(f"b.{c}") for c in batch.columns])


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
