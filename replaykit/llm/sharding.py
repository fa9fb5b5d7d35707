"""A reproducible shuffle into shards by a permutation that can be computed for any row.

A Feistel network turns a global row number into a pseudo-random place. Its domain is the
smallest rectangle a x b around the number of rows; a place past the last row is permuted
again until it falls inside (cycle walking). Place p goes to shard p mod n, slot p div n.
Row numbers follow from shard and slot by the inverse, with no table and no lookup.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaykit.llm.batches import documents
from replaykit.llm.order import row_numbers

ROUNDS = 6


class Permutation:
    """A permutation of the numbers 0 to ``rows`` - 1, as column expressions."""

    def __init__(self, spark, rows: int, seed: int = 0):
        self.rows, self.seed = rows, seed
        self.width = max(1, math.isqrt(max(0, rows - 1)) + 1)
        self.height = max(1, -(-rows // self.width))
        self.walk = self._longest_walk(spark)

    def _noise(self, turn: Column, half: Column, size: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(self.seed), turn, half), F.lit(size))

    def _turn(self, halves: Column, turn: Column, sign: int) -> Column:
        """Shift one half by a hash of the other; the halves take turns."""
        x, y = halves["x"], halves["y"]
        new_x = F.pmod(x + sign * self._noise(turn, y, self.width), F.lit(self.width))
        new_y = F.pmod(y + sign * self._noise(turn, x, self.height), F.lit(self.height))
        odd = turn % 2 == 1
        return F.struct(F.when(odd, x).otherwise(new_x).alias("x"), F.when(odd, new_y).otherwise(y).alias("y"))

    def _once(self, place: Column, sign: int) -> Column:
        """One pass of the network (sign -1: backwards)."""
        turns = range(ROUNDS)[::sign]
        halves = F.struct((place % self.width).alias("x"), F.floor(place / self.width).cast("long").alias("y"))
        return F.aggregate(F.array(*map(F.lit, turns)), halves, lambda h, turn: self._turn(h, turn, sign),
                           lambda h: h["x"] + h["y"] * self.width)

    def _longest_walk(self, spark) -> int:
        """How often a place may have to be permuted again: walks lead only through places
        past the last row, fewer than ``width``, so all of them are followed to their end."""
        steps, outside = 0, spark.range(self.rows, self.width * self.height if self.rows else 0).select("id")
        while outside.limit(1).count():
            steps += 1
            outside = outside.select(self._once(F.col("id"), 1).alias("id")).filter(F.col("id") >= self.rows)
        return steps

    def _all(self, place: Column, sign: int) -> Column:
        steps = F.sequence(F.lit(0), F.lit(self.walk))
        return F.aggregate(steps, place, lambda p, i: F.when((i == 0) | (p >= self.rows), self._once(p, sign)).otherwise(p))

    def forward(self, number: Column) -> Column:
        return self._all(number.cast("long"), 1)

    def inverse(self, place: Column) -> Column:
        return self._all(place.cast("long"), -1)


def shard_rows(df: DataFrame, shards: int, order: list[str], seed: int = 0) -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (long, from 0 without gaps) to every row.

    Shard sizes differ by one row at most. The same rows, shard count and seed give the
    same result however the input is partitioned, if ``order`` tells all unlike rows apart.
    Nulls in ``order`` come first; input columns named like the new ones are replaced.
    """
    numbered = row_numbers(df.drop("shard", "slot"), order, "__number")
    permutation = Permutation(df.sparkSession, df.count(), seed)
    return numbered.withColumn("__place", permutation.forward(F.col("__number"))).withColumns({
        "shard": (F.col("__place") % shards).cast("int"),
        "slot": F.floor(F.col("__place") / shards).cast("long")}).drop("__number", "__place")


def sharded_documents(spark, tables: str) -> DataFrame:
    """All documents dealt into eight shards of equal row counts, in shuffled order."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, tables).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(rows, 8, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
