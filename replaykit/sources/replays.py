"""Replay documents: one nested typed row per replay, and its split into tables.

A decoded replay is one JSON object with eight arrays named as the parser names
them (``bombEvents``, ``damages``, ``flashes``, ``grenades``, ``kills``,
``playerFrames``, ``rounds``, ``weaponFires``); elements carry the declared
columns without ``ds`` and ``matchID`` (flashes also carry the parser's own
``matchId``). JSON is decoded on the JVM with ``from_json`` and an explicit
schema; binary replays need a caller-supplied decoder that returns that JSON.

Whole numbers are read as DOUBLE, which holds every 32-bit number exactly: one beyond 32 bits
then reaches the check of the table that it belongs to, instead of spoiling the document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import TABLES

BINARY_REPLAY_MAGIC = b"HL2DEMO"
END = "_end"


def element_schema(table: str) -> T.StructType:
    spec = TABLES[table]
    fields = [T.StructField(f.name, T.DoubleType()) if isinstance(f.dataType, T.IntegerType) else f
              for f in spec.schema.fields if f.name not in ("ds", "matchID")]
    if table == "flashes":
        fields = fields + [T.StructField("matchId", T.StringType())]
    return T.StructType(fields)


def replay_schema() -> T.StructType:
    return T.StructType([T.StructField(TABLES[t].document_key, T.ArrayType(element_schema(t)))
                         for t in sorted(TABLES)])


def decode_binary(members: DataFrame, decoder: Callable[[bytes], str]) -> DataFrame:
    """Replace binary replays by their JSON text with a caller-supplied decoder, member by
    member; failures become an error text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ds, path, member, content, error = (c[i].as_py() for c in batch.columns)
                if content is not None and content.startswith(BINARY_REPLAY_MAGIC):
                    try:
                        content = decoder(content).encode()
                    except Exception as exc:
                        content, error = None, f"{type(exc).__name__}: {exc}"
                yield pa.RecordBatch.from_pylist([dict(zip(batch.schema.names, (ds, path, member, content, error), strict=True))], batch.schema)

    return members.mapInArrow(run, members.schema)


def read_replays(members: DataFrame, decoder: Callable[[bytes], str] | None = None) -> DataFrame:
    """One typed document per replay member: ``ds, path, member, replay, error``.

    A member must be one whole JSON object. Binary members go through ``decoder`` when one is
    given. A member that is cut off, has text after the object or is still binary gets a NULL
    ``replay`` and an error, and adds no rows to any table; rows that have an ``error`` already
    (unreadable archives) keep it. Absent fields, and values of another type than their column's, are NULL.
    """
    error = F.col("error") if "error" in members.columns else F.lit(None).cast("string")
    base = members.select("ds", "path", "member", "content", error.alias("error"))
    if decoder is not None:
        base = decode_binary(base, decoder)
    binary = F.substring("content", 1, len(BINARY_REPLAY_MAGIC)) == F.lit(BINARY_REPLAY_MAGIC)
    text = F.when(~binary, F.col("content").cast("string"))
    # The parser stops at the end of the first value. As the first of two in an array, with a mark
    # that no other text has as the second, the object must be all there is.
    mark = F.xxhash64("content")
    framed = F.concat(F.lit("["), text, F.lit(f',{{"{END}":'), mark.cast("string"), F.lit("}]"))
    schema = T.ArrayType(T.StructType([*replay_schema().fields, T.StructField(END, T.LongType())]))
    out = base.withColumn("_mark", mark).withColumn("_binary", binary).withColumn(
        "_parsed", F.from_json(framed, schema, {"allowSingleQuotes": "false"}))
    found, end = F.get("_parsed", F.lit(0)), F.get("_parsed", F.lit(1))
    whole = F.coalesce((F.size("_parsed") == 2) & found.isNotNull() & (end[END] == F.col("_mark")), F.lit(False))
    replay = F.when(whole, F.struct(*[found[f.name].alias(f.name) for f in replay_schema().fields]))
    return out.select("ds", "path", "member", replay.alias("replay"), F.coalesce(
        "error", F.when(F.col("_binary"), F.lit("binary replay and no replay decoder supplied")),
        F.when(~whole, F.lit("not one whole JSON object"))).alias("error"))


def split_tables(replays: DataFrame) -> dict[str, DataFrame]:
    """Fan parsed replays out to the eight event tables with lineage: ``ds``,
    ``archive`` (the archive path), ``demo`` (the member) and ``pos`` (array index)."""
    good = replays.filter(F.col("error").isNull() & F.col("replay").isNotNull())
    out = {}
    for table, spec in TABLES.items():
        exploded = good.select("ds", F.col("path").alias("archive"), F.col("member").alias("demo"),
                               F.posexplode(F.col(f"replay.{spec.document_key}")).alias("pos", "_row"))
        out[table] = exploded.select("ds", "archive", "demo", F.col("pos").cast("int").alias("pos"), "_row.*")
    return out
