"""Hand a text column to Arrow-based functions in slices of bounded size, and
split whole batches of text into hashed words with array operations.

Words are maximal runs of bytes other than space and the control characters 9 to
13; only the letters A to Z are lower-cased. A null text counts as an empty one.
"""

from __future__ import annotations

import gc
import sys
import threading
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

WORD = r"[^\x20\x09-\x0D]+"
# Small enough for the working arrays of a slice to stay in reused memory.
SLICE_BYTES = 1 << 19

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MULTIPLIER = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that their order looks random."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def powers(factor: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``factor``, from 1, modulo 2**64."""
    steps = np.full(n, factor, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of rows of about ``most`` bytes at most (one longer text makes a run of its own)."""
    if not len(texts):
        return
    ends = np.cumsum(np.asarray(pa.compute.fill_null(pa.compute.binary_length(texts), 0), dtype=np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets at which each begins and ends."""
    texts = pa.compute.fill_null(texts.cast(pa.large_string()), "")
    texts = pa.concat_arrays([texts])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """The words of a slice of texts: ``hashes``, byte ranges ``starts`` to ``ends``
    in ``data`` (lower-cased), and ``bounds``, each text's first word and past its last."""

    def __init__(self, texts: pa.Array):
        raw, offsets = text_bytes(texts)
        self.data = _LOWER[raw]
        inside = ~_BLANK[raw]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        begins = offsets[:-1][offsets[:-1] < offsets[1:]]
        first[begins] = inside[begins]
        self.starts = np.flatnonzero(first)
        last = inside.copy()
        last[:-1] &= ~inside[1:] | first[1:]
        self.ends = np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.hashes = self._hash(inside)

    def _hash(self, inside: np.ndarray) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        lengths = self.ends - self.starts
        kept = self.data[inside]
        begins = np.cumsum(lengths) - lengths
        places = np.arange(len(kept)) - np.repeat(begins, lengths)
        terms = _BYTE_VALUES[kept] * powers(_MULTIPLIER, int(lengths.max()))[places]
        return mix(np.add.reduceat(terms, begins) + lengths.astype(np.uint64))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def shared_by_tasks(key: tuple, make: Callable[[], object], idle: float = 2.0) -> Callable[[], object]:
    """A value that the tasks of one Python worker share while they follow each other, such as a cache
    that pays off over many tasks. It is dropped ``idle`` seconds after its last use, so that later
    stages, which Spark runs in the same process, get the memory back. Returns a function that gives it."""
    shared = sys.__dict__.setdefault("_replaykit_shared", {})
    entry = shared.get(key) or [make(), None]

    def use() -> object:
        if entry[1]:
            entry[1].cancel()
        shared[key] = entry
        entry[1] = threading.Timer(idle, _drop, (shared, key))
        entry[1].daemon = True
        entry[1].start()
        return entry[0]

    return use


def _drop(shared: dict, key: tuple) -> None:
    shared.pop(key, None)
    gc.collect()


def append_columns(df: DataFrame, source: Column, fields: list[StructField],
                   compute: Callable[[], Callable[[pa.Array], list[pa.Array]]],
                   carry: list[str] | None = None) -> DataFrame:
    """``df`` with columns computed from ``source`` in Arrow batches.

    ``compute`` is called once per task and returns the function that is applied to
    slices of the column. ``carry`` names the columns to keep (all by default); a
    kept column with the name of a new one is replaced by it.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if carry is None else carry) if c.lower() not in new]
    given = df.select(*[df[f"`{c}`"] for c in kept], source.alias("__source"))
    schema = StructType(given.schema.fields[:-1] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = compute()
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for start, part in slices(texts):
                rest = [batch.column(i).slice(start, len(part)) for i in range(batch.num_columns - 1)]
                yield pa.RecordBatch.from_arrays(rest + work(part), names=kept + [f.name for f in fields])

    return given.mapInArrow(run, schema)


def documents(spark, tables: str) -> DataFrame:
    """The table of documents under a folder of Parquet tables."""
    return spark.read.parquet(f"{tables}/documents.parquet")


def held_out(remainder: int) -> Column:
    """Whether a document belongs to the fifth of all that is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == remainder, F.lit(False))
