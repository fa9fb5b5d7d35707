"""Find stretches of words that repeat with a period, and fold them to their first turn.

Word i and word i - p match on the diagonal of lag p; a stretch of period p is a row of such
matches without a gap. The matches of a word are looked up among its earlier occurrences, and
every match makes the active row of its lag one longer. A row that ends long enough is a run.

A frequent word has too many earlier occurrences to follow all. So a match of lag p counts only
if a block of b words, from this word on, occurs there too, with b the power of two from p up
to 2p. Within a run of smallest period p such a block stands at multiples of p and nowhere
between, so the latest earlier occurrence of the block is the only one to look at: a word has
one match for each b, whatever the text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from replaykit.llm.batches import append_columns

LEAST_WORDS = 6
LEAST_TURNS = 4
RUN = StructType([StructField(name, LongType(), False) for name in ("start", "length", "period")])


def find_runs(names: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """All runs in a row of texts, sorted: first word, length and period in words.

    ``names`` numbers the words (equal words alike) and ``owner`` their texts. Runs have
    ``LEAST_WORDS`` words and ``LEAST_TURNS`` periods at least.
    """
    found, block, names = [], 1, names.astype(np.int64)
    at = np.arange(len(names))
    while len(at):
        # Blocks of the same words, one after the other in the order of the text.
        order = np.argsort(names, kind="stable")
        same = names[order[1:]] == names[order[:-1]]
        lag = np.zeros(len(at), np.int64)
        lag[order[1:][same]] = at[order[1:][same]] - at[order[:-1][same]]
        active = (lag > block // 2) & (lag <= block) & (owner[at - lag] == owner[at])
        rows = np.flatnonzero(active)
        if len(rows):
            begins = np.flatnonzero(np.concatenate([[True], (np.diff(at[rows]) != 1) | (np.diff(lag[rows]) != 0)]))
            ends = np.append(begins[1:], len(rows)) - 1
            period = lag[rows[begins]]
            start = at[rows[begins]] - period
            length = at[rows[ends]] + block - start
            enough = length >= np.maximum(LEAST_WORDS, LEAST_TURNS * period)
            found.append(np.column_stack([start, length, period])[enough])
        # A block of twice the size is two blocks side by side; only blocks that occur twice can
        # be part of one that does.
        twice = np.zeros(len(at), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        named = np.full(len(owner) + block, -1)
        named[at[twice]] = names[twice]
        at = at[twice]
        at = at[named[at + block] >= 0]
        at = at[owner[at + block] == owner[at]]
        names = pd.factorize(named[at] * len(owner) + named[at + block])[0].astype(np.int64)
        block *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _compute(texts: pa.Array) -> list[pa.Array]:
    words = [(t or b"").split() for t in texts.cast(pa.binary()).to_pylist()]
    sizes = np.array([len(w) for w in words], np.int64)
    firsts = np.cumsum(sizes) - sizes
    joined = np.empty(int(sizes.sum()), object)
    joined[:] = [w for own in words for w in own]
    texts_of = np.repeat(np.arange(len(words)), sizes)
    runs = find_runs(pd.factorize(joined)[0], texts_of)
    owner = texts_of[runs[:, 0]]
    # Places covered by what follows the first turn of a run.
    cover = np.zeros(len(joined) + 1, np.int64)
    np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
    np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(cover)[:-1] == 0
    folded = []
    for own, first, held in zip(words, firsts, np.bincount(owner, minlength=len(words)), strict=True):
        folded.append(b" ".join([w for w, k in zip(own, kept[first:first + len(own)], strict=True) if k] if held else own))
    bounds = np.searchsorted(owner, np.arange(len(words) + 1)).astype(np.int32)
    columns = [runs[:, 0] - firsts[owner], runs[:, 1], runs[:, 2]]
    listed = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=[
        pa.field(f.name, pa.int64(), False) for f in RUN.fields])
    return [pa.ListArray.from_arrays(pa.array(bounds), listed), pa.array(folded, pa.binary()).cast(pa.string())]


def fold_runs(df: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Add ``runs``, the periodic runs of each whole text, and ``folded``, its words joined by one
    blank without those that any run holds beyond its first period.

    A run (``start``, counted in words from 0, ``length``, ``period``) is as long as its period, the
    smallest it has, goes on. Runs are sorted by start, then period. A null text has no words.
    """
    return append_columns(df, F.col(text), [StructField("runs", ArrayType(RUN, False)), StructField("folded", StringType())],
                          lambda: _compute, carry)
