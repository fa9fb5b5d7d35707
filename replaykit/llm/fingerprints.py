"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed from left to right into the shortest phrases not met before in it,
as a dictionary compressor does. Texts that would compress well together share many
phrases, so the overlap of two phrase sets is a likeness that needs no word borders
and no parameters. A fingerprint keeps the smallest hashes of the set, from which the
overlap of two sets is estimated (standard error about 0.06 with 64 hashes).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from replaykit.llm.batches import append_columns, mix, powers, text_bytes

HASHES = 64
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def phrase_ends(text: bytes) -> list[int]:
    """Where the phrases of ``text`` end; a rest that was met before is a phrase as well."""
    met: set[bytes] = set()
    add, ends, start = met.add, [], 0
    for end in range(1, len(text) + 1):
        if (phrase := text[start:end]) not in met:
            add(phrase)
            ends.append(end)
            start = end
    if start < len(text):
        ends.append(len(text))
    return ends


def phrase_hashes(text: bytes, up: np.ndarray, down: np.ndarray) -> np.ndarray:
    """A hash of each phrase, from running sums; ``up`` and ``down`` hold powers of the factor and its inverse."""
    ends = np.array(phrase_ends(text), np.int64)
    starts = np.concatenate([[0], ends[:-1]])
    sums = np.append(np.uint64(0), np.cumsum((np.frombuffer(text, np.uint8) + np.uint64(1)) * up[:len(text)]))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def signature(hashes: np.ndarray) -> str:
    """The smallest distinct hashes, ascending, as eight hexadecimal digits each."""
    return np.unique(hashes >> np.uint64(32))[:HASHES].astype(">u4").tobytes().hex()


def fingerprint(df: DataFrame, text: str = "text", name: str = "fingerprint", carry: list[str] | None = None) -> DataFrame:
    """Add the fingerprint of every whole text. Null and empty texts have the empty fingerprint;
    equal texts have equal ones."""

    def work(texts: pa.Array) -> list[pa.Array]:
        data, offsets = text_bytes(texts)
        longest = int(np.diff(offsets).max(initial=0)) + 1
        steps = [powers(factor, longest) for factor in (_FACTOR, _INVERSE)]
        whole = data.tobytes()
        return [pa.array([signature(phrase_hashes(whole[a:b], *steps)) if b > a else ""
                          for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)], pa.string())]

    return append_columns(df, F.col(text), [StructField(name, StringType())], lambda: work, carry)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common phrases of two fingerprints, from 0 to 1.

    Of the smallest hashes of both sets together, it is the share that both sets hold.
    Two empty fingerprints are alike (1); a null one gives null.
    """
    def hashes(c: Column) -> Column:
        return F.regexp_extract_all(c, F.lit("[0-9a-f]{8}"), F.lit(0))

    least = F.slice(F.array_sort(F.array_union(hashes(a), hashes(b))), 1, HASHES)
    common = F.size(F.array_intersect(F.array_intersect(least, hashes(a)), hashes(b)))
    return F.when(a == b, F.lit(1.0)).when(a.isNotNull() & b.isNotNull(), common / F.size(least))
