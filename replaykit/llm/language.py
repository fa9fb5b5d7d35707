"""Language of texts by rank-order profiles of their most frequent letter n-grams.

A profile lists the ``PROFILE`` most frequent n-grams (one to three letters, with the blank
beside a word as one of them) of a language, the most frequent first. A text is given the
language whose profile orders the text's own most frequent n-grams most alike: every n-gram
counts by how many places apart it stands in the two lists, and by ``PROFILE`` places if the
language lacks it.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from replaykit.llm.batches import append_columns, documents, slices

PROFILE = 400
UNKNOWN = "und"
BLANK = 1
# Letters of a long text are counted in runs of this many.
RUN = 1 << 20
# N-gram counts that a task holds before it passes them on.
MOST_COUNTS = 1 << 21


def letters(texts: pa.Array) -> list[np.ndarray]:
    """The lower-cased letters and marks of each text as code points, with one ``BLANK`` in place
    of all that stands between two words and at both ends. Texts without a letter give none."""
    plain = [t or "" for t in texts.to_pylist()]
    points = np.frombuffer("".join(plain).encode("utf-32-le"), np.uint32)
    met = np.flatnonzero(np.bincount(points)) if len(points) else points
    kinds = [unicodedata.category(chr(p))[0] for p in met]
    lower, letter = np.full(int(points.max(initial=0)) + 1, BLANK, np.int64), np.zeros(int(points.max(initial=0)) + 1, bool)
    lower[met] = [ord(chr(p).lower()[0]) if k in "LM" else BLANK for p, k in zip(met, kinds, strict=True)]
    letter[met] = [k == "L" for k in kinds]
    found, at = [], 0
    for text in plain:
        own = points[at:at + len(text)]
        at += len(text)
        if not letter[own].any():
            found.append(np.zeros(0, np.int64))
            continue
        units = np.concatenate([[BLANK], lower[own], [BLANK]])
        kept = units != BLANK
        kept[0], kept[1:] = True, kept[1:] | kept[:-1]
        found.append(units[kept])
    return found


def gram_counts(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams in a row of letters, by code, and how often each occurs."""
    grams, counts = [], []
    for start in range(0, len(units), RUN):
        part = units[start:start + RUN + 2]
        ones, pairs = part[:RUN], part[:-1] << 21 | part[1:]
        triples = (pairs[:-1] << 21 | part[2:])[part[1:-1] != BLANK]
        found = np.unique(np.concatenate([ones[ones != BLANK], pairs[:RUN], triples]), return_counts=True)
        grams.append(found[0])
        counts.append(found[1])
    return merged(grams, counts)


def merged(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    if len(grams) == 1:
        return grams[0], counts[0]
    if not grams:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found, place = np.unique(np.concatenate(grams), return_inverse=True)
    return found, np.bincount(place, np.concatenate(counts), len(found)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of n-grams by language over all texts of a task."""
    held: dict[str, list] = defaultdict(list)

    def given() -> Iterator[pa.RecordBatch]:
        for lang, parts in held.items():
            grams, counts = merged(*map(list, zip(*parts, strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                                             names=["lang", "gram", "n"])
        held.clear()

    size = 0
    for batch in batches:
        for start, texts in slices(batch.column(1)):
            by_lang = defaultdict(list)
            for lang, units in zip(batch.column(0).slice(start, len(texts)).to_pylist(), letters(texts), strict=True):
                by_lang[lang].append(units)
            for lang, units in by_lang.items():
                held[lang].append(gram_counts(np.concatenate(units)))
                size += len(held[lang][-1][0])
        if size > MOST_COUNTS:
            for lang, parts in held.items():
                held[lang] = [merged(*map(list, zip(*parts, strict=True)))]
            size = sum(len(parts[0][0]) for parts in held.values())
            if size > MOST_COUNTS // 2:
                yield from given()
                size = 0
    yield from given()


def learn_profiles(docs: DataFrame, size: int = PROFILE) -> DataFrame:
    """``lang``, ``gram`` and ``place`` (from 0): the most frequent n-grams of every language.

    Counts all texts of ``docs`` (``text``, ``lang``); rows in which either is null teach nothing.
    """
    known = docs.filter("lang is not null and text is not null").select("lang", "text")
    counts = known.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return counts.withColumn("place", F.row_number().over(order) - 1).filter(F.col("place") < size).select("lang", "gram", "place")


class Profiles:
    """Profiles as a table of places: a row for each language, a column for each n-gram of any."""

    def __init__(self, rows: pd.DataFrame, size: int = PROFILE):
        self.size = size
        self.langs = sorted(rows["lang"].unique())
        self.grams = np.unique(rows["gram"].to_numpy(np.int64))
        self.places = np.full((len(self.langs), len(self.grams) + 1), size, np.int32)
        self.places[np.searchsorted(self.langs, rows["lang"]), np.searchsorted(self.grams, rows["gram"])] = rows["place"]

    def nearest(self, units: np.ndarray) -> tuple[str, float]:
        """The language of least distance (of several: the first by name), and how near it is:
        1 for the same order, 0 if it has none of the n-grams."""
        if not len(units) or not self.langs:
            return UNKNOWN, 0.0
        grams, counts = gram_counts(units)
        top = grams[np.argsort(-counts, kind="stable")[:self.size]]
        at = np.searchsorted(self.grams, top)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != top] = len(self.grams)
        places = self.places[:, at]
        apart = np.where(places < self.size, np.abs(places - np.arange(len(top))), self.size).sum(axis=1)
        best = int(apart.argmin())
        return self.langs[best], 1.0 - float(apart[best]) / (self.size * len(top))


def identify_languages(df: DataFrame, profiles: DataFrame, text: str = "text", size: int = PROFILE,
                       carry: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), how near the text is to that language's profile.

    Every text is judged whole. One that is null or holds no letter is ``und`` with score 0, and
    so is every text if there are no profiles. ``profiles`` come from ``learn_profiles``: a few
    hundred rows for each language, which go to all tasks.
    """
    known = Profiles(profiles.toPandas(), size)

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = [known.nearest(units) for units in letters(texts)]
        return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

    return append_columns(df, F.col(text), [StructField("lang_pred", StringType()), StructField("score", DoubleType())],
                          lambda: compute, carry)


def kept_from_training() -> Column:
    """Whether a document belongs to the third of all that profiles don't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark, tables: str) -> DataFrame:
    """Language of every document, by profiles learned from two thirds of those with a known one."""
    docs = documents(spark, tables)
    return identify_languages(docs, learn_profiles(docs.filter(~kept_from_training())), carry=["doc_id"]).select(
        "doc_id", kept_from_training().alias("held_out"), "lang_pred", "score")
