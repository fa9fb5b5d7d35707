"""Quality of texts: a linear classifier over n-gram indicators scaled by naive Bayes.

Each n-gram that a text holds counts once, with the log-ratio of its frequency in good and
bad texts as its value; a linear model with hinge loss is fitted on these values. N-grams
are runs of four bytes, once lower-cased and once as shapes (letter, capital, digit, blank,
each sign as itself), plus runs of repeated words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaykit.llm import linear
from replaykit.llm.batches import Words, documents, held_out, mix, text_bytes

BITS = 17
_SHAPES = np.arange(256, dtype=np.uint64)
_SHAPES[97:123], _SHAPES[65:91], _SHAPES[48:58], _SHAPES[128:] = 97, 65, 48, 97


def ngrams(texts: pa.Array) -> list[np.ndarray]:
    """The numbers of the n-grams that each text holds."""
    raw, offsets = text_bytes(texts)
    words = Words(texts)
    runs = np.concatenate([[0], words.hashes[1:] == words.hashes[:-1]]).astype(np.int64) if len(words.hashes) else np.zeros(0, np.int64)
    codes = []
    for units in (_SHAPES[raw], words.data.astype(np.uint64) << np.uint64(8)):
        joined = units.copy()
        for step in (1, 2, 3):
            joined[:len(units) - step] += units[step:] << np.uint64(16 * step)
        codes.append((mix(joined) >> np.uint64(64 - BITS)).astype(np.int32))
    met, found = np.zeros(1 << BITS, bool), []
    for a, b, first, last in zip(offsets[:-1], offsets[1:], words.bounds[:-1], words.bounds[1:], strict=True):
        for code in codes:
            met[code[a:max(a, b - 3)]] = True
        # Places 0 to 5 are for the repeated words: none, few, more, up to nearly all.
        met[:6] = False
        if last > first:
            met[min(5, int(6 * runs[first + 1:last].sum() / (last - first)))] = True
        held = np.flatnonzero(met)
        met[held] = False
        found.append(held)
    return found


def fit(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Scale by log-count ratios, fit on four fifths of the rows and the curve on the rest. If all
    labels are alike, they say nothing about n-grams, and every text gets their smoothed share."""
    if labels.min() == labels.max():
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return linear.packed(0.0, np.log(share / (1 - share)), np.zeros((1 << BITS) + 1), np.zeros(1 << BITS))
    counts = [np.bincount(np.concatenate([r for r, y in zip(rows, labels, strict=True) if y == side]), minlength=1 << BITS) + 1.0
              for side in (0, 1)]
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    rest = np.arange(len(rows)) % 5 == 0
    if len(set(labels[rest].tolist())) < 2 or len(set(labels[~rest].tolist())) < 2:
        rest[:] = True
    part = np.flatnonzero(~rest) if not rest.all() else np.arange(len(rows))
    signs = np.where(labels[part] == 1, 1.0, -1.0)
    weights = linear.fit_hinge([rows[i] for i in part], signs, np.ones(len(part)), ratio)
    held = np.flatnonzero(rest)
    curve = linear.probability_curve(linear.margins([rows[i] for i in held], weights, ratio), labels[held])
    return linear.packed(*curve, weights, ratio)


def score_quality(docs: DataFrame, labels: DataFrame, fold: int = 0, most: int = linear.SAMPLE,
                  carry: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that a text is good. Learns from at most ``most`` labelled
    texts outside the held-out ``fold``; every text is scored whole, null as empty."""
    sample = linear.labelled_sample(docs, labels, "quality", ~held_out(fold), most)
    return linear.score_texts(docs, ngrams, linear.train(sample, ngrams, fit), carry=carry)


def quality_scores(spark, tables: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return score_quality(documents(spark, tables), labels, carry=["doc_id"]).select(
        "doc_id", held_out(0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
