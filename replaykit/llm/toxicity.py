"""Toxicity of texts by weak supervision.

Many weak voters look at a text: a lexicon voter tells whether it holds one telling word, a
pattern voter whether a word begins in a telling way. A generative model explains all votes
by a hidden class, estimating how often each voter speaks up in either class and which
voters repeat each other; the latter share their weight. Its posteriors are the labels on
which a linear classifier over all words and word beginnings is fitted, so that it also
catches texts which no voter knows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaykit.llm import linear
from replaykit.llm.batches import Words, documents, held_out, mix

BITS = 19
BEGINNINGS = (5, 7)
LONGEST = 32
MOST_VOTERS = 300
LEAST_GAIN = 12.0
# Rows of either class that the curve needs.
LEAST_JUDGED = 10


def word_features(texts: pa.Array) -> list[np.ndarray]:
    """The numbers of the words (without signs at their ends) and word beginnings of each text."""
    words = Words(texts)
    letters = ((words.data >= 97) & (words.data <= 122)) | (words.data >= 128)
    places = np.concatenate([[0], np.cumsum(letters)])
    starts, ends = places[words.starts], places[words.ends]
    kept = words.data[letters].astype(np.uint64)
    longer, total, codes = np.flatnonzero(ends - starts >= 2), np.zeros(len(starts), np.uint64), []
    power = 1
    for i in range(LONGEST):
        total[longer] += (kept[starts[longer] + i] + np.uint64(1)) * np.uint64(power)
        power = power * 0x9E3779B97F4A7C15 % (1 << 64)
        if i + 1 in BEGINNINGS:
            code = np.zeros(len(starts), np.uint64)
            code[longer] = mix(total[longer] + np.uint64(i)) >> np.uint64(64 - BITS)
            codes.append(code.astype(np.int32))
        longer = longer[ends[longer] - starts[longer] > i + 1]
        if not len(longer):
            break
    codes.append((mix(total) >> np.uint64(64 - BITS)).astype(np.int32))
    return [np.unique(np.concatenate([c[a:b] for c in codes])) for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]


def find_voters(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Features that speak for label 1 most clearly: chance alone would hardly give their texts
    so many labels of 1 (likelihood ratio against the common share of 1). Few labels leave no
    feature that clear; then the best there are speak."""
    share = labels.mean()
    all_rows = np.bincount(np.concatenate(rows), minlength=1 << BITS)
    toxic = np.bincount(np.concatenate([r for r, y in zip(rows, labels, strict=True) if y == 1]), minlength=1 << BITS)
    with np.errstate(divide="ignore", invalid="ignore"):
        clean = all_rows - toxic
        gain = np.nan_to_num(toxic * np.log(toxic / (all_rows * share))) + np.nan_to_num(
            clean * np.log(clean / (all_rows * (1 - share))))
    gain[toxic <= min(2 * share, (1 + share) / 2) * all_rows] = 0
    best = np.argsort(-gain, kind="stable")[:MOST_VOTERS]
    return np.sort(best[gain[best] > min(LEAST_GAIN, gain[best[0]] / 2)])


def posteriors(votes: np.ndarray, labels: np.ndarray, turns: int = 30) -> np.ndarray:
    """Probability of the hidden class 1 for each row of ``votes`` (rows x voters, bool), by
    expectation maximisation. A silent voter abstains. The voters' rates rest by half on the given
    ``labels``, so that the hidden classes keep their meaning."""
    share = float(np.clip(labels.mean(), 0.01, 0.5))
    x = votes.astype(float)
    hidden = np.where(votes.any(axis=1), 0.9, 0.02)
    sharing = np.ones(x.shape[1])
    for _ in range(turns):
        believed = (hidden + labels) / 2
        rates = [(h @ x + 0.1) / (h.sum() + 1.0) for h in (1 - believed, believed)]
        # Voters that still agree once the class is known repeat each other.
        rest = x - np.outer(1 - believed, rates[0]) - np.outer(believed, rates[1])
        spread = np.sqrt((rest ** 2).mean(axis=0)) + 1e-9
        alike = np.abs(rest.T @ rest / len(x) / np.outer(spread, spread))
        sharing = 1 / np.where(alike > 0.3, alike, 0).sum(axis=1).clip(1)
        rates = [np.clip(r, 1e-4, 1 - 1e-4) for r in rates]
        speak = np.log(rates[1] / rates[0]) * sharing
        odds = x @ speak + np.log(share / (1 - share))
        hidden = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return hidden


def same_for_all(labels: np.ndarray) -> np.ndarray:
    """A model that gives every text the share of toxic ``labels``, smoothed towards a quarter."""
    share = (labels.sum() + 0.5) / (len(labels) + 2)
    return linear.packed(0.0, np.log(share / (1 - share)), np.zeros((1 << BITS) + 1), np.zeros(1 << BITS))


def fit(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Fit on four fifths of the rows and the curve on the rest; with too few toxic or clean rows
    for that, the curve is fitted on margins that each fifth gets from the other four."""
    if labels.min() == labels.max() or not len(voters := find_voters(rows, labels)):
        return same_for_all(labels)
    votes = np.array([np.isin(voters, r, assume_unique=True) for r in rows])
    believed = posteriors(votes, labels)
    signs = np.where(believed > 0.5, 1.0, -1.0)
    holds = np.bincount(np.concatenate(rows), minlength=1 << BITS)
    toxic = np.bincount(np.concatenate([r for r, s in zip(rows, signs, strict=True) if s > 0] or [voters]), minlength=1 << BITS)
    # Rare features get little say; common ones count as far as the classes differ in them.
    rate = (toxic + 0.5) / (max(1, (signs > 0).sum()) + 1), (holds - toxic + 0.5) / ((signs < 0).sum() + 1)
    scale = np.where(holds >= 3, np.abs(np.log(rate[0] / rate[1])), 0.0)
    costs = 10 * np.abs(2 * believed - 1)
    fifths = np.arange(len(rows)) % 5

    def weigh(learned: np.ndarray) -> np.ndarray:
        return linear.fit_hinge([rows[i] for i in learned], signs[learned], costs[learned], scale)

    weights, rest = weigh(np.flatnonzero(fifths != 0)), np.flatnonzero(fifths == 0)
    found = linear.margins([rows[i] for i in rest], weights, scale)
    if min((labels[rest] == side).sum() for side in (0, 1)) < LEAST_JUDGED:
        weights, rest, found = weigh(np.arange(len(rows))), np.arange(len(rows)), np.zeros(len(rows))
        for fifth in range(5):
            part = np.flatnonzero(fifths == fifth)
            found[part] = linear.margins([rows[i] for i in part], weigh(np.flatnonzero(fifths != fifth)), scale)
    slope, offset = linear.probability_curve(found, labels[rest])
    return linear.packed(slope, offset, weights, scale) if slope > 0 else same_for_all(labels)


def score_toxicity(docs: DataFrame, labels: DataFrame, fold: int = 0, most: int = linear.SAMPLE,
                   carry: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that a text is toxic. Voters are chosen with the labels of at
    most ``most`` texts outside the held-out ``fold``; every text is scored whole, null as empty.
    If the labels teach nothing about words, all texts get the share of toxic ones among them."""
    sample = linear.labelled_sample(docs, labels, "toxic", ~held_out(fold), most)
    model = linear.train(sample, word_features, fit)
    return linear.score_texts(docs, word_features, model if len(model) else same_for_all(np.zeros(0)), carry=carry)


def toxicity_scores(spark, tables: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return score_toxicity(documents(spark, tables), labels, carry=["doc_id"]).select(
        "doc_id", held_out(0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
