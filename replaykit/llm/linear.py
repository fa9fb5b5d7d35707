"""Linear text classifiers: fitted in one task on a bounded sample, applied to every text.

A text is a set of hashed features. A fitted model is one weight per feature and a curve
from margins to probabilities, a few MB whatever the size of the table, so it travels with
the scoring tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField

from replaykit.llm.batches import append_columns

# Features of a slice of texts: one array of distinct numbers per text.
Features = Callable[[pa.Array], list[np.ndarray]]
SAMPLE = 20_000


def fit_hinge(rows: list[np.ndarray], signs: np.ndarray, costs: np.ndarray, scale: np.ndarray,
              turns: int = 10, seed: int = 0) -> np.ndarray:
    """Weights of a linear model with hinge loss, by dual coordinate descent.

    A row's features count with their ``scale``, normalised to length 1; the last weight is
    the constant's. Each step solves the dual problem for one row exactly.
    """
    weights = np.zeros(len(scale) + 1)
    values = [scale[r] / (np.linalg.norm(scale[r]) or 1.0) for r in rows]
    squares = np.array([v @ v + 1.0 for v in values])
    duals = np.zeros(len(rows))
    random = np.random.default_rng(seed)
    for _ in range(turns):
        for i in random.permutation(len(rows)):
            slope = signs[i] * (weights[rows[i]] @ values[i] + weights[-1]) - 1.0
            new = min(max(duals[i] - slope / squares[i], 0.0), costs[i])
            if new != duals[i]:
                step = (new - duals[i]) * signs[i]
                weights[rows[i]] += step * values[i]
                weights[-1] += step
                duals[i] = new
    return weights


def margins(rows: list[np.ndarray], weights: np.ndarray, scale: np.ndarray) -> np.ndarray:
    products, squares = weights[:-1] * scale, scale * scale
    return np.array([products[r].sum() / (np.sqrt(squares[r].sum()) or 1.0) for r in rows], float) + weights[-1]


def probability_curve(given: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns margins into probabilities (Newton steps)."""
    n1, n0 = labels.sum(), len(labels) - labels.sum()
    goal = np.where(labels == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    a, x = np.array([1.0, 0.0]), np.column_stack([given, np.ones(len(given))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ a, -30, 30)))
        a = a + np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + 1e-3 * np.eye(2), x.T @ (goal - p) - 1e-3 * a)
    return float(a[0]), float(a[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, most: int) -> DataFrame:
    """Texts with a label of 0 or 1, at most ``most`` of them, chosen by a hash of doc_id.

    Documents whose labels contradict each other are left out. The chosen ids are few
    enough to be sent to all tasks that read the documents.
    """
    ids = labels.filter(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label")).filter(usable)
    ids = ids.groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("other")).filter("label = other")
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select("doc_id", "label")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def train(sample: DataFrame, features: Features, fit: Callable[[list[np.ndarray], np.ndarray], np.ndarray]) -> np.ndarray:
    """Fit a model in one task. ``fit`` gets the features and labels of the sample, in a fixed order."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([r.astype(np.int32) for r in features(texts)], pa.list_(pa.int32()))]

    rows = append_columns(sample, F.col("text"), [StructField("features", ArrayType(IntegerType()))], lambda: compute, ["doc_id", "label"])

    def run(_: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id", kind="stable")
        return pd.DataFrame({"model": [fit(group["features"].to_list(), group["label"].to_numpy()).astype("<f4").tobytes()]})

    found = rows.groupBy(F.lit(0).alias("all")).applyInPandas(run, "model binary").collect()
    return np.frombuffer(found[0][0], "<f4") if found else np.zeros(0, "<f4")


def score_texts(df: DataFrame, features: Features, model: np.ndarray, text: str = "text",
                name: str = "score", carry: list[str] | None = None) -> DataFrame:
    """Add the probability of label 1 for every whole text; 0.5 for all if nothing could be learned.

    ``model`` holds two values for the curve and the constant, then one weight per feature and
    one scale per feature.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        if not len(model):
            return [pa.array(np.full(len(texts), 0.5))]
        slope, offset, constant = model[:3].astype(float)
        weights, scale = np.split(model[3:].astype(float), 2)
        found = margins(features(texts), np.append(weights, constant), scale)
        return [pa.array(1 / (1 + np.exp(-np.clip(slope * found + offset, -30, 30))))]

    return append_columns(df, F.col(text), [StructField(name, DoubleType())], lambda: compute, carry)


def packed(slope: float, offset: float, weights: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.concatenate([[slope, offset, weights[-1]], weights[:-1], scale])
