"""Exact search for the rows of highest inner product, term at a time.

Rows are sparse: arrays of terms and integer weights. One block of queries at a time goes to
all tasks, and each task reads its candidates where they lie: it indexes them by term
(postings), adds each query term's weighted postings into a dense array of scores, selects
the best and merges them with those it has. The best of all tasks are merged per query. No
candidate is shuffled, and memory depends on the sizes of the blocks, not of the tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replaykit.llm.order import stored
from replaykit.session import new_run_folder

QUERY_BLOCK = 16_384
CANDIDATE_BLOCK = 8_192


def postings(rows: pd.DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Term to the places of the rows that hold it and their weights."""
    sizes = rows["terms"].map(len).to_numpy()
    if not sizes.sum():
        return {}
    terms, weights = np.concatenate(rows["terms"].to_list()), np.concatenate(rows["weights"].to_list()).astype(np.int64)
    places = np.repeat(np.arange(len(rows)), sizes)
    order = np.argsort(terms, kind="stable")
    terms, weights, places = terms[order], weights[order], places[order]
    cuts = np.flatnonzero(np.diff(terms)) + 1
    starts = np.concatenate([[0], cuts])
    return {int(terms[s]): (p, w) for s, p, w in zip(starts, np.split(places, cuts), np.split(weights, cuts), strict=True)}


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; ties go to the smaller id. ``ids`` ascend."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        places = np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))]


def search_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    candidates = candidates.sort_values("id", ignore_index=True)
    ids, index = candidates["id"].to_numpy(), postings(candidates)
    found = []
    for query, terms, weights in zip(queries["id"], queries["terms"], queries["weights"], strict=True):
        scores = np.zeros(len(ids), np.int64)
        for term, weight in zip(terms.tolist(), weights.tolist(), strict=True):
            if weight and term in index:
                places, values = index[term]
                if len(places) == len(ids):
                    scores += weight * values
                else:
                    scores[places] += weight * values
        own = slice(*np.searchsorted(ids, [query, query + 1]))
        others, rest = np.delete(scores, own), np.delete(ids, own)
        places = best(others, rest, k)
        found.append(pd.DataFrame({"query_id": query, "id": rest[places], "score": others[places]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")


def search_task(queries: pd.DataFrame, batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` of a task's candidates for each query."""
    best_rows, waiting = None, []

    def merged() -> pd.DataFrame:
        found = search_block(queries, pa.Table.from_batches(waiting).to_pandas(), k)
        if best_rows is not None:
            found = pd.concat([best_rows, found]).sort_values(["query_id", "score", "id"], ascending=[True, False, True])
            found = found[found.groupby("query_id").cumcount() < k]
        return found

    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= CANDIDATE_BLOCK:
            best_rows, waiting = merged(), []
    if waiting:
        best_rows = merged()
    if best_rows is not None:
        yield pa.RecordBatch.from_pandas(best_rows[["query_id", "id", "score"]].astype("int64"), preserve_index=False)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """For each query the ``k`` candidates of highest score: ``query_id, rank, id, score``.

    Both inputs have ``id`` (long), ``terms`` (array of int, each once) and ``weights``
    (array of long, as many). Rows with the query's own id are no candidates for it.
    Rows with a null in the three columns take no part. A term that a row lacks counts 0, so every other row has a score, and a
    query gets fewer than ``k`` rows only if there are fewer candidates. Ids that repeat
    count as one row each as candidates; repeated queries are answered once.
    Sums beyond 64 bits wrap around.
    """
    spark, rows = queries.sparkSession, ["id", "terms", "weights"]
    queries = stored(queries.select(*rows).dropna().dropDuplicates(["id"]), "queries")
    candidates = candidates.select(*rows).dropna()
    # Tasks of less than a block would only add results to merge.
    candidates = candidates.coalesce(-(-candidates.count() // CANDIDATE_BLOCK) or 1)
    n_blocks = -(-queries.count() // QUERY_BLOCK) or 1
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    path = new_run_folder(spark, "nearest")
    for block in range(n_blocks):
        chosen = queries.filter(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block).toArrow().to_pandas()
        sent = spark.sparkContext.broadcast(chosen)
        found = candidates.mapInArrow(lambda batches, sent=sent: search_task(sent.value, batches, k), "query_id long, id long, score long")
        found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
            "query_id", "rank", "id", "score").write.mode("append").parquet(path)
        sent.destroy()
    return spark.read.schema("query_id long, rank int, id long, score long").parquet(path)


def integer_vectors(vectors: DataFrame, vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """Sparse integer rows from float vectors: component x becomes floor(scale * x).

    Vectors that are null or hold a null, NaN or infinite component are left out.
    """
    usable = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vectors.filter(F.col(vector).isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("id"),
        F.transform(vector, lambda x, i: i.cast("int")).alias("terms"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("weights"))


def nearest_vectors(spark, tables: str) -> DataFrame:
    """The ten vectors of highest integer inner product for every hundredth vector."""
    rows = integer_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return top_k(rows.filter("id % 100 = 0"), rows).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")
