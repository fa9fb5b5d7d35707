"""Turn raw documents into a tokenised training corpus.

Each stage takes the documents that the one before kept, as read back from Parquet, and the
folder of tables: bad documents go, then lines that earlier documents hold as well, then
near copies of whole documents; the rest is mixed by source into training order and encoded.
Documents without a doc_id get one in the first stage, as all later ones tell documents apart by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaykit.llm.mixing import cycling_weights, mix_sources, training_order, word_counts
from replaykit.llm.order import row_numbers, stored
from replaykit.llm.quality import score_quality
from replaykit.llm.setjoin import near_duplicates
from replaykit.llm.templates import drop_recurring_lines
from replaykit.llm.tokenizer import encode_texts

LEAST_QUALITY = 0.3


def number_unnamed(docs: DataFrame, start: int) -> DataFrame:
    """Give each row without a doc_id one of its own, from ``start`` on in the order of reading."""
    docs = stored(docs, "unnamed-documents")
    unnamed = row_numbers(docs.filter("doc_id is null").withColumn("__row", F.monotonically_increasing_id()), ["__row"], "__number")
    named = unnamed.withColumn("doc_id", F.col("__number") + F.lit(start).cast("long")).select(*docs.columns)
    return docs.filter("doc_id is not null").unionAll(named)


def drop_bad_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents that are likely good enough; a null text is judged as an empty one.

    Those without a doc_id are numbered on from the greatest doc_id, each as a document of its own.
    """
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    good = score_quality(docs, labels).filter(F.col("score") >= LEAST_QUALITY).select(*docs.columns)
    greatest, unnamed = docs.agg(F.max("doc_id"), F.count_if(F.col("doc_id").isNull())).first()
    # Numbered after scoring, so that no label of another document is taken for theirs.
    return number_unnamed(good, 0 if greatest is None else greatest + 1) if unnamed else good


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut recurring lines; a document of which nothing is left goes."""
    cut = drop_recurring_lines(docs).filter("n_dropped = 0 or trim(text) <> ''")
    length = F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document of smallest doc_id of each group of near copies."""
    first = near_duplicates(docs).filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi")


def mix_by_source(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Bring documents into training order; a source below its weight repeats documents up to three times."""
    rows = stored(word_counts(docs), "word-counts")
    return training_order(docs, mix_sources(rows, cycling_weights(rows)))


def tokenise(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode the texts; gives packed token ids in place of the text."""
    return encode_texts(docs, carry=[c for c in docs.columns if c != "text"])


STAGES = [
    ("quality classifier", drop_bad_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_by_source),
    ("byte-level BPE encoding and decoding", tokenise),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents in a folder of tables; each stage's result is stored in the shared folder."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables), "corpus")
    return docs
