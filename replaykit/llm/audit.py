"""Audit how quality filters act on each other when they run one after the other.

Documents arrive as a stream of files, micro-batch by micro-batch. Each has a mask of the
filters that it fails by itself. The last filter needs more: it drops a document whose text a
smaller doc_id holds as well, and that one may arrive later. So a state keyed by text keeps the
smallest doc_id so far. When a smaller one arrives, the document that was counted as the first
is taken back from the counters and counted again as a repeat. The counters, one for each part
of the table and mask, then give every order of the filters.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replaykit.llm.batches import WORD, documents
from replaykit.operators.sizing import planned_size
from replaykit.session import new_run_folder
from replaykit.sources.tables import stream_table

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
COUNTER = ["part", "mask", "good", "toxic"]
CHANGES = "part string, mask int, good boolean, toxic boolean, n long"
# The smallest doc_id that has a text, and the documents of that id (several only if ids repeat).
STATE = f"text binary, first long, holders array<struct<{CHANGES}>>"


def own_failures(text: Column) -> Column:
    """Which of the filters that look at one text fail: A (bit 0), under 200 words; B, fewer than half
    of the words are distinct; C, over 3 % capitals from A to Z; D, holds one of ``#$%&*|``."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    distinct = F.size(F.array_distinct(words))
    fails = [F.size(words) < 200, 100 * distinct < 50 * F.size(words),
             100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text), text.rlike("[#$%&*|]")]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0)).cast("int")


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A narrow row for each document: the digest of its text in place of the text."""
    text = F.coalesce("text", F.lit(""))
    flags = labels.filter("doc_id is not null").groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), own_failures(text).alias("mask"),
                       F.unhex(F.sha2(text, 256)).alias("text"))
    return rows.join(flags, "doc_id", "left").select(
        "text", "doc_id", "part", "mask", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))


def first_holders(rows: DataFrame) -> DataFrame:
    """``STATE`` of the texts in one micro-batch. Rows are combined by document, then by text, before
    each shuffle, so copies of one text don't meet in one task."""
    held = rows.filter("doc_id is not null").groupBy("text", "doc_id", *COUNTER).agg(F.count("*").alias("n"))
    by_id = held.groupBy("text", "doc_id").agg(F.collect_list(F.struct(*COUNTER, "n")).alias("holders"))
    return by_id.groupBy("text").agg(F.min("doc_id").alias("first"), F.min_by("holders", "doc_id").alias("holders"))


def corrections(holders: Column, sign: Column) -> Column:
    """Count documents as the first with their text instead of as repeats, or take that back (-1)."""
    as_first = F.transform(holders, lambda h: h.withField("n", h["n"] * sign))
    as_repeat = F.transform(holders, lambda h: h.withField("n", -h["n"] * sign).withField("mask", h["mask"].bitwiseOR(REPEATED)))
    return F.concat(as_first, as_repeat)


def count_failures(docs: DataFrame, labels: DataFrame, location: str) -> DataFrame:
    """Drain a stream of documents (``doc_id``, ``text``, ``lang``) and count them by part and mask.

    ``location`` keeps the state and the changes of every micro-batch; a stopped run that is
    started again with it goes on after the last whole batch. Null texts are empty texts, a null
    language is the part of an empty name, and rows without a doc_id neither repeat a text nor
    make others repeat it.
    """
    spark = docs.sparkSession
    changes, state = f"{location}/changes", f"{location}/state"
    spark.createDataFrame([], CHANGES).write.mode("overwrite").parquet(f"{changes}/batch=-1")
    spark.createDataFrame([], STATE).write.mode("overwrite").parquet(f"{state}/batch=-1")

    def keep(batch: DataFrame, number: int) -> None:
        # Every table is written to a folder of this batch: one that runs again replaces what it wrote.
        judged(batch, labels).write.mode("overwrite").parquet(f"{location}/rows/batch={number}")
        rows = spark.read.parquet(f"{location}/rows/batch={number}")
        before = spark.read.schema(f"{STATE}, batch long").parquet(state).filter(F.col("batch") < number)
        before = before.groupBy("text").agg(F.max_by(F.struct("first", "holders"), "batch").alias("old"))
        met = first_holders(rows).join(before, "text", "left").filter("old is null or first <= old.first")
        tied = F.col("first") == F.col("old.first")
        met.select("text", "first", F.when(tied, F.concat("holders", "old.holders")).otherwise(F.col("holders")).alias("holders"),
                   F.col("holders").alias("added"), F.when(~tied, F.col("old.holders")).alias("replaced")).write.mode(
            "overwrite").parquet(f"{state}/batch={number}")
        moved = spark.read.parquet(f"{state}/batch={number}")
        fixed = moved.select(F.explode(corrections(F.col("added"), F.lit(1))).alias("c")).unionAll(
            moved.select(F.explode(corrections(F.col("replaced"), F.lit(-1))).alias("c"))).select("c.*")
        # All that have a doc_id count as repeats first.
        repeated = F.when(F.col("doc_id").isNotNull(), F.col("mask").bitwiseOR(REPEATED)).otherwise(F.col("mask"))
        counted = rows.withColumn("mask", repeated).groupBy(*COUNTER).agg(F.count("*").alias("n"))
        counted.unionByName(fixed).groupBy(*COUNTER).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{changes}/batch={number}")

    docs.writeStream.foreachBatch(keep).option("checkpointLocation", f"{location}/checkpoint").trigger(
        availableNow=True).start().awaitTermination()
    return spark.read.schema(CHANGES).parquet(changes).groupBy(*COUNTER).agg(F.sum("n").alias("n")).filter("n <> 0")


def filter_steps(spark: SparkSession) -> DataFrame:
    """Every step of every order: its filter (as a bit) and those that ran before it (as a mask)."""
    bits = {name: 1 << i for i, name in enumerate(FILTERS)}
    rows = [("".join(order), i + 1, bits[order[i]], sum(bits[f] for f in order[:i]))
            for order in permutations(FILTERS) for i in range(len(order))]
    return spark.createDataFrame(rows, "filter_order string, step int, filter int, before int")


def audit_orders(counts: DataFrame) -> DataFrame:
    """What each filter does in every order: a row for each part, order and step."""
    spark = counts.sparkSession
    pairs = F.array(*[F.struct(F.lit(1 << i).alias("filter"), F.lit(b).alias("before"))
                      for i in range(len(FILTERS)) for b in range(1 << len(FILTERS)) if not b >> i & 1])
    fails, earlier = F.col("mask").bitwiseAND(F.col("filter")) > 0, F.col("mask").bitwiseAND(F.col("before")) > 0
    removed = fails & ~earlier

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    # In all orders together a document falls to each filter that it fails equally often.
    share = F.when(fails, F.col("n") * (F.lit(120) / F.bit_count("mask")).cast("long")).otherwise(0)
    effects = counts.withColumn("pair", F.explode(pairs)).select("*", "pair.*").groupBy("part", "filter", "before").agg(
        total(~fails & ~earlier).alias("kept"), total(removed).alias("removed"), total(fails & earlier).alias("redundant"),
        total(F.col("mask") == F.col("filter")).alias("unique_fails"), total(removed & F.col("good")).alias("good_lost"),
        total(removed & F.col("toxic")).alias("toxic_lost"), F.sum(share).alias("shapley"))
    return effects.join(F.broadcast(filter_steps(spark)), ["filter", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audited_filters(spark: SparkSession, tables: str, batches: int = 4) -> DataFrame:
    """Audit the filters over all documents, read in about ``batches`` micro-batches of whole files."""
    size = planned_size(documents(spark, tables)) or 1 << 40
    stream = stream_table(spark, tables, "documents", max_bytes_per_trigger=size // batches + 1)
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return audit_orders(count_failures(stream, labels, new_run_folder(spark, "filter-audit")))
