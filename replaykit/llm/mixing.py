"""Mix sources to target weights along a training run whose weights change over time.

Every source has a weight that moves in a straight line from the start of the run to its
end. Its integral is the source's part of all words; a source that is too small for its
part is repeated, up to a stated number of passes, and what it can't fill goes to the
others by weight. Within a source documents stand in shuffled order. A document's place in
that order is a count of words, and inverting the source's cumulative demand tells at which
moment of the run that count is reached: the document's position. Sorting all sources
together by position merges them into one run, the training order, in which every
document has its places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaykit.llm.batches import WORD, documents
from replaykit.llm.order import row_numbers, running_sum, stored


def source_targets(sources: DataFrame, passes: int) -> DataFrame:
    """Add ``target`` (words) to rows of ``source_size`` and ``weight``: parts of the sum of
    all sizes by weight, at most ``passes`` times a source's size; the excess is shared again
    by weight among the rest until no source is above its bound."""
    bound = F.col("source_size") * passes
    level, reached = 0.0, -1
    while True:
        full = F.col("weight") * level >= bound
        total, filled, open_weight, n_full = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, bound)), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)).first()
        if n_full == reached or not open_weight:
            break
        # Empty sources are full from the start; each turn fills more sources or is the last.
        reached, level = n_full, (total - (filled or 0)) / open_weight
    return sources.withColumn("target", F.least(F.col("weight") * level, bound.cast("double")))


def moment(share: Column, start: Column, end: Column) -> Column:
    """When (0 to 1) a source has given ``share`` of its words, if its weight moves from ``start`` to ``end``."""
    root = F.sqrt(start * start + (end - start) * (end + start) * share)
    return F.when(start == end, share).otherwise(F.abs((root - start) / (end - start)))


def mix_sources(df: DataFrame, sources: DataFrame, passes: int = 3, seed: int = 0) -> DataFrame:
    """Place every document in the run.

    ``df`` has ``doc_id``, ``source`` and ``size`` (words); ``sources`` has a row for each
    source (null is one as well) with ``start`` and ``end``, its weights (above 0). Adds
    ``source_size``, ``target``, ``taken`` (words the mix takes of the document, repeats
    counted) and ``places``, an array of ``position`` (0 to 1), ``start`` (words of the whole run
    before it) and ``words``, one for each pass that takes part of the document. The words taken
    from a source sum up to its target, rounded; the document at the border is taken in part.
    """
    sizes = df.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = sizes.alias("a").join(sources.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source"))).select(
        F.col("a.source").alias("__source"), "source_size", F.col("start").alias("__start"), F.col("end").alias("__end"),
        ((F.col("start") + F.col("end")) / 2).alias("weight"))
    targets = source_targets(stored(weighted, "source-weights"), passes).drop("weight")
    shuffled = df.withColumn("__shuffle", F.xxhash64(F.lit(seed), "doc_id"))
    summed = running_sum(shuffled, F.col("size"), ["__shuffle", "doc_id", "size"], "__before", ["source"])
    rows = summed.join(targets, F.col("source").eqNullSafe(F.col("__source")))
    wanted = F.round("target").cast("long")

    def place(turn: Column) -> Column:
        reached = turn * F.col("source_size") + F.col("__before")
        words = F.greatest(F.lit(0), F.least(F.col("size"), wanted - reached))
        # A source without words has no target, and its documents have no places.
        share = F.least(F.lit(1.0), F.try_divide(reached, "target"))
        return F.struct(moment(share, F.col("__start"), F.col("__end")).alias("position"),
                        words.cast("long").alias("words"))

    turns = F.transform(F.sequence(F.lit(0), F.lit(passes - 1)), place)
    placed = rows.withColumn("places", F.filter(turns, lambda p: p["words"] > 0)).withColumn(
        "taken", F.aggregate("places", F.lit(0).cast("long"), lambda a, p: a + p["words"]))
    return merge_sources(stored(placed.drop("__source", "__shuffle", "__start", "__end"), "placed"))


def merge_sources(placed: DataFrame) -> DataFrame:
    """Sort the places of all sources together by position and add to each its ``start`` in the run.
    Within its source a row that has places is known by ``__before``, which goes."""
    places = placed.select(F.col("source").alias("__of"), F.col("__before").alias("__at"), F.posexplode("places").alias("__turn", "__place"))
    run = running_sum(places.select("__of", "__at", "__turn", "__place.*"), F.col("words"), ["position", "__of", "__turn", "__at"], "start")
    merged = run.groupBy("__of", "__at").agg(F.array_sort(F.collect_list(F.struct("position", "start", "words"))).alias("__places"))
    same = F.col("source").eqNullSafe(F.col("__of")) & (F.col("__before") == F.col("__at")) & (F.col("taken") > 0)
    return placed.join(merged, same, "left").withColumn("places", F.coalesce("__places", F.array().cast(merged.schema["__places"].dataType))).drop(
        "__of", "__at", "__places", "__before")


def training_order(df: DataFrame, placed: DataFrame) -> DataFrame:
    """The rows of ``df`` in training order, one for each pass that takes the document.

    ``placed`` comes from ``mix_sources``. Rows that share a doc_id (null is one as well) stay
    together, at the first places that any of them has. Documents without words have none.
    """
    first = placed.filter(F.size("places") > 0).groupBy("doc_id").agg(F.min("places.start").alias("__starts"))
    places = first.select(F.col("doc_id").alias("__id"), F.explode("__starts").alias("__start"))
    return df.join(places, F.col("doc_id").eqNullSafe(F.col("__id"))).repartitionByRange("__start").sortWithinPartitions("__start").select(*[df[f"`{c}`"] for c in df.columns])


def word_counts(docs: DataFrame) -> DataFrame:
    count = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", count.alias("size"))


def cycling_weights(rows: DataFrame) -> DataFrame:
    """Weights 5, 2, 1 and so on for sources in code point order, null last. Over the run, sources
    of weight 5 fade to half as much as they start with, and those of weight 1 double."""
    names = rows.select("source").distinct().withColumn("unnamed", F.col("source").isNull())
    weight = F.element_at(F.array(F.lit(5.0), F.lit(2.0), F.lit(1.0)), (F.col("n") % 3 + 1).cast("int"))
    tilt = F.element_at(F.array(F.lit(4 / 3), F.lit(1.0), F.lit(2 / 3)), (F.col("n") % 3 + 1).cast("int"))
    return row_numbers(names, ["unnamed", "source"], "n").select(
        "source", (weight * tilt).alias("start"), (weight * (2 - tilt)).alias("end"))


def mixed_documents(spark, tables: str) -> DataFrame:
    """How many words of each document a mix of all sources by cycling weights takes, and where they stand in the run."""
    rows = stored(word_counts(documents(spark, tables)), "word-counts")
    return mix_sources(rows, cycling_weights(rows)).select(
        "doc_id", "size", "source_size", "target", "taken", "places")
