"""Drop lines that recur across documents, even if some of their fields vary.

A fixed-depth tree sorts lines by their number of words and then by their leading words;
words with digits are variable fields from the start, unless a line has no others. The lines of a leaf are compared, most
frequent first, with the templates found in it so far: a line that equals a template in
enough places joins it, and the places that differ become variable. Of every template that
several documents hold, the first document keeps its lines and the others lose them. Short
lines recur by chance, so the fewer words a line has, the more documents must hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField

from replaykit.llm.batches import Words, append_columns, documents, mix, text_bytes
from replaykit.llm.order import stored

LEADING = 3
# Lines of fewer words must stand in twice as many documents for each word that they lack.
ENOUGH_WORDS = 6
LEAST_ALIKE = 0.8
_FACTOR = 0x9E3779B97F4A7C15


def masked_words(words: Words, firsts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of words, with one value for all that hold a digit. Lines (their first words and
    past their last) in which every word does have nothing else to be known by and stay as they are."""
    digits = np.concatenate([[0], np.cumsum((words.data >= 48) & (words.data <= 57))])
    varies = digits[words.ends] > digits[words.starts]
    fixed = np.concatenate([[0], np.cumsum(~varies)])
    known = np.repeat(fixed[ends] > fixed[firsts], ends - firsts)
    return np.where(varies & known, np.uint64(1), words.hashes)


def line_codes(texts: pa.Array) -> list[pa.Array]:
    """For each text, its lines that hold words: their numbers, leaves of the tree, hashes and
    numbers of words (at most ``ENOUGH_WORDS``)."""
    words = Words(texts)
    _, offsets = text_bytes(texts)
    breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    line = breaks[words.starts] - breaks[offsets[:-1]][owner]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(line) != 0) | (np.diff(owner) != 0)])) if len(owner) else owner
    sizes = np.diff(np.append(first, len(owner)))
    hashes = masked_words(words, first, first + sizes)
    powers = np.multiply.accumulate(np.full(int(sizes.max(initial=0)) + 1, _FACTOR, np.uint64))
    places = np.arange(len(owner)) - np.repeat(first, sizes)
    codes = mix(np.add.reduceat(hashes * powers[places], first)) if len(first) else hashes
    leaves = sizes.astype(np.uint64)
    for i in range(LEADING):
        leading = np.where(sizes > i, hashes[first + np.minimum(i, sizes - 1)], np.uint64(0))
        leaves = mix(leaves * np.uint64(_FACTOR) + leading)
    bounds = np.searchsorted(owner[first], np.arange(len(texts) + 1)).astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(bounds), pa.array(values)) for values in (
        line[first].astype(np.int32), leaves.view(np.int64), codes.view(np.int64), np.minimum(sizes, ENOUGH_WORDS).astype(np.int32))]


class Leaf:
    """The templates of one leaf."""

    def __init__(self, size: int):
        self.words, self.fixed = np.zeros((4, size), np.uint64), np.zeros((4, size), bool)
        self.names: list[int] = []

    def join(self, line: np.ndarray, name: int) -> int:
        """The name of the template that ``line`` belongs to; a new one if no other is alike."""
        n = len(self.names)
        same = (self.words[:n] == line) & self.fixed[:n]
        alike = same.sum(axis=1)
        if n and alike.max() >= LEAST_ALIKE * len(line):
            best = int(alike.argmax())
            self.fixed[best] = same[best]
            return self.names[best]
        if n == len(self.words):
            self.words, self.fixed = np.concatenate([self.words] * 2), np.concatenate([self.fixed] * 2)
        self.words[n], self.fixed[n] = line, True
        self.names.append(name)
        return name


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Templates of lines that arrive leaf by leaf; only one leaf's templates are held."""
    at, leaf = None, None
    for batch in batches:
        words = Words(batch.column(2))
        hashes = masked_words(words, words.bounds[:-1], words.bounds[1:])
        names = []
        for i, (key, code) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
            line = hashes[words.bounds[i]:words.bounds[i + 1]]
            if key != at or leaf.words.shape[1] != len(line):
                at, leaf = key, Leaf(len(line))
            names.append(leaf.join(line, code))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(names, pa.int64())], names=["leaf", "code", "template"])


def document() -> Column:
    """What tells documents apart, and their order: the doc_id, and the text if several rows have that doc_id."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def recurring_lines(docs: DataFrame, least_documents: int = 2) -> DataFrame:
    """``doc`` (see ``document``) and ``lines``, the numbers (from 0) of its lines to drop.

    Lines of ``ENOUGH_WORDS`` words or more recur if ``least_documents`` hold them, shorter ones
    if twice as many do for each word that they lack.
    """
    fields = [StructField("line", ArrayType(IntegerType())), StructField("leaf", ArrayType(LongType())),
              StructField("code", ArrayType(LongType())), StructField("words", ArrayType(IntegerType()))]
    rows = docs.filter("doc_id is not null").select(document().alias("doc"), "text")
    lines = append_columns(rows, F.col("text"), fields, lambda: line_codes, ["doc"]).select(
        "doc", F.explode(F.arrays_zip("line", "leaf", "code", "words")).alias("at")).select("doc", "at.*")
    lines = stored(lines, "lines")
    # Leaves of a single document can't recur; leaves of a single line need no comparison.
    leaves = lines.groupBy("leaf", "code").agg(F.min(F.struct("doc", "line")).alias("at"), F.max("doc").alias("last"),
                                               F.count("*").alias("n"))
    leaf = Window.partitionBy("leaf")
    leaves = stored(leaves.withColumns({"first_doc": F.min("at.doc").over(leaf), "last_doc": F.max("last").over(leaf),
                                        "codes": F.count("*").over(leaf)}).filter("first_doc < last_doc"), "shared-lines")
    unlike = leaves.filter("codes > 1").select("leaf", "code", "n", F.col("at.doc").alias("doc"), F.col("at.line").alias("line"))
    text = F.element_at(F.split("text", "\n"), F.col("line") + 1)
    samples = rows.join(unlike, "doc").select("leaf", "code", text.alias("text"), "n").dropDuplicates(["leaf", "code"])
    grown = samples.repartition("leaf").sortWithinPartitions("leaf", F.desc("n"), "code").select("leaf", "code", "text").mapInArrow(
        _grow, "leaf long, code long, template long")
    templates = stored(leaves.filter("codes = 1").select("leaf", "code", F.col("code").alias("template")).unionAll(grown), "templates")
    held = lines.join(templates, ["leaf", "code"])
    first = held.groupBy("leaf", "template").agg(
        F.min("doc").alias("first"), F.count_distinct("doc").alias("n"), F.min("words").alias("least")).filter(
        F.col("n") >= least_documents * F.pow(F.lit(2), ENOUGH_WORDS - F.col("least"))).drop("n", "least")
    # As a table of its own, it joins without tying all lines of a frequent template to one task.
    first = stored(first, "recurring-templates")
    return held.join(first, ["leaf", "template"]).filter("doc > first").groupBy("doc").agg(F.collect_set("line").alias("lines"))


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any other columns) without recurring lines.

    Adds ``n_lines`` and ``n_dropped``. A null text stays null and has no lines; a document
    that loses all lines has an empty text. Rows that repeat a doc_id with the same text are one
    document, with another text they are another; rows without a doc_id keep all lines.
    """
    lines = F.split("text", "\n")
    dropped = recurring_lines(docs).select(F.col("doc").alias("__doc"), F.col("lines").alias("__lines"))
    kept = F.filter(lines, lambda _, i: ~F.array_contains("__lines", i))
    return docs.drop("n_lines", "n_dropped").join(dropped, document() == F.col("__doc"), "left").withColumns({
        "n_lines": F.coalesce(F.size(lines), F.lit(0)), "n_dropped": F.coalesce(F.size("__lines"), F.lit(0)),
        "text": F.when(F.col("__lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))}).drop("__doc", "__lines")


def deduplicated_lines(spark, tables: str) -> DataFrame:
    """Every document without the lines that earlier documents hold as well."""
    return drop_recurring_lines(documents(spark, tables)).select("doc_id", "n_lines", "n_dropped", "text")
