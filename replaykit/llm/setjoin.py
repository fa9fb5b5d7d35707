"""Link texts whose word shingles overlap, by prefix filters under several token orders.

A text is its set of shingles. If two sets overlap enough, then under any common order of
shingles their first few (a tenth, for 90 % overlap) must meet. Under the first order shared
shingles propose pairs; the others must agree before the whole sets are compared. All orders
put shingles that many texts hold last, so passages that recur everywhere propose nothing.

Equal sets count as one. Groups of many near copies would still propose every pair among
them. Therefore each text is first compared with only two of those that share its shingles,
then with the most central text of another component, until that gives no new link. Of the
pairs still in different components, only those are compared whose rarest shingles and
parity sketches leave room for the overlap that their sizes need.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField

from replaykit.llm.batches import Words, append_columns, documents, mix
from replaykit.llm.components import components
from replaykit.llm.order import stored

# So many shingles (8 bytes each) can go last in all orders: those that several texts hold,
# or the most frequent of them. Any order gives the same links; this one proposes few pairs.
MOST_COMMON = 4 << 20
# Up to this many ids (16 bytes each) are sent to all tasks; more are joined by a shuffle.
SENT_IDS = 1 << 20
SEEDS = (0x5851F42D4C957F2D, 0x14057B7EF767814F)
# Longs of 64 bits in a set's parity sketch; more bits tell more unlike sets apart unread.
SKETCH_LONGS = 8


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, hashed, ascending. A text of fewer words is one shingle."""
    words = Words(texts)
    codes = np.zeros(len(words.hashes), np.uint64)
    for i in range(width):
        codes[:max(0, len(codes) - i)] += mix(words.hashes[i:] + np.uint64(i))
    codes = mix(codes)
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if b - a >= width:
            yield np.unique(codes[a:b - width + 1])
        else:
            yield mix(words.hashes[a:b] + np.arange(b - a, dtype=np.uint64)).sum(keepdims=True, dtype=np.uint64)[:b - a]


def needed(size: int, percent: int) -> int:
    """The least overlap of a set of ``size`` with any set that it links to."""
    return -(-percent * size // 100)


def prefix(shingles: np.ndarray, percent: int, common: np.ndarray, seed: int = 0, extra: float = 1.0) -> np.ndarray:
    """The first shingles under the order of ``seed``, as many as must meet those of a linked set."""
    most = int((len(shingles) - needed(len(shingles), percent) + 1) * extra)
    if seed:
        shingles = shingles[np.argsort(mix(shingles ^ np.uint64(seed)), kind="stable")]
    if len(common):
        last = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles
        shingles = np.concatenate([shingles[~last][:most], shingles[last][:most]])
    return shingles[:most]


def set_id(shingles: np.ndarray) -> int:
    return int((mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))).astype(np.int64)) if len(shingles) else 0


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of some hundred slots, whether an odd number of shingles falls there. The
    sketches of two sets differ in at most as many bits as the sets differ in shingles."""
    slots = mix(shingles + np.uint64(1)) % np.uint64(64 * SKETCH_LONGS)
    odd = np.bincount(slots.astype(np.int64), minlength=64 * SKETCH_LONGS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def overlap_needed(size: Column, other: Column, percent: int) -> Column:
    return F.ceil((size + other) * percent / (100 + percent))


def alike(x: str, y: str, percent: int) -> Column:
    """Whether the sketches (``bits``) of two sets leave room for the overlap that they need."""
    differ = sum((F.bit_count(F.col(f"{x}.bits")[i].bitwiseXOR(F.col(f"{y}.bits")[i])) for i in range(SKETCH_LONGS)), F.lit(0))
    sizes = F.col(f"{x}.size"), F.col(f"{y}.size")
    return differ <= sizes[0] + sizes[1] - overlap_needed(*sizes, percent) * 2


def common_shingles(tokens: DataFrame) -> np.ndarray:
    """The shingles that occur more than once among ``tokens``, ascending; if they are more than
    ``MOST_COMMON``, only those above the count that fits."""
    repeated = stored(tokens.groupBy("token").count().filter("count > 1"), "repeated-shingles")
    counts = Window.orderBy(F.desc("count"))
    sizes = repeated.groupBy("count").agg(F.count("*").alias("n")).withColumn("sum", F.sum("n").over(counts))
    least = sizes.filter(F.col("sum") <= MOST_COMMON).agg(F.min("count")).first()[0]
    if least is None:
        return np.zeros(0, np.uint64)
    chosen = repeated.filter(F.col("count") >= least).select("token").toArrow().column("token").to_numpy()
    return np.sort(chosen.view(np.uint64))


def _signed(values: list[np.ndarray]) -> pa.Array:
    return pa.array([v.view(np.int64) for v in values], pa.list_(pa.int64()))


def _named(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``sets`` that ``pairs`` name; all of them if the ids are too many to send to all tasks."""
    if pairs.count() * 2 > SENT_IDS:
        return sets
    return sets.join(F.broadcast(pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()), "set", "left_semi")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b`` set ids) whose sets overlap enough."""
    pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    # Sizes and the prefixes under the other orders are small; whole sets travel only for pairs that pass them.
    small = _named(sets, pairs)
    sides = [small.select(F.col("set").alias(s), F.struct("size", "bits", "second", "third").alias(f"{s}_in")) for s in "ab"]
    close = (F.col("a_in.size") * 100 >= F.col("b_in.size") * percent) & (F.col("b_in.size") * 100 >= F.col("a_in.size") * percent)
    met = [F.arrays_overlap(f"a_in.{order}", f"b_in.{order}") for order in ("second", "third")]
    pairs = stored(pairs.join(sides[0], "a").join(sides[1], "b").filter(
        close & alike("a_in", "b_in", percent) & met[0] & met[1]).select("a", "b"), "close-pairs")
    named = _named(sets, pairs)
    whole = [named.select(F.col("set").alias(s), F.col("shingles").alias(f"{s}_set")) for s in "ab"]
    both = pairs.join(whole[0], "a").join(whole[1], "b").select("a", "b", "a_set", "b_set")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(common * 100 >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return both.mapInArrow(run, "a long, b long")


def _first_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles of ``sets`` that must meet those of a linked set, with their ``place``.

    Shingles are ordered anew by the number of these sets that hold them. What only one holds
    (``own`` many) comes first, so variants of one text with too many changes meet nowhere.
    """

    def exploded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = batch.column(1).to_pylist()
            rows = pa.array(np.repeat(np.arange(len(sets)), [len(s) // 8 for s in sets]))
            tokens = pa.array(np.frombuffer(b"".join(sets), np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), tokens], names=["set", "token"])

    rows = sets.select("set", "shingles").mapInArrow(exploded, "set long, token long")
    held = rows.withColumn("n", F.count("*").over(Window.partitionBy("token"))).filter("n > 1")
    one, size = Window.partitionBy("set"), F.col("size")
    placed = held.withColumns({"shared": F.count("*").over(one), "place": F.row_number().over(one.orderBy("n", "token"))})
    return placed.join(sets.select("set", "size", "bits"), "set").withColumn("own", size - F.col("shared")).withColumn(
        "place", F.col("place") + F.col("own")).filter(
        F.col("place") <= size - overlap_needed(size, F.ceil(size * percent / 100), percent) + 1).drop("n", "shared")


def _apart(firsts: DataFrame, roots: DataFrame) -> DataFrame:
    """The rows of ``firsts`` whose token sets of several components hold, with their ``root``."""
    token = Window.partitionBy("token")
    return firsts.join(roots, F.col("set") == F.col("node"), "left").withColumn("root", F.coalesce("root", "set")).drop("node").withColumns(
        {"low": F.min("root").over(token), "high": F.max("root").over(token)}).filter("low < high").drop("low", "high")


def _open_pairs(firsts: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of sets in different components that may still overlap enough: their
    first common shingle and their sketches leave room for the overlap that their sizes need."""
    steps = 4 / math.log(100 / percent) if percent < 100 else 1.0

    def last_place(size: Column, other: Column) -> Column:
        return size - overlap_needed(size, other, percent) + 1

    def size_class(size: Column) -> Column:
        return F.floor(F.log(size) * steps).cast("int")

    # The smaller set of a pair meets the larger one in its own class of sizes.
    size, place, least = F.col("size"), F.col("place"), F.ceil(F.col("size") * percent / 100)
    smaller = firsts.filter(place <= last_place(size, size)).withColumn("class", size_class(size))
    larger = firsts.withColumn("class", F.explode(F.sequence(size_class(least), size_class(size)))).filter(
        place <= last_place(size, F.greatest(least, F.floor(F.exp(F.col("class") / steps)) - 1)))
    x, y = F.col("x.size"), F.col("y.size")
    return smaller.alias("x").join(larger.alias("y"), ["token", "class"]).filter(
        (F.col("x.root") != F.col("y.root")) & (x <= y) & (F.col("x.place") <= last_place(x, y)) & (F.col("y.place") <= last_place(y, x))
        & alike("x", "y", percent)).select(F.col("x.set").alias("a"), F.col("y.set").alias("b"))


def near_duplicates(df: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``df`` (``doc_id``, ``text``).

    Texts link if they share at least ``percent`` of all their shingles of ``width`` words;
    component_id is the smallest doc_id that links lead to. Texts without words link with
    nothing. All links between unlike texts count; no group is cut.
    """
    spark, read = df.sparkSession, df.select("doc_id", "text")

    def counted(texts: pa.Array) -> list[pa.Array]:
        return [_signed([prefix(s, percent, np.zeros(0, np.uint64), extra=1.5) for s in shingle_sets(texts, width)])]

    firsts = append_columns(read, F.col("text"), [StructField("token", ArrayType(LongType()))], lambda: counted, [])
    common = common_shingles(firsts.select(F.explode("token").alias("token")))

    def marked(texts: pa.Array) -> list[pa.Array]:
        sets = list(shingle_sets(texts, width))
        # Sets below this size link only with equal ones.
        usable = [s if len(s) * (100 - percent) >= percent else s[:0] for s in sets]
        return [pa.array([len(s) for s in sets], pa.int64()), pa.array([set_id(s) for s in sets], pa.int64()),
                _signed([prefix(s, percent, common) if len(s) else s for s in usable])]

    docs = stored(append_columns(read, F.col("text"), [StructField("size", LongType()), StructField("set", LongType()),
                                                       StructField("tokens", ArrayType(LongType()))], lambda: marked, ["doc_id"]), "shingles")
    token = Window.partitionBy("token")
    shared = docs.select("set", F.size("tokens").alias("most"), F.explode("tokens").alias("token")).withColumns(
        {"low": F.min("set").over(token), "high": F.max("set").over(token)}).filter("low < high")
    shared = stored(shared.distinct(), "shared-shingles")

    chosen = docs.join(shared.select("set").distinct(), "set", "left_semi").groupBy("set").agg(F.min("doc_id").alias("doc_id"))
    chosen = stored(chosen, "chosen-texts")
    chosen = F.broadcast(chosen) if chosen.count() <= SENT_IDS else chosen

    def whole(texts: pa.Array) -> list[pa.Array]:
        sets = list(shingle_sets(texts, width))
        return [pa.array([len(s) for s in sets], pa.int64()),
                *[pa.array([(prefix(s, percent, common, seed) >> np.uint64(33)).astype(np.int32) for s in sets], pa.list_(pa.int32()))
                  for seed in SEEDS],
                _signed([sketch(s) for s in sets]),
                pa.array([s.tobytes() for s in sets], pa.binary())]

    sets = stored(append_columns(read.join(chosen, "doc_id"), F.col("text"), [
        StructField("size", LongType()), StructField("second", ArrayType(IntegerType())), StructField("third", ArrayType(IntegerType())),
        StructField("bits", ArrayType(LongType())), StructField("shingles", BinaryType())],
        lambda: whole, ["set"]), "shingle-sets")

    # The text that holds fewest shingles of its own is most likely the one that the others were made from.
    own = shared.groupBy("set").agg((F.max("most") - F.count("*")).alias("own"))
    hubs = shared.join(own, "set").withColumn("hub", F.min(F.struct("own", "set")).over(token)).groupBy(F.col("set").alias("a")).agg(
        F.min("hub").alias("hub"), F.min("low").alias("low")).select("a", F.explode(F.array("hub.set", "low")).alias("b")).filter("a <> b")
    links = stored(_linked(hubs, sets, percent), "links")
    roots = components(links)
    firsts = stored(_first_shingles(sets, percent), "first-shingles")
    # Variants whose original is missing gather around the one with fewest shingles of its own.
    while True:
        apart = stored(_apart(firsts, roots), "open-shingles")
        centres = apart.withColumn("hub", F.min(F.struct("own", "set", "root")).over(token)).filter("root <> hub.root").groupBy(
            F.col("set").alias("a")).agg(F.min("hub").alias("hub")).select("a", F.col("hub.set").alias("b"))
        found = stored(_linked(centres, sets, percent), "links")
        if found.isEmpty():
            break
        links = links.unionAll(found)
        roots = components(links)
    roots = components(links.unionAll(stored(_linked(_open_pairs(apart, percent), sets, percent), "links")))

    classes = docs.join(roots, F.col("set") == F.col("node"), "left").select(
        "doc_id", "size", F.when(F.col("size") > 0, F.coalesce("root", "set")).alias("root"))
    least = classes.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return classes.join(least, "root", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))


def linked_documents(spark, tables: str) -> DataFrame:
    """Components of documents that share 90 % of their three-word shingles."""
    return near_duplicates(documents(spark, tables), 3, 90)
