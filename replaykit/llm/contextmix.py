"""Score texts by a model that predicts their bits from several contexts.

A text is read as lower-case words, each followed by a blank, and an end. Every byte is
coded as eight bits. For each bit, five contexts (the bytes before it in the word: none, one,
two, three and all) look up how often it was 0 or 1 in the corpus. A gate, chosen by how much the
longest contexts have seen, selects the weights by which these predictions are added in the
logistic domain, and the mixed probability is then refined by the rate that was really
observed near it.

A word's bits depend on its own bytes only. So the corpus is counted once as a vocabulary,
which is spread over the cluster in alphabetical blocks and grows with the input. Words that
begin alike stand together, so a block holds the counts of its own whole beginnings; only
those that go on in another block are sent to all tasks, with the counts of the short contexts.
Weights, refinement and the trust in a word's own frequency are fitted to all learned words,
by sums that the tasks take over their blocks. Within a document the model adapts: words that
it has held so far become likelier, which also settles its language.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaykit.llm.batches import Words, documents, held_out, mix, powers, slices
from replaykit.llm.order import stored

# Slots of the count tables of the short contexts, as powers of two.
TABLES = (8, 18, 20, 21)
STARTS = np.concatenate([[0], np.cumsum([1 << b for b in TABLES])])
CONTEXTS = len(TABLES) + 1
PIECES = 16
PIECE = -(-int(STARTS[-1]) // PIECES)
GATES = 12
CHUNK_WORDS = 1_200_000
BLOCK_BYTES = 600_000
END = b"\n"
# Steps towards the weights of least coding cost.
STEPS = 3
# The weight of a document's own words so far: REPEATS at most, half of it after SETTLED words.
REPEATS, SETTLED = 0.2, 20
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BYTE = np.uint64(255)


class Block:
    """The distinct pairs of a beginning and its next byte in the words of a block.

    ``keys`` are the sorted pairs (the byte is the lowest), ``own`` how often they occur in the
    block and ``pairs`` the pair of each byte of the words, ``owner`` its word."""

    def __init__(self, words: list[bytes], n: np.ndarray):
        spelled = [w if w == END else w + b" " for w in words]
        sizes = np.array([len(w) for w in spelled])
        data = np.frombuffer(b"".join(spelled), np.uint8).astype(np.uint64)
        self.owner = np.repeat(np.arange(len(words)), sizes)
        self.starts = np.cumsum(sizes) - sizes
        starts = np.repeat(self.starts, sizes)
        place = np.arange(len(data)) - starts
        up, down = (powers(f, len(data) + 1) for f in (_FACTOR, _INVERSE))
        sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * up[:-1]))
        whole = mix((sums[:-1] - sums[starts]) * down[starts] + place.astype(np.uint64))
        self.keys, first, self.pairs = np.unique((whole & ~_BYTE) | data, return_index=True, return_inverse=True)
        self.own = np.bincount(self.pairs, n[self.owner], len(self.keys))
        short = [np.zeros(len(first), np.uint64)]
        for back in (1, 2, 3):
            last = np.where(place[first] >= back, data[np.maximum(first - back, 0)] + np.uint64(1), np.uint64(0))
            short.append((short[-1] << np.uint64(9)) + last)
        self.short = [mix(context) for context in short[1:]]

    def borders(self) -> np.ndarray:
        """The pairs of all beginnings of the first and the last word, which other blocks may hold as well."""
        ends = np.concatenate([self.pairs[:self.starts[1] if len(self.starts) > 1 else None], self.pairs[self.starts[-1]:]])
        return np.flatnonzero(np.isin(self.keys & ~_BYTE, self.keys[ends] & ~_BYTE))

    def bits(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each of the eight bits of the pairs' bytes: the slots of the short contexts, and its value."""
        data = self.keys & _BYTE
        for k in range(8):
            node = np.uint64(1 << k) | (data >> np.uint64(8 - k))
            slots = [node.astype(np.int64)]
            for context, bits, start in zip(self.short, TABLES[1:], STARTS[1:-1], strict=True):
                slots.append((((context ^ node) * np.uint64(_FACTOR)) >> np.uint64(64 - bits)).astype(np.int64) + start)
            yield np.array(slots), ((data >> np.uint64(7 - k)) & np.uint64(1)).astype(np.int64)

    def whole_counts(self, shared: np.ndarray, totals: np.ndarray) -> Iterator[np.ndarray]:
        """How often each pair's beginning occurs, alone and then with one to eight bits of the next byte.
        ``shared`` are the sorted pairs that go on in other blocks, ``totals`` how often they occur in all."""
        begins = self.keys & ~_BYTE
        place = np.minimum(np.searchsorted(begins, shared & ~_BYTE), len(begins) - 1)
        here = begins[place] == shared & ~_BYTE
        shared, totals = shared[here], totals[here]
        place = np.searchsorted(self.keys, shared)
        elsewhere = self.keys[np.minimum(place, len(begins) - 1)] != shared
        keys, n = (np.insert(own, place[elsewhere], more[elsewhere]) for own, more in ((self.keys, shared), (self.own, totals)))
        n[np.searchsorted(keys, shared)] = totals
        held = np.insert(np.ones(len(begins), bool), place[elsewhere], False) if elsewhere.any() else slice(None)
        differ, sums = keys[1:] ^ keys[:-1], np.append(0, np.cumsum(n))
        for k in range(9):
            bounds = np.concatenate([[0], np.flatnonzero(differ >= np.uint64(1 << (8 - k))) + 1, [len(keys)]])
            yield np.repeat(np.diff(sums[bounds]), np.diff(bounds))[held]


def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block of neighbouring words (``word``, ``n``)."""
    words, n, size = [], [], 0
    pack = lambda: pa.RecordBatch.from_pydict({"word": pa.array([words], pa.list_(pa.binary())), "n": pa.array([n], pa.list_(pa.int64()))})
    for batch in batches:
        for word, count in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words.append(word)
            n.append(count)
            size += len(word) + 1
            if size >= BLOCK_BYTES:
                yield pack()
                words, n, size = [], [], 0
    if words:
        yield pack()


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray, Block]]:
    for batch in batches:
        for i in range(batch.num_rows):
            words, n = batch.column(0)[i].as_py(), np.asarray(batch.column(1)[i].values, dtype=float)
            yield words, n, Block(words, n)


def find_borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each beginning that may go on in another block: its pairs and how often they occur."""
    for _, _, block in read_blocks(batches):
        at = block.borders()
        begins, starts = np.unique(block.keys[at] & ~_BYTE, return_index=True)
        offsets = pa.array(np.append(starts, len(at)), pa.int32())
        yield pa.RecordBatch.from_arrays([
            pa.array(begins.view(np.int64)), pa.ListArray.from_arrays(offsets, pa.array(block.keys[at].view(np.int64))),
            pa.ListArray.from_arrays(offsets, pa.array(block.own[at].astype(np.int64)))], names=["beginning", "pair", "n"])


def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the bits of all words by slot; gives compressed pieces of the table."""
    table = np.zeros((2, PIECES * PIECE))
    flat, width = table.reshape(-1), PIECES * PIECE
    for _, _, block in read_blocks(batches):
        for slots, bit in block.bits():
            for row in slots:
                np.add.at(flat, bit * width + row, block.own)
    for i in range(PIECES):
        piece = np.ascontiguousarray(table[:, i * PIECE:(i + 1) * PIECE])
        if piece.any():
            yield pa.RecordBatch.from_pydict({"piece": pa.array([i], pa.int32()), "counts": [zlib.compress(piece.tobytes(), 1)]})


def add_pieces(pieces: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(zlib.decompress(c)) for c in pieces["counts"])
    return pd.DataFrame({"piece": pieces["piece"].iloc[:1], "counts": [zlib.compress(total.tobytes(), 1)]})


def add_logs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """log10 of the sum of two numbers given by their log10, which may be far below the smallest float."""
    return np.logaddexp(a * np.log(10), b * np.log(10)) / np.log(10)


def trust_in_frequency(odds: np.ndarray, n: np.ndarray) -> float:
    """How far to trust a word's own frequency against its bits. ``n`` learned tokens are that much
    likelier (``odds``, a natural logarithm) by the former, without the sight that is scored."""
    whole = 0.5 if n.any() else 0.0
    for _ in range(200 if n.any() else 0):
        part = whole * np.exp(odds)
        whole = min(float((n * part / (part + 1 - whole)).sum() / n.sum()), 1 - 1e-6)
    return whole


class Mixer:
    """Combines the predictions of all contexts. ``table`` has the counts of the short contexts (slots x bit),
    ``shared`` and ``totals`` those of whole beginnings that several blocks hold."""

    def __init__(self, table: np.ndarray, shared: np.ndarray, totals: np.ndarray):
        self.table, self.shared, self.totals = table, shared, totals
        self.weights = np.full((GATES, CONTEXTS), 1 / CONTEXTS)
        self.refined = np.tile(1 / (1 + np.exp(-np.linspace(-12, 12, 49))), (GATES, 1))

    def inputs(self, block: Block, without: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each bit of the pairs: predictions of the bit as it is, in the logistic domain, gates, the mix and the bit.
        ``without`` takes one sight of the bit out of the counts and leaves out pairs that were never learned."""
        kept = np.flatnonzero(block.own) if without and not block.own.all() else slice(None)
        masses, flat, weights = block.whole_counts(self.shared, self.totals), self.table.reshape(-1), self.weights.astype(np.float32)
        mass = next(masses)[kept]
        for (slots, bit), longer in zip(block.bits(), masses, strict=True):
            bit, longer = bit[kept], longer[kept]
            at = slots[:, kept] * 2 + bit
            right, wrong = np.empty((2, CONTEXTS, len(bit)), np.float32)
            right[:-1], wrong[:-1], right[-1], wrong[-1] = flat[at], flat[at ^ 1], longer, mass - longer
            if without:
                right -= 1
            mass, seen = longer, right[-2:] + wrong[-2:]
            inputs = np.log((right + np.float32(0.02)) / (wrong + np.float32(0.02)))
            gate = np.minimum(np.log2(seen[1] + 1), 5).astype(np.int8) * 2 + (seen[0] > 30)
            mixed = sum(column[gate] * row for column, row in zip(weights.T, inputs, strict=True))
            yield inputs, gate, np.clip(mixed, -11.9, 11.9), bit

    def slopes(self, block: Block) -> np.ndarray:
        """Curvature and slope of the coding cost by the weights of each gate. Bits that are predicted
        wrongly count as curved by their squared error, which keeps steps short where a mix is too sure."""
        sums = np.zeros((GATES, CONTEXTS, CONTEXTS + 1))
        weight = block.own[block.own > 0].astype(np.float32)
        for inputs, gate, mixed, _ in self.inputs(block, without=True):
            error = 1 / (1 + np.exp(mixed))
            order = np.argsort(gate, kind="stable")
            bounds = np.searchsorted(gate[order], np.arange(GATES + 1))
            slope = weight * error
            inputs, slope, curve = inputs[:, order], slope[order], (slope * np.maximum(error, 1 - error))[order]
            for g, (start, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                x = inputs[:, start:end]
                sums[g, :, :-1] += (x * curve[start:end]) @ x.T
                sums[g, :, -1] += x @ slope[start:end]
        return sums

    def step(self, sums: np.ndarray) -> None:
        """Move the weights by the slopes that all tasks found; what was hardly seen stays near its start."""
        for g in range(GATES):
            pull = sums[g, :, -1] + 1 / CONTEXTS - self.weights[g]
            self.weights[g] += np.linalg.solve(sums[g, :, :-1] + np.eye(CONTEXTS), pull)

    def rates(self, block: Block) -> np.ndarray:
        """How often bits were 0 and 1 near each mixed prediction of a 1."""
        seen = np.zeros(2 * GATES * 49)
        weight = block.own[block.own > 0]
        for _, gate, mixed, bit in self.inputs(block, without=True):
            place = np.rint((np.where(bit == 1, mixed, -mixed) + 12) * 2).astype(np.int64)
            seen += np.bincount((bit * GATES + gate) * 49 + place, weight, len(seen))
        return seen.reshape(2, GATES, 49)

    def refine(self, seen: np.ndarray) -> None:
        self.refined = (seen[1] + self.refined * 20) / (seen.sum(axis=0) + 20)

    def spell(self, block: Block) -> np.ndarray:
        """The log10 probability of the bits of each word."""
        logs = np.zeros(len(block.keys))
        for _, gate, mixed, bit in self.inputs(block):
            place = (np.where(bit == 1, mixed, -mixed) + 12) * 2
            low = place.astype(np.int64)
            cell, high = gate.astype(np.int64) * 49 + low, place - low
            near = self.refined.reshape(-1)[cell] * (1 - high) + self.refined.reshape(-1)[cell + 1] * high
            p = (1 / (1 + np.exp(-mixed)) + np.where(bit == 1, near, 1 - near)) / 2
            logs += np.log10(np.clip(p, 1e-6, 1 - 1e-6))
        return np.bincount(block.owner, logs[block.pairs], len(block.starts))


def _chunk(number: int, ids: list, learned: list, parts: list[Words]) -> pa.RecordBatch:
    """One row: the documents of a chunk as numbers of its distinct words, and those words."""
    hashes = np.concatenate([np.append(np.zeros(0, np.uint64), w.hashes) for w in parts])
    sizes = np.concatenate([np.diff(w.bounds) for w in parts])
    names, first, numbers, n = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    order = np.argsort(-n, kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    lengths = np.concatenate([w.ends - w.starts + 1 for w in parts])
    read = np.bincount(np.repeat(np.arange(len(sizes)), sizes), lengths, len(sizes)).astype(np.int64) + 1
    offsets = np.cumsum([0, *[len(w.hashes) for w in parts]])
    part = np.searchsorted(offsets, first[order], "right") - 1
    data = [w.data.tobytes() for w in parts]
    spelled = [data[p][parts[p].starts[i]:parts[p].ends[i]] for p, i in zip(part.tolist(), (first[order] - offsets[part]).tolist(), strict=True)]
    learned = np.array(learned, bool)
    counts = np.bincount(rank[numbers], np.repeat(learned, sizes), len(order)).astype(np.int64)
    # Bytes of equal weight stand together, so that the rare high ones compress well.
    planes = np.ascontiguousarray(rank[numbers].view(np.uint8).reshape(-1, 4).T).tobytes()
    return pa.RecordBatch.from_pydict({
        "chunk": pa.array([number], pa.int64()), "ids": pa.array([ids], pa.list_(pa.int64())),
        "sizes": pa.array([sizes.tolist()], pa.list_(pa.int64())), "bytes": pa.array([read.tolist()], pa.list_(pa.int64())), "learned": pa.array([learned.tolist()], pa.list_(pa.bool_())),
        "numbers": pa.array([planes], pa.binary()), "word": pa.array([[*spelled, END]], pa.list_(pa.binary())),
        "n": pa.array([[*counts.tolist(), int(learned.sum())]], pa.list_(pa.int64()))})


def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, learned, parts, n = [], [], [], 0
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start, texts in slices(batch.column(2)):
            ids += batch.column(0).slice(start, len(texts)).to_pylist()
            learned += batch.column(1).slice(start, len(texts)).to_pylist()
            parts.append(Words(texts))
            n += len(parts[-1].hashes)
            if n >= CHUNK_WORDS:
                yield _chunk(number, ids, learned, parts)
                ids, learned, parts, n, number = [], [], [], 0, number + 1
    if ids:
        yield _chunk(number, ids, learned, parts)


def adapt(numbers: np.ndarray, sizes: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """The log10 probability of each document from those of its words (the last score is the end's),
    mixed with how often the document has held the word so far."""
    owner, starts = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
    keys = owner.astype(np.int64) * len(scores) + numbers
    order = np.argsort(keys, kind="stable")
    new = np.flatnonzero(np.diff(keys[order], prepend=-1))
    before = np.empty(len(keys), np.int64)
    before[order] = np.arange(len(keys)) - np.repeat(new, np.diff(np.append(new, len(keys))))
    place = np.arange(len(keys)) - np.repeat(starts, sizes)
    own = REPEATS * place / (place + SETTLED)
    with np.errstate(divide="ignore"):
        words = add_logs(np.log10(1 - own) + scores[numbers], np.log10(own * before / np.maximum(place, 1)))
    return np.bincount(owner, words, len(sizes)) + scores[-1] + np.log10(1 - REPEATS * sizes / (sizes + SETTLED))


def fit(blocks: DataFrame) -> Callable[[], Mixer]:
    """Learn how to spell from all words in ``blocks``. Gives a function that makes the model in a task."""
    context = blocks.sparkSession.sparkContext
    table = np.zeros((PIECES * PIECE, 2), np.float32)
    counted = blocks.mapInArrow(count_contexts, "piece int, counts binary")
    for piece, counts in counted.groupBy("piece").applyInPandas(add_pieces, "piece int, counts binary").collect():
        table[piece * PIECE:(piece + 1) * PIECE] = np.frombuffer(zlib.decompress(counts)).reshape(2, -1).T
    begun = blocks.mapInArrow(find_borders, "beginning long, pair array<long>, n array<long>")
    shared = begun.groupBy("beginning").agg(F.count("*").alias("blocks"), F.flatten(F.collect_list(F.arrays_zip("pair", "n"))).alias("at"))
    borders = shared.filter("blocks > 1").select(F.explode("at").alias("at")).groupBy("at.pair").agg(F.sum("at.n").alias("n")).toPandas()
    pairs = borders["pair"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(pairs)
    sent = context.broadcast((zlib.compress(table.tobytes(), 1), pairs[order], borders["n"].to_numpy(float)[order]))
    fitted = Mixer(*[np.zeros(0)] * 3)

    def model() -> Mixer:
        packed, shared, totals = sent.value
        mixer = Mixer(np.frombuffer(zlib.decompress(packed), np.float32).reshape(-1, 2), shared, totals)
        mixer.weights, mixer.refined = fitted.weights, fitted.refined
        return mixer

    def summed(sums: Callable[[Mixer, Block], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            mixer, found = model(), np.zeros(shape)
            for _, _, block in read_blocks(batches):
                found += sums(mixer, block)
            yield pa.RecordBatch.from_pydict({"sums": [found.tobytes()]})

        return sum((np.frombuffer(r["sums"]).reshape(shape) for r in blocks.mapInArrow(add, "sums binary").collect()), np.zeros(shape))

    for _ in range(STEPS):
        fitted.step(summed(Mixer.slopes, (GATES, CONTEXTS, CONTEXTS + 1)))
    fitted.refine(summed(Mixer.rates, (2, GATES, 49)))
    return model


def score_texts(df: DataFrame, learned: Column) -> DataFrame:
    """Score every whole text of ``df`` (``doc_id``, ``text``) by a model of those that are ``learned``.

    Gives ``doc_id, learned, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte``: tokens are the words
    and one end, ``n_known`` of them occur in learned texts, which hold ``train_tokens``. ``base_score`` is the log10
    probability by word frequency alone (half a count added), ``score`` that of the mixed contexts; ``bits_per_byte``
    spreads the latter over the bytes read. A null text is an empty one; with nothing learned the contexts know nothing.
    """
    given = df.select(F.col("doc_id").cast("long").alias("doc_id"), learned.alias("learned"), "text")
    chunks = stored(given.mapInArrow(read_chunks, "chunk long, ids array<long>, sizes array<long>, bytes array<long>, learned array<boolean>, "
                                     "numbers binary, word array<binary>, n array<long>"), "chunks")
    words = chunks.select("chunk", F.posexplode(F.arrays_zip("word", "n")).alias("number", "at")).select("chunk", "number", "at.*")
    counts = words.groupBy("word").agg(F.sum("n").alias("n"))
    blocks = stored(counts.repartitionByRange("word").sortWithinPartitions("word").mapInArrow(
        pack_blocks, "word array<binary>, n array<long>"), "vocabulary")
    total, distinct = blocks.select(F.explode("n").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    model = fit(blocks)

    def spell_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = model()
        for words, n, block in read_blocks(batches):
            yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.binary()), "n": pa.array(n.astype(np.int64)), "spelled": pa.array(mixer.spell(block))})

    scored = stored(blocks.mapInArrow(spell_words, "word binary, n long, spelled double"), "spelled-words")
    # Beyond 40 either way, one of the two probabilities doesn't matter.
    odds = F.when(F.col("n") > 1, F.ln((F.col("n") - 1) / max(1, total - 1)) - F.col("spelled") * math.log(10)).otherwise(-40)
    judged = scored.filter("n > 0").groupBy((F.round(F.greatest(F.lit(-40), F.least(F.lit(40), odds)) * 16) / 16).alias("odds")).agg(
        F.sum("n").alias("n")).toPandas()
    whole = trust_in_frequency(judged["odds"].to_numpy(float), judged["n"].to_numpy(float))
    answers = words.select("chunk", "number", "word").join(scored, "word").select(F.col("chunk").alias("of_chunk"), "number", "n", "spelled")

    def add_up(chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row, answers = chunk.iloc[0], answers.sort_values("number")
        numbers = np.ascontiguousarray(np.frombuffer(row["numbers"], np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
        n, sizes = answers["n"].to_numpy(), np.asarray(row["sizes"])
        owner = np.repeat(np.arange(len(sizes)), sizes)
        with np.errstate(divide="ignore"):
            scores = add_logs(np.log10(whole * n / max(1, total)), np.log10(1 - whole) + answers["spelled"].to_numpy())
        base = np.log10((n + 0.5) / (total + 0.5 * (distinct + 1)))
        add = lambda values: np.bincount(owner, values[numbers], len(sizes)) + values[-1]
        return pd.DataFrame({"doc_id": row["ids"], "learned": row["learned"], "n_tokens": sizes + 1,
                             "n_known": add((n > 0).astype(float)).astype(np.int64), "train_tokens": total,
                             "base_score": add(base), "score": (score := adapt(numbers, sizes, scores)),
                             "bits_per_byte": -score * np.log2(10) / np.asarray(row["bytes"])})

    return chunks.select("chunk", "ids", "sizes", "bytes", "learned", "numbers").groupBy("chunk").cogroup(answers.groupBy("of_chunk")).applyInPandas(
        add_up, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double")


def scored_documents(spark, tables: str) -> DataFrame:
    """Log probabilities of all documents by a model learned from four fifths of them."""
    return score_texts(documents(spark, tables), ~held_out(1)).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
