"""Byte-level byte-pair encoding by a finite-state transducer, and streaming decoding.

A sequence of tokens is the encoding of its bytes exactly if every two neighbours
are: their joined bytes must encode to those two tokens again. That is a local rule,
so encoding is a transducer that reads one byte at a time. Without determinisation it
guesses where tokens end. ``Transducer`` keeps the set of guesses that are still alive
as one state, builds states and transitions only as texts need them, and emits a token
as soon as all live guesses agree on it, which takes a look ahead of a few bytes.
"""

from __future__ import annotations

import base64
import bisect
import codecs
import gc
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from replaykit.llm.batches import append_columns, documents, shared_by_tasks

# How texts are cut before merges apply; no token crosses a cut.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
MOST_STATES = 220_000
MOST_PIECES = 900_000
NEVER = float("inf")


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


def merge_steps(piece: bytes, ranks: dict[bytes, int]) -> Iterator[tuple[int, list[bytes]]]:
    """Encode by definition: join the neighbours of lowest rank, leftmost first, until none
    joins. Gives the rank of each merge and the parts after it."""
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        rank, i = min((ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
        if rank == NEVER:
            return
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        yield rank, parts


class Transducer:
    """Encodes pieces of text, one byte after the other."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sorted = sorted(ranks)
        self.edges: dict[int, tuple[list, list]] = {}
        self._reset()

    def _reset(self) -> None:
        # A node: the last closed token (-1: none) and the bytes of the open one.
        self.nodes = {(-1, b""): 0}
        self.labels = [(-1, b"")]
        self.moves: dict[int, tuple[tuple[int, int], ...]] = {}
        # A state: its live guesses, each a node and the tokens closed but not emitted.
        start = ((0, ()),)
        self.numbers = {start: 0}
        self.guesses = [start]
        self.steps: dict[int, tuple[int, tuple[int, ...]]] = {}

    def _node(self, last: int, opened: bytes) -> int:
        number = self.nodes.setdefault((last, opened), len(self.labels))
        if number == len(self.labels):
            self.labels.append((last, opened))
        return number

    def _hopeful(self, last: int, opened: bytes) -> bool:
        """Whether some longer token that begins with ``opened`` may stand after ``last``."""
        place = bisect.bisect_right(self.sorted, opened)
        while place < len(self.sorted) and self.sorted[place].startswith(opened):
            if self._follows(last, self.ranks[self.sorted[place]]):
                return True
            place += 1
        return False

    def _move(self, node: int, byte: int) -> tuple[tuple[int, int], ...]:
        """Where a guess may go on: the token stays open (-1), or closes."""
        last, opened = self.labels[node]
        opened += bytes([byte])
        found = []
        if self._hopeful(last, opened):
            found.append((self._node(last, opened), -1))
        token = self.ranks.get(opened)
        if token is not None and self._follows(last, token):
            found.append((self._node(token, b""), token))
        self.moves[node << 8 | byte] = known = tuple(found)
        return known

    def _edges(self, token: int) -> tuple[list[tuple[bytes, float]], list[tuple[bytes, float]]]:
        """The parts that stand first and last while a token is merged from its bytes, each
        with the rank of the merge that ends it (the token itself: never)."""
        known = self.edges.get(token)
        if known is None:
            first, last = [], []
            piece = self.tokens[token]
            head, tail = piece[:1], piece[-1:]
            for rank, after in merge_steps(piece, self.ranks):
                if after[0] != head:
                    first.append((head, rank))
                    head = after[0]
                if after[-1] != tail:
                    last.append((tail, rank))
                    tail = after[-1]
            whole = head == piece
            known = self.edges[token] = ([*first, (head, NEVER)], [*last, (tail, NEVER)]) if whole else ([], [])
        return known

    def _follows(self, last: int, token: int) -> bool:
        """Whether ``token`` may stand after ``last`` (-1: at the start) in an encoding: no
        merge across their border may come before the merges that form the two."""
        right = self._edges(token)[0]
        if last < 0 or not right:
            return bool(right)
        left = self._edges(last)[1]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            across = self.ranks.get(a + b, NEVER)
            if across < a_ends and across <= b_ends:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        alive = []
        for node, waiting in self.guesses[state]:
            moves = self.moves.get(node << 8 | byte)
            for target, token in self._move(node, byte) if moves is None else moves:
                alive.append((target, waiting if token < 0 else (*waiting, token)))
        agreed: tuple[int, ...] = ()
        while (first := alive[0][1][:1]) and all(waiting[:1] == first for _, waiting in alive):
            agreed += first
            alive = [(node, waiting[1:]) for node, waiting in alive]
        target = tuple(alive)
        number = self.numbers.setdefault(target, len(self.guesses))
        if number == len(self.guesses):
            self.guesses.append(target)
        self.steps[state << 8 | byte] = found = (number, agreed)
        return found

    def encode(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(self.guesses) > MOST_STATES:
            self._reset()
        out: list[int] = []
        state = 0
        for byte in piece:
            found = self.steps.get(state << 8 | byte) or self._step(state, byte)
            state = found[0]
            if found[1]:
                out += found[1]
        for node, waiting in self.guesses[state]:
            if not self.labels[node][1]:
                out += waiting
                break
        return out


class Pieces(dict):
    """Packed tokens of pieces met before; further pieces are encoded on each meeting."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        packed = np.array(self.transducer.encode(piece.encode()), "<u4").tobytes()
        if len(self) < MOST_PIECES and len(piece) < 64:
            self[piece] = packed
        return packed


class StreamDecoder:
    """Turns tokens into text as they arrive; holds back bytes of an unfinished character."""

    def __init__(self, vocabulary: dict[int, bytes]):
        self.vocabulary = vocabulary
        self.characters = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, tokens: list[int], last: bool = False) -> str:
        return self.characters.decode(b"".join(map(self.vocabulary.__getitem__, tokens)), last)


def load_ranks(path: str | None = None) -> bytes:
    """The content of a rank file; by default the one in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def encode_texts(df: DataFrame, ranks_path: str | None = None, text: str = "text",
                 carry: list[str] | None = None, decode: bool = False) -> DataFrame:
    """Add ``token_ids`` (packed little-endian unsigned 32-bit integers) and ``n_tokens``.

    Every text is encoded whole; null and empty texts give no tokens. The rank file is
    read once by the caller and sent along with the tasks, so executors need no copy.
    With ``decode``, the tokens are decoded again in the same pass (see ``decode_tokens``).
    """
    content = load_ranks(ranks_path)

    def start():
        import regex

        find = regex.compile(SPLIT).findall
        known = shared_by_tasks(("pieces", content), lambda: Pieces(Transducer(read_ranks(content))))
        # States are many small tuples without cycles, which the collector would search again and again.
        gc.set_threshold(100_000, 50, 1_000)

        def work(texts: pa.Array) -> list[pa.Array]:
            pieces = known()
            packed = [b"".join(map(pieces.__getitem__, find(t))) if t else b"" for t in texts.to_pylist()]
            found = [pa.array(packed, pa.binary()), pa.array([len(p) // 4 for p in packed], pa.int64())]
            return [*found, decoded(packed, pieces.transducer.tokens)] if decode else found

        return work

    fields = [StructField("token_ids", BinaryType()), StructField("n_tokens", LongType())]
    return append_columns(df, F.col(text), fields + [StructField("decoded", BinaryType())] * decode, start, carry)


def decoded(packed: list[bytes | None], vocabulary: dict[int, bytes], chunk: int = 65_536) -> pa.Array:
    """The UTF-8 bytes of packed tokens, decoded in chunks."""
    texts = []
    for tokens in packed:
        ids, stream = np.frombuffer(tokens or b"", "<u4"), StreamDecoder(vocabulary)
        parts = [stream.feed(ids[i:i + chunk].tolist(), i + chunk >= len(ids)) for i in range(0, len(ids), chunk)]
        texts.append("".join(parts).encode())
    return pa.array(texts, pa.binary())


def decode_tokens(df: DataFrame, ranks_path: str | None = None, tokens: str = "token_ids",
                  carry: list[str] | None = None) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes of the text that packed ``tokens`` stand for (null: none).

    Bytes that are no character, as cut token sequences may give, become the replacement character.
    """
    content = load_ranks(ranks_path)

    def start():
        vocabulary = {rank: token for token, rank in read_ranks(content).items()}
        return lambda packed: [decoded(packed.to_pylist(), vocabulary)]

    return append_columns(df, F.col(tokens), [StructField("decoded", BinaryType())], start, carry)


def token_digests(spark, tables: str) -> DataFrame:
    """Tokenise every document and decode it again; digests of tokens and decoded text."""
    return encode_texts(documents(spark, tables), carry=["doc_id"], decode=True).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
