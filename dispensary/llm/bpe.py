"""Byte-level BPE encoding and decoding.

Merging pairs one by one takes time that grows with the square of a long
piece.  This encoder finds the same tokens in one walk: an Aho-Corasick
automaton gives the longest token that starts at each byte, and the walk takes
the longest token that may follow the one before it, going back where none
may.  Two tokens may be neighbours if no merge would ever have joined bytes
across their border; that depends on the two tokens alone and is remembered.
A sequence of tokens whose neighbours all pass is the one that merging gives.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.llm.words import values

# Pieces of text that are encoded separately.  White space is the Unicode property, as Python's \s has four more.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
NEVER = 1 << 40


def read_vocabulary(path: str) -> bytes:
    """The contents of a rank file: one token in base64 and its rank per line."""
    with open(path, "rb") as file:
        return file.read()


class Codec:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, vocabulary: bytes) -> None:
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in (line.split() for line in vocabulary.splitlines() if line.strip())}
        self.token_bytes = {rank: token for token, rank in self.ranks.items()}
        self.sizes = {rank: len(token) for rank, token in self.token_bytes.items()}
        self.shorter: dict[int, int] = {}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.shorter[rank] = next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1)
                                       if token[:n] in self.ranks), -1)
            # Tokens are stored backwards, so that matches ending at a byte are tokens starting there.
            self.automaton.add_word(token[::-1].decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.neighbours: dict[tuple[int, int], bool] = {}
        # For each token, what its first and last byte belong to, from the byte to the whole token.
        self.left_edge: dict[int, list[int]] = {}
        self.right_edge: dict[int, list[int]] = {}
        for rank in sorted(self.token_bytes):
            self._add_edges(rank)

    def _add_edges(self, rank: int) -> None:
        token = self.token_bytes[rank]
        self.left_edge[rank] = self.right_edge[rank] = [rank]
        for cut in range(1, len(token)):
            left, right = self.ranks.get(token[:cut], NEVER), self.ranks.get(token[cut:], NEVER)
            if left < rank and right < rank and self._unmerged(left, right, rank):
                self.left_edge[rank] = [*self.left_edge[left], rank]
                self.right_edge[rank] = [*self.right_edge[right], rank]
                return

    def _unmerged(self, left: int, right: int, below: int) -> bool:
        """Whether merges ranked under ``below`` leave the border between two tokens open."""
        before, after = self.right_edge[left], self.left_edge[right]
        i = j = 0
        while True:
            grown_left = before[i + 1] if i + 1 < len(before) else NEVER
            grown_right = after[j + 1] if j + 1 < len(after) else NEVER
            across = self.ranks.get(self.token_bytes[before[i]] + self.token_bytes[after[j]], NEVER)
            # Of equal ranks the leftmost merge comes first.
            if across < below and across < grown_left and across <= grown_right:
                return False
            if grown_left == grown_right == NEVER:
                return True
            if grown_left <= grown_right:
                i += 1
            else:
                j += 1

    def may_follow(self, left: int, right: int) -> bool:
        known = self.neighbours.get((left, right))
        if known is None:
            if len(self.neighbours) >= 1_000_000:
                self.neighbours.clear()
            known = self.neighbours[left, right] = self._unmerged(left, right, NEVER)
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens of one piece, as merging pairs by rank would give them."""
        if not piece:
            return []
        if piece in self.ranks:
            return [self.ranks[piece]]
        longest = [-1] * len(piece)
        last = len(piece) - 1
        for end, rank in self.automaton.iter(piece[::-1].decode("latin-1")):
            if longest[last - end] < 0:  # the first match reported for a byte is the longest
                longest[last - end] = rank
        tokens: list[int] = []
        sizes, shorter, neighbours = self.sizes, self.shorter, self.neighbours
        dead: set[int] = set()
        at, before, token = 0, -1, longest[0]
        while at <= last:
            while token >= 0:
                after = at + sizes[token]
                if after not in dead:
                    fits = True if before < 0 else neighbours.get((before, token))
                    if fits or fits is None and self.may_follow(before, token):
                        break
                token = shorter[token]
            if token >= 0:
                tokens.append(token)
                at, before = after, token
                token = longest[at] if at <= last else -1
            else:
                dead.add(at)
                token = tokens.pop()
                at -= sizes[token]
                before = tokens[-1] if tokens else -1
        return tokens


class _Pieces(dict):
    """Token ids of pieces as packed 32-bit integers, filled as pieces turn up.

    When it is full, its contents become the older half, from which pieces
    that turn up again come back.
    """

    def __init__(self, codec: Codec, most: int = 120_000) -> None:
        super().__init__()
        self.codec, self.most = codec, most
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            packed = array("i", self.codec.encode_piece(piece.encode("utf-8"))).tobytes()
        if len(piece) <= 64:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[piece] = packed
        return packed


@lru_cache(maxsize=2)
def _codec(vocabulary: bytes) -> Codec:
    return Codec(vocabulary)


@lru_cache(maxsize=2)
def _splitter(vocabulary: bytes, pattern: str):
    pieces = _Pieces(_codec(vocabulary))
    find = regex.compile(pattern).findall
    return lambda text: b"".join(map(pieces.__getitem__, find(text)))


@lru_cache(maxsize=2)
def _token_reader(vocabulary: bytes):
    """A function that gives the bytes of an array of ids, copied from one array of all tokens."""
    token_bytes = _codec(vocabulary).token_bytes
    sizes = np.zeros(max(token_bytes) + 1, dtype=np.int64)
    sizes[list(token_bytes)] = [len(token) for token in token_bytes.values()]
    begins = np.cumsum(sizes) - sizes
    everything = np.frombuffer(b"".join(token_bytes[rank] for rank in sorted(token_bytes)), dtype=np.uint8)

    def read(ids: np.ndarray) -> bytes:
        size = sizes[ids]
        if (size == 0).any():
            raise ValueError("a token id is not in the vocabulary")
        # Each byte's place in its token's bytes, and so in the array of all.
        shift = begins[ids] - (np.cumsum(size) - size)
        return everything[np.arange(size.sum()) + np.repeat(shift, size)].tobytes()

    return read


def encode_texts(texts: pa.Array, vocabulary: bytes, pattern: str = SPLIT_PATTERN) -> pa.Array:
    """Token ids of each text; a null text has none."""
    encode = _splitter(vocabulary, pattern)
    packed, ends = bytearray(), [0]
    for text in values(texts):
        if text:
            packed += encode(text)
        ends.append(len(packed) // 4)
    ids = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(packed)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)


def decode_ids(lists: pa.Array, vocabulary: bytes) -> pa.Array:
    """The bytes that each list of token ids stands for; none for a null list."""
    text_of = _token_reader(vocabulary)
    offsets = np.concatenate(([0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
    tokens = lists.flatten().to_numpy(zero_copy_only=False)
    decoded, ends = bytearray(), [0]
    for a, b in zip(offsets, offsets[1:]):
        decoded += text_of(tokens[a:b])
        ends.append(len(decoded))
    return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.array(ends, pa.int32()).buffers()[1],
                                                           pa.py_buffer(decoded)])


def encode(docs: DataFrame, vocabulary: bytes, text: str = "text", ids: str = "ids",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with the token ids of ``text`` in the column ``ids``.

    Whole texts are encoded, each match of ``pattern`` separately and without
    special tokens.  A null or empty text has no ids.  A column named like
    ``ids`` is replaced; all other columns and repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        return encode_texts(texts, shared.value, pattern)

    return docs.withColumn(ids, token_ids(F.col(text)))


def decode(docs: DataFrame, vocabulary: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the token ids stand for in the binary column ``decoded``.

    Null ids decode to no bytes.  An id outside the vocabulary is an error.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def token_text(lists: pa.Array) -> pa.Array:
        return decode_ids(lists, shared.value)

    return docs.withColumn(decoded, token_text(F.col(ids)))


def encode_and_decode(docs: DataFrame, vocabulary: bytes, text: str = "text", ids: str = "ids",
                      decoded: str = "decoded", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with what ``encode`` and then ``decode`` add, in one pass that holds the vocabulary once a task."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def both(texts: pa.Array) -> pa.Array:
        lists = encode_texts(texts, shared.value, pattern)
        return pa.StructArray.from_arrays([lists, decode_ids(lists, shared.value)], ["ids", "decoded"])

    columns = [F.col("doc")[c].alias(c) for c in docs.columns if c not in (ids, decoded)]
    coded = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("doc"), both.asNondeterministic()(F.col(text)).alias("both"))
    return coded.select(*columns, F.col("both.ids").alias(ids), F.col("both.decoded").alias(decoded))
