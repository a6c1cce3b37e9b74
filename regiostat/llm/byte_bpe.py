"""Byte-level BPE: encoding by the longest tokens that can stand together, and streaming decoding.

A text is split into pieces by a pattern, and each piece is encoded alone. Merges need not
be replayed on it: a sequence of tokens is what merging yields exactly if every two
neighbours would stay apart when merged alone. Every beginning of a piece has one such
sequence, so an encoder that takes the longest token that fits, and steps back where none
does, tries each place of a piece once. A piece of any length takes linear time.

Token ids are packed as little-endian unsigned 32-bit integers. A null text counts as an
empty one and has no ids.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

#: How texts are split for this family of rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Entries that the tables of pieces and neighbours keep before they start anew.
TABLE_SIZE = 1 << 18

#: Characters of a text, and ids of a document, that are handled at once.
CHARS_AT_ONCE = 1 << 20
IDS_AT_ONCE = 1 << 16

NEVER = 1 << 62


def pack(ids: list[int] | tuple[int, ...]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """The tokens of a rank file's content, each with its id."""
    lines = (line.split() for line in rank_file.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Merges:
    """Which tokens can stand next to each other, by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.longest: dict[bytes, int] = {}  # of the tokens that begin with these two bytes
        for token in ranks:
            self.longest[token[:2]] = max(len(token), self.longest.get(token[:2], 0))
        self._halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self._follows: dict[tuple[bytes | None, bytes], bool] = {}
        self._edges: tuple[dict, dict] = {}, {}

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge yields this one; None if merging never yields it."""
        if token not in self._halves:
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == NEVER:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self._halves[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self._halves[token]

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The tokens that once stood at this side of a token, with the rank that ended each."""
        known = self._edges[side].get(token)
        if known is None:
            known, end, part = [], NEVER, token
            while len(part) > 1:
                known.append((part, end))
                end, part = self.ranks[part], self.halves(part)[side]
            known.append((part, end))
            self._edges[side][token] = known
        return known

    def follows(self, left: bytes | None, right: bytes) -> bool:
        """Whether merging the bytes of both yields these two tokens; without a left one, whether it yields the right."""
        if len(right) > 1 and self.halves(right) is None:
            return False
        ranks, starts = self.ranks, self._edge(right, 0)
        for a, left_end in self._edge(left, 1) if left else ():
            for b, right_end in starts:
                rank = ranks.get(a + b)
                if rank is not None and rank < left_end and rank <= right_end:
                    return False
        return True

    def encode(self, piece: bytes) -> bytes:
        """The packed ids of the tokens that merging yields."""
        ranks, longest, follows = self.ranks, self.longest, self._follows
        start, size, last = 0, len(piece), None
        tokens: list[bytes | None] = []  # those before the last
        closed: set[int] = set()  # places from which the rest can't be read
        while start < size:
            end = min(start + longest.get(piece[start : start + 2], 1), size)
            while end > start:
                token = piece[start:end]
                if token in ranks and end not in closed:
                    fits = follows.get((last, token))
                    if fits is None:
                        if len(follows) >= TABLE_SIZE:
                            follows.clear()
                        fits = follows[last, token] = self.follows(last, token)
                    if fits:
                        break
                end -= 1
            if end > start:
                tokens.append(last)
                start, last = end, token
            else:
                closed.add(start)
                start -= len(last)
                last = tokens.pop()
        return pack([ranks[token] for token in [*tokens[1:], last]])


class Encoder(dict):
    """Packed ids of each piece of text met so far; a missing one is encoded."""

    def __init__(self, rank_file: bytes) -> None:
        super().__init__()
        self.ranks = read_ranks(rank_file)
        self.merges = Merges(self.ranks)
        self.pattern = regex.compile(PATTERN)

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.ranks.get(data)
        ids = self.merges.encode(data) if whole is None else pack([whole])
        if len(self) >= TABLE_SIZE:
            self.clear()
        if len(piece) < 64:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's packed ids."""
        return b"".join([ids for part in _parts(text) for ids in map(self.__getitem__, self.pattern.findall(part))])


class Decoder:
    """The bytes of every token, by id."""

    def __init__(self, rank_file: bytes) -> None:
        ranks = read_ranks(rank_file)
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def decode(self, ids: bytes) -> Iterator[str]:
        """The text of packed ids, bit by bit.

        A character whose bytes lie in several tokens is held back until it is whole.
        Bytes that are no UTF-8 become U+FFFD.
        """
        utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        numbers = np.frombuffer(ids, dtype="<u4")
        for start in range(0, len(numbers), IDS_AT_ONCE):
            part = numbers[start : start + IDS_AT_ONCE].tolist()
            yield utf8.decode(b"".join(map(self.tokens.__getitem__, part)))
        yield utf8.decode(b"", final=True)


def _parts(text: str) -> Iterator[str]:
    """Long texts in parts, cut before white space, where no piece goes across."""
    start = 0
    while len(text) - start > CHARS_AT_ONCE:
        space = regex.compile(r"(?<=\S)\s").search(text, start + CHARS_AT_ONCE)
        if not space:
            break
        yield text[start : space.start()]
        start = space.start()
    yield text[start:]


@lru_cache(maxsize=2)
def encoder(rank_file: bytes) -> Encoder:
    """The encoder of a rank file's content; a worker keeps it for its next tasks."""
    return Encoder(rank_file)


@lru_cache(maxsize=2)
def decoder(rank_file: bytes) -> Decoder:
    """The decoder of a rank file's content."""
    return Decoder(rank_file)


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The content of a vocabulary file on the driver's machine, for all executors.

    Without a path it is byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR. Such files have a
    fixed size of about a megabyte.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(text: Column, vocabulary: Broadcast) -> Column:
    """Packed token ids (binary) of a text column."""

    @arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(vocabulary.value)
        for batch in batches:
            yield pa.array((own.encode(t.as_py() or "") for t in batch), pa.binary())

    return encoded(text)


def decode(ids: Column, vocabulary: Broadcast) -> Column:
    """The text of a column of packed token ids."""

    @arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = decoder(vocabulary.value)
        for batch in batches:
            yield pa.array(("".join(own.decode(i.as_py() or b"")) for i in batch), pa.string())

    return decoded(ids)


def round_trip(text: Column, vocabulary: Broadcast) -> Column:
    """Packed token ids of a text column, and the text that they decode to: a struct of ids and text.

    Both are made by the same workers, which takes half the memory of `decode` over `encode`.
    """

    @arrow_udf("ids binary, text string")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        there, back = encoder(vocabulary.value), decoder(vocabulary.value)
        for batch in batches:
            ids = pa.array((there.encode(t.as_py() or "") for t in batch), pa.binary())
            texts = pa.array(("".join(back.decode(i.as_py())) for i in ids), pa.string())
            yield pa.StructArray.from_arrays([ids, texts], ["ids", "text"])

    return coded(text)
