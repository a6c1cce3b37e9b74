"""Packing token streams into fixed-length training sequences.

Documents keep their order. Where sequences are cut is chosen by dynamic programming over
the boundaries of documents and sentences: it minimises the padding plus a penalty for
every document that a cut divides. The best earlier cut for each boundary comes from a
queue kept in order of cost, so that the work grows with the number of boundaries alone.

Each partition of the input is packed by one task, in blocks of bounded size, and nothing
is shuffled. Every token lies in exactly one piece. An empty document has no piece; an
empty table gives no sequences. Repeated rows are packed one after the other.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from regiostat.llm.byte_bpe import PATTERN, read_ranks

SEQUENCE = 2048

#: Costs in padding tokens: of a cut between sentences, of one within a sentence, and of
#: every sequence, which keeps short ones rare.
SENTENCE_CUT = 4
HARD_CUT = 48
NEW_SEQUENCE = 32

#: Longest stretch without a place to cut; longer sentences get places within.
LONGEST_STRETCH = 128

#: Tokens that are packed at once.
BLOCK = 1 << 19

END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=2)
def _tokenizer(rank_file: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """A tokenizer, and for each id whether its token ends a sentence or a line."""
    ranks = read_ranks(rank_file)
    ends = np.zeros(len(ranks) + 1, dtype=bool)
    for token, number in ranks.items():
        ends[number] = token.endswith((b".", b"!", b"?", b"\n"))
    special = {END_OF_TEXT: len(ranks)}
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special), ends


def tokenize(text: Column, vocabulary: Broadcast, end_id: int) -> Column:
    """Token ids of a text by a rank file, then end_id, as packed 32-bit integers.

    Where a text has the string END_OF_TEXT, it gets that token's id.
    """

    @arrow_udf(BinaryType())
    def tokenized(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own, _ = _tokenizer(vocabulary.value)
        for batch in batches:
            yield pa.array((np.array([*own.encode(t.as_py() or "", allowed_special="all"), end_id], dtype="<u4")
                            .tobytes() for t in batch), pa.binary())

    return tokenized(text)


def best_cuts(places: list[int], penalties: list[int], length: int = SEQUENCE) -> list[int]:
    """Where to end sequences: some of the places, the last included.

    places are the numbers of tokens before each possible cut, in order; neighbours are at
    most length apart, and the first is at most length. A sequence is padded to length
    unless its tokens are a power of two.
    """
    at = {0: 0}
    position, best, previous = [0], [0], [0]
    queue: deque[int] = deque([0])
    powers = [1 << k for k in range(length.bit_length()) if 1 << k <= length]
    for i, (place, penalty) in enumerate(zip(places, penalties), 1):
        while position[queue[0]] < place - length:
            queue.popleft()
        start = queue[0]
        cost = best[start] + length - (place - position[start])
        for power in powers:
            other = at.get(place - power)
            if other is not None and best[other] < cost:
                start, cost = other, best[other]
        cost += penalty + NEW_SEQUENCE
        position.append(place)
        best.append(cost)
        previous.append(start)
        at[place] = i
        while queue and best[queue[-1]] + position[queue[-1]] >= cost + place:
            queue.pop()
        queue.append(i)
    cuts, i = [], len(places)
    while i:
        cuts.append(position[i])
        i = previous[i]
    return cuts[::-1]


def _places(ids: np.ndarray, edges: np.ndarray, ends: np.ndarray) -> tuple[list[int], list[int]]:
    """Possible cuts of a block of documents that end at edges, and the penalty of each."""
    penalty = np.full(len(ids) + 1, -1, dtype=np.int64)
    known = ids < len(ends)
    penalty[1:][known & ends[np.where(known, ids, 0)]] = SENTENCE_CUT
    penalty[edges] = 0
    set_places = np.flatnonzero(penalty[1:] >= 0) + 1
    gaps = np.diff(set_places, prepend=0)
    for end, gap in zip(set_places[gaps > LONGEST_STRETCH], gaps[gaps > LONGEST_STRETCH]):
        penalty[end - gap + LONGEST_STRETCH : end : LONGEST_STRETCH] = HARD_CUT
    places = np.flatnonzero(penalty[1:] >= 0) + 1
    return places.tolist(), penalty[places].tolist()


def _packer(vocabulary: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, ends = _tokenizer(vocabulary.value)
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple[dict, int, int, np.ndarray]] = []  # key, start, tokens of the document, ids
        size = 0

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            """Pack what waits; all but the last sequence, which the next documents may fill."""
            nonlocal waiting, size, sequence
            edges = np.cumsum([len(w[3]) for w in waiting])
            ids = np.concatenate([w[3] for w in waiting])
            cuts = best_cuts(*_places(ids, edges, ends))
            rows, begin, k = [], 0, 0
            for cut in cuts if last else cuts[:-1]:
                at = begin
                while at < cut:
                    key, start, total, own = waiting[k]
                    first = edges[k] - len(own)
                    end = min(cut, edges[k])
                    rows.append((key, start + at - first, own[at - first : end - first].tobytes(),
                                 total, sequence, at - begin))
                    at = end
                    k += at == edges[k]
                begin, sequence = cut, sequence + 1
            if begin == edges[-1]:
                waiting = []
            else:
                key, start, total, own = waiting[k]
                used = begin - (edges[k] - len(own))
                waiting = [(key, start + used, total, own[used:]), *waiting[k + 1 :]]
            size = sum(len(w[3]) for w in waiting)
            names = ("key", "start", "ids", "doc_tokens", "sequence_id", "offset")
            types = (keys, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            for i in range(0, len(rows), 4096):
                columns = zip(*rows[i : i + 4096])
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            keys = batch.column("key").type
            for key, ids in zip(batch.column("key"), batch.column("ids")):
                own = np.frombuffer(ids.as_py() or b"", dtype="<u4")
                for start in range(0, len(own), BLOCK):
                    part = own[start : start + BLOCK]
                    waiting.append((key.as_py(), start, len(own), part))
                    size += len(part)
                    if size >= BLOCK:
                        yield from flush(last=False)
        if waiting:
            yield from flush(last=True)

    return packed


def pack_documents(docs: DataFrame, vocabulary: Broadcast, key: str = "doc_id", text: str = "text",
                   end_id: int = 1) -> DataFrame:
    """The pieces of all documents, each with its place in a sequence.

    Returns the key; start, the number of the document's ids before the piece; ids, packed
    as little-endian unsigned 32-bit integers; doc_tokens, the ids of the whole document,
    the closing one included; sequence_id; and offset, the piece's place there.
    """
    tokens = docs.select(F.col(key).alias("key"), tokenize(F.col(text), vocabulary, end_id).alias("ids"))
    kind = tokens.schema["key"].dataType.simpleString()
    pieces = tokens.mapInArrow(_packer(vocabulary), f"key {kind}, start long, ids binary, doc_tokens long, "
                                                    "sequence_id long, offset long")
    return pieces.withColumnRenamed("key", key)
