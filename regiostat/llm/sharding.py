"""Dividing a corpus into shards of nearly equal bytes that keep equal texts together.

Texts are ordered by a hash, which divides them into a fixed number of atomic
groups; equal texts share a group. The smallest capacity with which the groups,
in order, fit into the wanted number of shards is found by binary search, and
the order is cut there. Only the groups' sizes, a list of fixed length, reach
the driver.

A null text has no bytes. Repeated rows get slots of their own. With fewer
groups than shards some shards stay empty, and an empty table has no rows to
place. Columns of any name may stand beside the text.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Atomic groups. Each is numbered in so many parts, as one text may fill most of a group.
GROUPS = 1 << 14
PARTS = 64

#: Bytes that each row takes besides its text.
ROW_BYTES = 16


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity with which sizes, in order, fit into so many shards."""
    ends = list(accumulate(sizes))
    if not ends:
        return 0

    def fits(capacity: int) -> bool:
        filled = 0
        for _ in range(shards):
            at = bisect_right(ends, filled + capacity)
            if at == len(ends):
                return True
            filled = ends[at - 1] if at else 0
        return False

    low, high = max(max(sizes), -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if fits(middle):
            high = middle
        else:
            low = middle + 1
    return low


def cut(sizes: list[int], shards: int) -> list[int]:
    """For each shard but the last, how many of the ordered sizes lie in it or before it.

    No shard exceeds the smallest capacity. Where that leaves a choice, the cut is the one
    nearest to an even share of the whole.
    """
    ends = [0, *accumulate(sizes)]
    capacity, total = smallest_capacity(sizes, shards), ends[-1]
    latest = [len(sizes)]  # from the back: what follows still fits into the shards that follow
    for _ in range(shards - 1):
        latest.append(bisect_left(ends, ends[latest[-1]] - capacity))
    cuts, start = [], 0
    for k, least in zip(range(1, shards), reversed(latest[1:])):
        most = bisect_right(ends, ends[start] + capacity) - 1
        even = bisect_left(ends, total * k / shards)
        if even and total * k / shards - ends[even - 1] < ends[min(even, len(sizes))] - total * k / shards:
            even -= 1
        start = min(max(even, least, start), most)
        cuts.append(start)
    return cuts


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every row: its key, size and text_crc32 (bigint), shard (int), slot (bigint).

    Slots number the rows of a shard from 0 without gaps.
    """
    own = F.coalesce(text, F.lit(""))
    placed = docs.select(
        F.col(key), (F.octet_length(own) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(own).alias("text_crc32"),
        F.pmod(F.xxhash64(own), F.lit(GROUPS)).cast("int").alias("group"),
        F.pmod(F.xxhash64(F.col(key)), F.lit(PARTS)).cast("int").alias("part")).checkpoint()
    parts = placed.groupBy("group", "part").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"))
    groups = parts.groupBy("group").agg(F.sum("bytes").alias("bytes")).orderBy("group").collect()
    first = [groups[at]["group"] if at < len(groups) else GROUPS
             for at in cut([g["bytes"] for g in groups], shards)]
    starts = F.array(*[F.lit(g) for g in first]) if first else F.array().cast("array<int>")
    before = Window.partitionBy("shard").orderBy("group", "part")
    offsets = (parts.withColumn("shard", F.size(F.filter(starts, lambda g: g <= F.col("group"))))
               .select("group", "part", "shard", (F.sum("rows").over(before) - F.col("rows")).alias("offset")))
    order = Window.partitionBy("group", "part").orderBy(key, "text_crc32")
    return (placed.join(offsets, ["group", "part"])
            .select(key, "size", "text_crc32", "shard",
                    (F.col("offset") + F.row_number().over(order) - 1).alias("slot")))
