"""Mining hard negatives: for pairs of like vectors, unlike ones that score almost as high.

A row's score is its inner product with an anchor. An anchor's positives are its best rows of
the same label. For each of them, negatives are the best rows of other labels whose score
lies within a window below the positive's.

All vectors are sorted into tiles by ranges, and each task packs its rows into R-trees by
sort-tile-recursive order. A node's bounding box gives an interval of inner products for any
anchor. The search takes boxes in order of the best possible score, and leaves out those that lie
outside all windows or strictly below the worst row that would be returned. As equal scores are
ordered by key, a box that could tie is still read. So nothing is missed.

Anchors are searched in blocks of bounded size, each against all rows. Components are whole
numbers, and scores exact. Rows with a null key or label, or a vector that is null or has null or
non-finite components, take no part. Of rows with the same key one takes part, that with the
smallest label and vector. An anchor without positives, or without rows in a window, has no
result. All vectors must have the same length. Other columns are ignored.
"""

from __future__ import annotations

import heapq
import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiostat.llm.row_numbers import shared_folder
from regiostat.llm.vectors import is_finite, matrix, whole

#: A component x counts as floor(SCALE * x).
SCALE = 256

POSITIVES = 5
NEGATIVES = 3

#: Least and greatest score of a negative, in percent of the positive's.
WINDOW = (50, 95)

#: Rows in a leaf, nodes below another, and rows in a tree.
LEAF = 256
FANOUT = 8
TREE_ROWS = 1 << 16

#: Anchors that are searched at once, on average; they are dealt to blocks by hash.
ANCHORS_AT_ONCE = 8192

FOUND = "anchor_id bigint, slot int, id bigint, score bigint"


def tiled(values: np.ndarray) -> np.ndarray:
    """An order of the rows in which each LEAF neighbours lie close together."""
    def tile(rows: np.ndarray, axes: list[int]) -> list[np.ndarray]:
        leaves = math.ceil(len(rows) / LEAF)
        if leaves <= 1 or not axes:
            return [rows]
        slabs = math.ceil(leaves ** (1 / len(axes)))
        size = math.ceil(leaves / slabs) * LEAF
        rows = rows[np.argsort(values[rows, axes[0]], kind="stable")]
        return [part for at in range(0, len(rows), size) for part in tile(rows[at : at + size], axes[1:])]

    wanted = max(1, math.ceil(math.log2(max(2, len(values) / LEAF))))
    axes = np.argsort(-values.var(0), kind="stable")[:wanted].tolist()
    return np.concatenate(tile(np.arange(len(values)), axes))


class Tree:
    """A packed R-tree. levels holds the least and greatest components of each node, leaves first."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray) -> None:
        order = tiled(values)
        self.ids, self.labels, self.values = ids[order], labels[order], values[order]
        low = high = self.values
        self.levels, size = [], LEAF
        while True:
            at = np.arange(0, len(low), size)
            low, high, size = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), FANOUT
            self.levels.append((low, high))
            if len(low) == 1:
                break

    def search(self, anchor: np.ndarray, best: Best, allowed: Callable[[slice], np.ndarray]) -> None:
        """Offer to best all rows that are allowed and may belong there."""
        up, down = np.maximum(anchor, 0), np.minimum(anchor, 0)
        top = len(self.levels)
        queue = [(-np.inf, top, 0)]
        while queue:
            below_zero, level, node = heapq.heappop(queue)
            if -below_zero < best.bound:
                return
            if level == 0:
                rows = slice(node * LEAF, (node + 1) * LEAF)
                best.offer(self.values[rows] @ anchor, self.ids[rows], allowed(rows))
                continue
            below = slice(0, None) if level == top else slice(node * FANOUT, (node + 1) * FANOUT)
            low, high = (side[below] for side in self.levels[level - 1])
            least, most = low @ up + high @ down, high @ up + low @ down
            for child in np.flatnonzero(best.wants(least, most)).tolist():
                heapq.heappush(queue, (-most[child], level - 1, below.start + child))


class Best:
    """The best rows in each of an anchor's windows of scores."""

    def __init__(self, windows: np.ndarray, size: int) -> None:
        self.low, self.high = windows[:, 0].copy(), windows[:, 1]
        self.size, self.rows = size, [[] for _ in windows]
        self.bound = self.low.min(initial=np.inf)

    def wants(self, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Whether scores from least to most could change a window's rows."""
        return ((most[:, None] >= self.low) & (least[:, None] <= self.high)).any(1)

    def offer(self, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        inside = (scores >= self.low[:, None]) & (scores <= self.high[:, None]) & allowed
        for k in np.flatnonzero(inside.any(1)):
            at = np.flatnonzero(inside[k])
            if len(at) > self.size:
                at = at[np.lexsort((ids[at], -scores[at]))[: self.size]]
            self.rows[k] = sorted([*self.rows[k], *zip((-scores[at]).tolist(), ids[at].tolist())])[: self.size]
            if len(self.rows[k]) == self.size:
                self.low[k] = max(self.low[k], -self.rows[k][-1][0])
        self.bound = self.low.min()


def _searcher(sought: Broadcast, size: int, same: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best rows of a partition for each anchor and window: anchor_id, slot, id and score."""

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Tree]:
        waiting, count = [], 0
        for batch in batches:
            for start in range(0, len(batch), TREE_ROWS):
                waiting.append(batch.slice(start, TREE_ROWS))
                count += len(waiting[-1])
                if count >= TREE_ROWS:
                    yield grown(waiting)
                    waiting, count = [], 0
        if count:
            yield grown(waiting)

    def grown(batches: list[pa.RecordBatch]) -> Tree:
        rows = pa.Table.from_batches(batches).combine_chunks()
        return Tree(rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["values"].combine_chunks()))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, values, windows = sought.value
        best = [Best(w, size) for w in windows]
        for tree in trees(batches):
            for own, label, anchor, found in zip(ids, labels, values, best):
                def allowed(rows: slice) -> np.ndarray:
                    like = tree.labels[rows] == label
                    return like & (tree.ids[rows] != own) if same else ~like

                if len(found.low):
                    tree.search(anchor, found, allowed)
        rows = [(own, k, key, -score) for own, found in zip(ids.tolist(), best)
                for k, kept in enumerate(found.rows) for score, key in kept]
        columns = zip(*rows) if rows else ([],) * 4
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.float64()))],
                              ["anchor_id", "slot", "id", "score"]).cast(pa.schema([
                                  ("anchor_id", pa.int64()), ("slot", pa.int32()), ("id", pa.int64()), ("score", pa.int64())]))

    return searched


def _best(rows: DataFrame, sought: tuple, size: int, same: bool) -> DataFrame:
    """Over all partitions, the best rows of each anchor and window, with their rank from 1."""
    known = rows.sparkSession.sparkContext.broadcast(sought)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return (rows.mapInArrow(_searcher(known, size, same), FOUND)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size))


def tiles(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """The rows that take part (id, label, values), those of a partition close together."""
    rows = (vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & is_finite(F.col(vector)))
            .select(F.col(key).cast("long").alias("id"), F.struct(
                F.col(label).cast("long").alias("label"), whole(F.col(vector), SCALE).alias("values")).alias("row"))
            .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(parts, F.get("values", F.lit(0)), "id").checkpoint()


def window(score: int) -> tuple[float, float]:
    """Least and greatest score of a negative for a positive's score; below zero there is none."""
    low, high = -(-WINDOW[0] * score // 100), WINDOW[1] * score // 100
    return (low, high) if low <= high else (math.inf, math.inf)


def mine(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding",
         label: str = "label") -> DataFrame:
    """The negatives of every anchor and positive.

    is_anchor is a condition on the column id, the key. Returns anchor_id, positive_id, rank
    (from 1), negative_id, positive_score and negative_score. Key and label are whole numbers.
    """
    spark = vectors.sparkSession
    rows = tiles(vectors, key, vector, label)
    anchors = rows.where(is_anchor)
    blocks = math.ceil(anchors.count() / ANCHORS_AT_ONCE)
    folder = f"{shared_folder(spark)}/negatives-{uuid.uuid4().hex}"
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toArrow().combine_chunks()
        ids, labels, values = own["id"].to_numpy(), own["label"].to_numpy(), matrix(own["values"].combine_chunks())
        everything = [np.array([[-np.inf, np.inf]])] * len(ids)
        positives = _best(rows, (ids, labels, values, everything), POSITIVES, same=True).checkpoint()
        scores: dict[int, list[int]] = {}
        for row in positives.orderBy("anchor_id", "rank").collect():  # POSITIVES for each anchor of the block
            scores.setdefault(row["anchor_id"], []).append(row["score"])
        windows = [np.array([window(s) for s in scores.get(i, [])], dtype=np.float64).reshape(-1, 2) for i in ids.tolist()]
        negatives = _best(rows, (ids, labels, values, windows), NEGATIVES, same=False)
        pairs = positives.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"),
                                 F.col("score").alias("positive_score"))
        (negatives.join(pairs, ["anchor_id", "slot"])
         .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score"))
         .write.mode("append").parquet(folder))
    schema = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, "
              "negative_score bigint")
    return spark.read.schema(schema).parquet(folder) if blocks else spark.createDataFrame([], schema)
