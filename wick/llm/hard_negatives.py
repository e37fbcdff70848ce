"""Hard negatives through a forest of packed R-trees.

Vectors are sorted and cut into tiles coordinate by coordinate (sort-tile-
recursive packing), and each tile becomes a tree of minimum bounding boxes. A
box bounds every coordinate, so it also bounds the inner product of a query with
all vectors inside. Blocks of queries search a tile best box first. A box is
left out for the queries whose score window it misses, and for those whose k-th
best score it can't reach. Queries carry their best scores from tree to tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wick.session import staged

#: Vectors in a leaf, boxes below a box, and vectors in a tree.
LEAF, FANOUT, TILE = 32, 8, 2048
#: Queries searched together, and trees searched by one group of rows.
BLOCK, GROVE = 1024, 64
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max

PACKED = "width int, ids binary, labels binary, vectors binary"
ASKED = "block int, width int, anchors binary, positives binary, labels binary, lows binary, " \
        "highs binary, vectors binary"
FOUND = "anchor_id long, positive_id long, vec_id long, score long"


def tile_order(vectors: np.ndarray, rows: np.ndarray, axis: int = 0) -> np.ndarray:
    """``rows`` so ordered that every :data:`LEAF` of them lie close together.

    They are sorted by one coordinate and cut into slabs, and each slab by the
    next coordinate. The number of slabs suits the coordinates left to sort by.
    """
    leaves = -(-len(rows) // LEAF)
    if leaves < 2 or axis == vectors.shape[1]:
        return rows
    rows = rows[np.argsort(vectors[rows, axis], kind="stable")]
    depth = min(vectors.shape[1] - axis, max(1, leaves.bit_length() - 1))
    slab = -(-leaves // max(2, round(leaves ** (1 / depth)))) * LEAF
    return np.concatenate([tile_order(vectors, rows[at:at + slab], axis + 1)
                           for at in range(0, len(rows), slab)])


def _matrices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Width, row numbers and matrix of the vectors of each length."""
    lists = batch.column(column)
    ends = np.asarray(lists.offsets)
    flat, widths = lists.values.to_numpy(zero_copy_only=False).astype("<i8"), np.diff(ends)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        yield width, rows, flat[ends[rows][:, None] + np.arange(width)]


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [c.split() for c in schema.split(", ")]
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)],
        [name for name, _ in fields])


def _longs(batch: pa.RecordBatch, column: str, rows: np.ndarray) -> bytes:
    return batch.column(column).to_numpy(zero_copy_only=False)[rows].astype("<i8").tobytes()


def _pack_tiles(tile: int):
    """Trees of at most ``tile`` of the vectors that arrive together."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for width, rows, matrix in _matrices(batch, "vector"):
                order = tile_order(matrix, np.arange(len(rows)))
                for at in range(0, len(order), tile):
                    part = order[at:at + tile]
                    out.append((width, _longs(batch, "id", rows[part]),
                                _longs(batch, "label", rows[part]), matrix[part].tobytes()))
            yield _table(out, PACKED)
    return pack


def _pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out, blocks = [], batch.column("block").to_numpy()
        for width, rows, matrix in _matrices(batch, "vector"):
            for block in np.unique(blocks[rows]).tolist():
                own = np.flatnonzero(blocks[rows] == block)
                for at in range(0, len(own), BLOCK):
                    part = own[at:at + BLOCK]
                    out.append((block, width, *(_longs(batch, c, rows[part]) for c in (
                        "anchor_id", "positive_id", "label", "low", "high")), matrix[part].tobytes()))
        yield _table(out, ASKED)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices.

    Floating-point products are exact while all sums stay in the mantissa.
    """
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    kind = np.float64 if bound < 2 ** 53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def box_levels(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Least and greatest coordinates of the boxes of each level, leaves first."""
    levels, low, high, step = [], vectors, vectors, LEAF
    while not levels or len(low) > 1:
        starts = np.arange(0, len(low), step)
        low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
        levels.append((low, high))
        step = FANOUT
    return levels


class Queries:
    """A block of queries with the best scores that each has met so far."""

    def __init__(self, row, k: int, same_label: bool) -> None:
        self.anchors, self.positives, self.labels, self.lows, self.highs = (
            np.frombuffer(getattr(row, c), "<i8")
            for c in ("anchors", "positives", "query_labels", "lows", "highs"))
        self.vectors = np.frombuffer(row.query_vectors, "<i8").reshape(len(self.anchors), -1)
        self.best = np.full((len(self.anchors), k), LOWEST)
        self.same_label = same_label

    def search(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> pd.DataFrame:
        """Per query, the best k of one tree that may be among its best of all trees."""
        positive, negative = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        bounds = [(products(positive, low) + products(negative, high),
                   products(positive, high) + products(negative, low))
                  for low, high in box_levels(vectors)]
        queue, hits = [(0, len(bounds) - 1, 0)], []
        while queue:
            _, level, box = heappop(queue)
            least, most = (b[:, box] for b in bounds[level])
            live = np.flatnonzero((most >= np.maximum(self.lows, self.best.min(axis=1)))
                                  & (least <= self.highs))
            if not len(live):
                continue
            if level:
                below = bounds[level - 1][1][live, box * FANOUT:(box + 1) * FANOUT].max(axis=0)
                for n, most in enumerate(below.tolist()):
                    heappush(queue, (-most, level - 1, box * FANOUT + n))
                continue
            leaf = slice(box * LEAF, (box + 1) * LEAF)
            scores = products(self.vectors[live], vectors[leaf])
            fits = ((labels[leaf] == self.labels[live, None]) == self.same_label) \
                & (ids[leaf] != self.anchors[live, None]) & (scores >= self.lows[live, None]) \
                & (scores <= self.highs[live, None]) & (scores >= self.best[live].min(axis=1)[:, None])
            query, at = np.nonzero(fits)
            hits.append((live[query], ids[leaf][at], scores[query, at]))
            met = np.hstack([self.best[live], np.where(fits, scores, LOWEST)])
            k = self.best.shape[1]
            self.best[live] = np.partition(met, met.shape[1] - k, axis=1)[:, -k:]
        none = np.empty(0, np.int64)
        query, found, scores = map(np.concatenate, zip((none, none, none), *hits, strict=True))
        rows = pd.DataFrame({"query": query, "vec_id": found, "score": scores})
        rows = rows[scores >= self.best.min(axis=1)[query]]
        rows = rows.sort_values(["query", "score", "vec_id"], ascending=[True, False, True])
        rows = rows[rows.groupby("query").cumcount() < self.best.shape[1]]
        return pd.DataFrame({"anchor_id": self.anchors[rows["query"]],
                             "positive_id": self.positives[rows["query"]],
                             "vec_id": rows["vec_id"], "score": rows["score"]})


def _search(k: int, same_label: bool):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries, name = None, None
        for batch in batches:
            for row in batch.itertuples():
                # Rows of one block of queries follow each other.
                if name != (row.part, row.anchors, row.positives):
                    name = row.part, row.anchors, row.positives
                    queries = Queries(row, k, same_label)
                ids, labels = (np.frombuffer(b, "<i8") for b in (row.ids, row.labels))
                yield queries.search(ids, labels, np.frombuffer(row.vectors, "<i8").reshape(len(ids), -1))
    return search


def plant(vectors: DataFrame, tile: int = TILE) -> DataFrame:
    """Pack ``vectors`` (id, label, vector) into trees, one row each, and write them."""
    groups = max(1, -(-vectors.count() // (4 * tile)))
    first = [F.get("vector", F.lit(i)) for i in (0, 1)]
    return staged(vectors.repartitionByRange(groups, *first, "id")
                  .mapInArrow(_pack_tiles(tile), PACKED), "trees")


def best_in_window(trees: DataFrame, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best vectors of each query with scores from ``low`` to ``high``.

    ``queries`` holds anchor_id, positive_id, label, vector, low and high; only
    vectors with the query's label are searched, or only those without it. The
    anchor itself never counts, and ties go to the smaller id.
    """
    blocks = max(1, -(-queries.count() // BLOCK))
    parts = max(1, -(-trees.count() // GROVE))
    block = F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int")
    asked = (queries.withColumn("block", block).repartition(blocks, "block")
             .mapInArrow(_pack_queries, ASKED)
             .withColumnsRenamed({"labels": "query_labels", "vectors": "query_vectors"})
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    part = F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int")
    pairs = (trees.withColumn("part", part)
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .join(asked, ["block", "part", "width"])
             .sortWithinPartitions("block", "part", "anchors", "positives"))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("score").desc(), "vec_id")
    return (pairs.mapInPandas(_search(k, same_label), FOUND)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, tile: int = TILE) -> DataFrame:
    """Vectors of other labels that score nearly as high as an anchor's own kind.

    Both tables hold ``id``, ``label`` and an integer array ``vector``. An anchor's positives are its best vectors of the same label.
    For each of them the ``negatives`` best vectors of other labels follow whose
    score is ``low`` to ``high`` per cent of the positive's. Rows with a null
    take no part, and of rows with one id only the least does. Fewer rows come
    back where fewer exist. A tree holds up to ``tile`` vectors.
    """
    def usable(rows: DataFrame) -> DataFrame:
        row = F.struct(F.col("label").cast("long").alias("label"), "vector")
        known = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
        return rows.where(known).groupBy("id").agg(F.min(row).alias("row")).select("id", "row.*")

    trees = plant(usable(vectors), tile)
    asked = staged(usable(anchors).withColumnRenamed("id", "anchor_id"), "anchors")
    everything = asked.select("*", F.col("anchor_id").alias("positive_id"),
                              F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high"))
    own = staged(best_in_window(trees, everything, positives, same_label=True).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
        "positives")
    windows = own.join(asked, "anchor_id").select(
        "anchor_id", "positive_id", "label", "vector",
        F.ceil(F.col("positive_score") * low / 100).alias("low"),
        F.floor(F.col("positive_score") * high / 100).alias("high"))
    found = best_in_window(trees, windows, negatives, same_label=False)
    return found.join(own, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
