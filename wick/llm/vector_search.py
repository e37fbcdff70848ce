"""Exact top-k search by distributed histogram selection.

Blocks of queries meet blocks of vectors, and every score is computed. What
leaves a block is not scores but, per query, a short histogram of its best
ones. Their sum over all blocks locates the bin of the k-th best score; a
second pass at full resolution finds the score itself. A last pass keeps what
reaches it, ties by smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wick.session import staged
from wick.sources.tables import read_table

#: Vectors that one score matrix takes from either side.
BLOCK = 2048
#: Histogram bin widths as powers of two, coarse to exact.
BIN_BITS = (10, 0)

PACKED = "block int, dims int, ids binary, floors binary, vectors binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows of (block, id, floor, vector) into matrices of equal length."""
    for batch in batches:
        lists = batch.column("vector")
        ends = np.asarray(lists.offsets)
        flat = lists.values.to_numpy(zero_copy_only=False).astype(np.int64)
        dims = np.diff(ends)
        ids, blocks, floors = (batch.column(c).to_numpy(zero_copy_only=False)
                               for c in ("id", "block", "floor"))
        out = []
        for block, width in {*zip(blocks.tolist(), dims.tolist(), strict=True)}:
            rows = np.flatnonzero((blocks == block) & (dims == width))
            for at in range(0, len(rows), BLOCK):
                part = rows[at:at + BLOCK]
                matrix = flat[ends[part][:, None] + np.arange(width)]
                out.append((block, width, ids[part].astype("<i8").tobytes(),
                            floors[part].astype("<i8").tobytes(), matrix.astype("<i8").tobytes()))
        names = [c.split()[0] for c in PACKED.split(", ")]
        kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        columns = zip(*out, strict=True) if out else [[]] * len(names)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names)


def _scores(row) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, query ids, query floors and exact scores of one pair of blocks.

    Floating-point products are exact while all sums stay in the mantissa.
    A query's own row scores lowest.
    """
    ids, queries, floors = (np.frombuffer(b, "<i8") for b in (row.ids, row.query_ids, row.floors))
    a = np.frombuffer(row.vectors, "<i8").reshape(len(ids), -1)
    b = np.frombuffer(row.query_vectors, "<i8").reshape(len(queries), -1)
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    kind = np.float32 if bound < 2 ** 24 else np.float64 if bound < 2 ** 53 else np.int64
    scores = (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
    scores[ids[:, None] == queries] = np.iinfo(np.int64).min
    return ids, queries, floors, scores


def _histograms(k: int, bits: int):
    """Per query, the bins of a block's k best scores that reach its floor."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                _, queries, floors, scores = _scores(row)
                n = min(k, len(scores))
                best = np.partition(scores, len(scores) - n, axis=0)[len(scores) - n:]
                used = (best >= floors) & (best != np.iinfo(np.int64).min)
                found = pd.DataFrame({"query_id": np.broadcast_to(queries, best.shape)[used],
                                      "bin": best[used] >> bits})
                yield found.groupby(["query_id", "bin"], as_index=False).size().rename(
                    columns={"size": "n"})
    return count


def _survivors(k: int):
    """Per query, a block's best k of the vectors whose score reaches its floor."""
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, queries, floors, scores = _scores(row)
                own = np.iinfo(np.int64).min
                at, query = np.nonzero((scores >= floors) & (scores != own))
                found = pd.DataFrame({"query_id": queries[query], "vec_id": ids[at],
                                      "score": scores[at, query]})
                found = found.sort_values(["query_id", "score", "vec_id"],
                                          ascending=[True, False, True])
                yield found[found.groupby("query_id").cumcount() < k]
    return keep


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best vectors of each query by integer inner product.

    Both tables hold ``id`` and an integer array ``vector``. Returns query_id,
    rank, vec_id and score; ties go to the smaller id, and a query with fewer
    candidates gets all. Vectors meet queries of their own length only. Rows
    with a query's own id are no candidates for it; an id queried twice is
    answered once, for its smaller vector.
    """
    n = queries.count()
    blocks = max(1, -(-n // BLOCK))
    asked = staged(queries.groupBy("id").agg(F.min("vector").alias("vector")), "queries")
    lowest = F.lit(np.iinfo(np.int64).min).cast("long")
    packed = vectors.select(F.lit(0).alias("block"), "id", lowest.alias("floor"), "vector") \
        .mapInArrow(_pack, PACKED)
    packed = staged(packed.select("dims", "ids", "vectors"), "vectors")

    def paired(floors: DataFrame | None) -> DataFrame:
        """Every block of vectors beside every block of queries."""
        floor = lowest if floors is None else F.coalesce("floor", lowest)
        rows = asked if floors is None else asked.join(floors, "id", "left")
        side = (rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                            "id", floor.alias("floor"), "vector")
                .repartition(blocks, "block").mapInArrow(_pack, PACKED)
                .select("block", "dims", F.col("ids").alias("query_ids"), "floors",
                        F.col("vectors").alias("query_vectors")))
        return packed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))) \
            .join(side, ["block", "dims"])

    floors = None
    for bits in BIN_BITS:
        bins = (paired(floors).mapInPandas(_histograms(k, bits), "query_id long, bin long, n long")
                .groupBy("query_id", "bin").agg(F.sum("n").alias("n")))
        better = (Window.partitionBy("query_id").orderBy(F.col("bin").desc())
                  .rowsBetween(Window.unboundedPreceding, -1))
        reached = bins.withColumn("better", F.coalesce(F.sum("n").over(better), F.lit(0)))
        floors = staged(reached.where(F.col("better") < k).groupBy(F.col("query_id").alias("id"))
                        .agg(F.shiftleft(F.min("bin"), bits).alias("floor")), "floors")
    found = paired(floors).mapInPandas(_survivors(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def quantised(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null if any is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable & (F.size(vector) > 0),
                  F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest_report(spark: SparkSession, data_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The best vectors for each embedding whose id is divisible by ``every``."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), quantised(F.col("embedding")).alias("vector")) \
        .where(F.col("vector").isNotNull())
    return top_k(vectors, vectors.where(F.col("id") % every == 0), k)
