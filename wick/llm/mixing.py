"""Mixing sources to target weights at exact word budgets.

Every document gets a hash-random key. Within its source the keys are sorted
and word counts summed by range, so each document learns how many words come
before it without any source passing through one task. A source is then cut at
its exact budget, whole epochs repeated first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wick.llm.text import WORD, words
from wick.session import staged
from wick.sources.tables import read_table

#: Key bits by which one level of ranges splits the one above: 256 ranges.
LEVEL_BITS = 8


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
            max_epochs: float = 2.0) -> DataFrame:
    """Word target of every source, from rows of ``source`` and ``source_size``.

    Sources, by code point and null last, take ``weights`` in turn and divide
    ``share`` times all words by weight. No target exceeds ``max_epochs`` times
    its source; what is above goes to the others by weight until none is above.
    The windows see one row per source, never documents.
    """
    every = Window.partitionBy()
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), nth % len(weights))
    cap = F.col("source_size") * F.lit(float(max_epochs))
    ranked = sizes.select("source", "source_size", weight.alias("weight"), cap.alias("cap"))
    # Sources reach their caps in this order as the words per weight rise.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = F.sum("source_size").over(every) * F.lit(float(share))
    rate = (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    rated = ranked.select("*", F.row_number().over(order).alias("nth"), rate.alias("rate"))
    settled = F.when(F.col("rate") * F.col("weight") <= F.col("cap"), F.col("rate"))
    final = F.min_by(settled, F.when(settled.isNotNull(), F.col("nth"))).over(every)
    return rated.select("source", "source_size", F.coalesce(
        F.least("cap", final * F.col("weight")), F.col("cap")).alias("target"))


def words_before(rows: DataFrame, group: str, key: str, size: str, levels: int) -> DataFrame:
    """``rows`` plus ``before``: the sum of ``size`` over smaller keys of its group.

    ``key`` is a uniform 64-bit hash. Its leading bits split each group into
    256 ranges per level, and each level's sums are offset by the level above,
    so no window holds more than 256 sums or the rows of one smallest range.
    Equal keys are ordered by size.
    """
    def leading(level: int) -> Column:
        return F.shiftrightunsigned(F.col(key), 64 - LEVEL_BITS * level)

    offsets = None
    for level in range(1, levels + 1):
        parent = F.shiftright("range", LEVEL_BITS)
        sums = rows.groupBy(group, leading(level).alias("range")).agg(F.sum(size).alias("sum"))
        earlier = (Window.partitionBy(group, parent).orderBy("range")
                   .rowsBetween(Window.unboundedPreceding, -1))
        sums = sums.select(group, "range", F.coalesce(F.sum("sum").over(earlier), F.lit(0))
                           .alias("offset"))
        if offsets is not None:
            above = offsets.select(F.col(group).alias("above_group"), F.col("range").alias("above"),
                                   F.col("offset").alias("above_offset"))
            sums = sums.join(above, F.col(group).eqNullSafe(F.col("above_group"))
                             & (parent == F.col("above"))).select(
                group, "range", (F.col("offset") + F.col("above_offset")).alias("offset"))
        offsets = sums
    within = (Window.partitionBy(group, leading(levels)).orderBy(key, size)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = rows.select("*", leading(levels).alias("own_range"),
                        F.coalesce(F.sum(size).over(within), F.lit(0)).alias("local"))
    offsets = offsets.withColumnRenamed(group, "offset_group")
    return local.join(offsets, F.col(group).eqNullSafe(F.col("offset_group"))
                      & (F.col("own_range") == F.col("range"))).select(
        *rows.columns, (F.col("local") + F.col("offset")).alias("before"))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", weights: tuple[float, ...] = (5, 2, 1),
             share: float = 1.5, max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """How many words the mix takes from each document.

    Returns id, source, ``size``, ``source_size``, ``target`` and ``taken``: size
    times the source's whole epochs, plus the document's part of the rest. Only
    the document at the cut is taken in part. Keys hash the id, size and
    ``seed``, so reruns agree. Texts without words take no part; repeated rows
    are separate documents.
    """
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size"))
    rows = staged(sized.withColumn("key", F.xxhash64("id", "size", F.lit(seed))), "mix")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"),
                                       F.count(F.lit(1)).alias("documents"))
    sizes = staged(sizes, "mix-sources")
    n = sizes.agg(F.sum("documents")).first()[0] or 0
    # Enough levels to leave a few hundred rows of all sources in a smallest range.
    levels = max(1, -(-max(1, (n // 200).bit_length()) // LEVEL_BITS))
    plan = targets(sizes, weights, share, max_epochs).withColumnRenamed("source", "target_source")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return (words_before(rows, "source", "key", "size", levels)
            .join(plan, F.col("source").eqNullSafe(F.col("target_source")))
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size",
                    "source_size", "target", (F.col("size") * epochs + part).cast("long").alias("taken")))


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words taken from every document of the corpus by the default mix."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return plan_mix(docs).select("doc_id", "size", "source_size", "target", "taken", "source")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", **options) -> DataFrame:
    """The mixed corpus: ``docs`` with each row repeated for every epoch it is in.

    A document cut by the budget keeps its first words, joined by single
    spaces. Rows are matched to the plan by id, source and size; rows equal in
    all three share what the plan gives them evenly, down to whole words.
    """
    plan = (plan_mix(docs, id_col, text_col, source_col, **options)
            .groupBy(F.col(id_col).alias("plan_id"), F.col(source_col).alias("plan_source"),
                     F.col("size").alias("plan_size"))
            .agg(F.floor(F.avg("taken")).alias("taken")).where("taken > 0"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    size = word_count(F.col(f"doc.{text_col}"))
    joined = rows.select("doc", size.alias("size")).join(
        plan, F.col(f"doc.{id_col}").eqNullSafe(F.col("plan_id"))
        & F.col(f"doc.{source_col}").eqNullSafe(F.col("plan_source"))
        & (F.col("size") == F.col("plan_size")))
    whole = F.floor(F.col("taken") / F.col("size")).cast("int")
    left = (F.col("taken") % F.col("size")).cast("int")
    copies = F.concat(F.array_repeat(F.lit(0), whole), F.when(left > 0, F.array(left))
                      .otherwise(F.array().cast("array<int>")))
    each = joined.select("doc", F.explode(copies).alias("first"))
    text = F.when(F.col("first") == 0, F.col(f"doc.{text_col}")).otherwise(
        F.array_join(F.slice(words(F.col(f"doc.{text_col}")), F.lit(1), F.col("first")), " "))
    return each.select(*[text.alias(c) if c == text_col else F.col(f"doc.{c}").alias(c)
                         for c in docs.columns])
