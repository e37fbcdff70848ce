"""Page planning: cutting ranges and runs into requests of at most 300 slots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wick.functions.grid import align_up, slot_count
from wick.schemas import PAGE_SLOTS


def plan_requests(ranges: DataFrame, page_slots: int = PAGE_SLOTS,
                  keys: tuple[str, ...] = ("job_id", "symbol", "granularity")) -> DataFrame:
    """Split closed ranges into page requests on the granularity grid.

    The first request starts at the first multiple of the granularity at or
    after ``start_time``; each next one ``page_slots`` slots later. A request
    ends at ``least(start + (page_slots - 1) * g, end_time)``, so requests of a
    range are disjoint, hold each of its slots once and never pass its end.
    Ranges without a slot give no rows. Output: ``keys``, start_time,
    end_time, slots.
    """
    g = F.col("granularity").cast("bigint")
    step = g * page_slots
    first = align_up(F.col("start_time"), g)
    aligned = (ranges.withColumn("_first", first)
               .filter(F.col("_first") <= F.col("end_time")))
    n = F.floor((F.col("end_time") - F.col("_first")) / step) + 1
    exploded = aligned.withColumn("_k", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                             (n - 1).cast("bigint"))))
    start = F.col("_first") + F.col("_k") * step
    planned = (exploded.withColumn("_s", start)
               .withColumn("_e", F.least(F.col("_s") + g * (page_slots - 1), F.col("end_time"))))
    return planned.select(
        *keys, F.col("_s").alias("start_time"), F.col("_e").alias("end_time"),
        slot_count("_s", "_e", g).cast("int").alias("slots"))


def plan_full_history(symbols: DataFrame, answers: DataFrame, start: int, as_of: int,
                      page_slots: int = PAGE_SLOTS) -> DataFrame:
    """Requests for the whole history of each symbol, from ``start`` to ``as_of``.

    ``answers`` are good daily pages with their candles in ``_rows``. Where they
    cover every midnight before a symbol's first candle, minute pages start at
    that candle (kind ``fetch``). Where they cover all midnights and hold no
    candle, nothing is left to ask. All other symbols get daily pages from
    ``start`` (kind ``probe``). Each window is answered once however often it
    was asked, and a symbol has one row per midnight at most.
    """
    day = 86400
    windows = answers.groupBy("symbol", "start_time", "end_time").agg(
        F.min(F.array_min(F.transform("_rows", lambda c: c[0].cast("bigint")))).alias("first"))
    begin = F.greatest(F.ceil(F.col("start_time") / day), F.lit(-(-start // day))) * day
    end = F.least(F.floor(F.col("end_time") / day), F.lit(as_of // day)) * day
    midnights = (windows.filter(begin <= end)
                 .select("symbol", F.explode(F.sequence(begin, end, F.lit(day).cast("bigint")))
                         .alias("midnight")).distinct())
    firsts = windows.groupBy("symbol").agg(F.min("first").alias("first"))
    before = F.coalesce(F.col("midnight") < F.col("first"), F.lit(True))
    known = (firsts.join(midnights, "symbol", "left").groupBy("symbol", "first")
             .agg(F.count_if(F.col("midnight").isNotNull() & before).alias("covered")))
    # Midnights from the start until before the first candle, or up to as_of.
    until = F.coalesce(F.col("first") - 1, F.lit(as_of))
    wanted = F.greatest(F.floor(until / day) - (-(-start // day)) + 1, F.lit(0))
    proven = F.coalesce(F.col("covered") >= wanted, F.lit(False))
    plan = (symbols.select("symbol").distinct().join(known, "symbol", "left")
            .filter(~(proven & F.col("first").isNull()))
            .select("symbol", F.when(proven, "fetch").otherwise("probe").alias("kind"),
                    F.when(proven, 60).otherwise(day).alias("granularity"),
                    F.when(proven, F.col("first")).otherwise(start).alias("first")))
    step = F.col("granularity").cast("bigint") * page_slots
    pages = plan.filter(F.col("first") <= as_of).select("symbol", "kind", "granularity", F.explode(
        F.sequence("first", F.lit(as_of).cast("bigint"), step)).alias("start_time"))
    last = F.col("start_time") + F.col("granularity").cast("bigint") * (page_slots - 1)
    return pages.withColumn("end_time", F.least(last, F.lit(as_of).cast("bigint")))
