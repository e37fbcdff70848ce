"""Consecutive times and slot runs, computed without whole-series windows.

A series (one symbol at one granularity) can hold a large share of all
candles. Consecutive pairs are therefore found in two levels: inside fixed
time bins (at most ``BIN_SLOTS`` grid slots each, so a bounded number of
rows per window partition), then across bins from one summary row per
non-empty bin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Grid slots per bin: one day of one-minute candles.
BIN_SLOTS = 1440


def consecutive_pairs(df: DataFrame, group_cols: list[str], time_col: str = "time",
                      granularity_col: str = "granularity") -> DataFrame:
    """Every pair of consecutive distinct times per group: columns group, t1, t2.

    ``df`` must hold distinct times per group. Bins are ``BIN_SLOTS`` times
    the group's granularity wide.
    """
    g = F.col(granularity_col).cast("bigint")
    binned = df.select(*group_cols, F.col(granularity_col), F.col(time_col).alias("t"),
                       F.floor(F.col(time_col) / (g * BIN_SLOTS)).alias("_bin"))
    in_bin = Window.partitionBy(*group_cols, "_bin").orderBy("t")
    inner = (binned.withColumn("t2", F.lead("t").over(in_bin))
             .filter(F.col("t2").isNotNull())
             .select(*group_cols, F.col("t").alias("t1"), "t2"))
    per_bin = binned.groupBy(*group_cols, "_bin").agg(F.min("t").alias("lo"),
                                                      F.max("t").alias("hi"))
    across = Window.partitionBy(*group_cols).orderBy("_bin")
    outer = (per_bin.withColumn("t2", F.lead("lo").over(across))
             .filter(F.col("t2").isNotNull())
             .select(*group_cols, F.col("hi").alias("t1"), "t2"))
    return inner.unionByName(outer)


def series_gaps(times: DataFrame, keys=("symbol", "granularity")) -> DataFrame:
    """Missing stretches between consecutive times of each series.

    ``times`` holds distinct (keys, time). For consecutive t1 < t2 with
    t2 - t1 > g: gap_start = t1 + g, gap_end = t2 - g,
    slots = floor((t2 - t1) / g) - 1.
    """
    keys = list(keys)
    pairs = consecutive_pairs(times, keys)
    g = F.col("granularity").cast("bigint")
    return (pairs.filter(F.col("t2") - F.col("t1") > g)
            .select(*keys, (F.col("t1") + g).alias("gap_start"),
                    (F.col("t2") - g).alias("gap_end"),
                    (F.floor((F.col("t2") - F.col("t1")) / g) - 1).cast("bigint").alias("slots")))


def free_runs(blockers: DataFrame, keys: list[str]) -> DataFrame:
    """Maximal runs of slot indices lying between blockers and inside none.

    ``blockers`` has keys, lo, hi: closed integer intervals (points or
    windows, possibly overlapping). A run lies after the end of every
    earlier blocker and before the start of the next one. The running
    maximum of blocker ends is computed in two levels, inside bins of
    ``BIN_SLOTS`` indices and then across one row per bin, so no window
    partition holds a whole series. Output: keys, lo, hi.
    """
    b = blockers.withColumn("_bin", F.floor(F.col("lo") / BIN_SLOTS))
    earlier = (Window.partitionBy(*keys, "_bin").orderBy("lo", "hi")
               .rowsBetween(Window.unboundedPreceding, -1))
    b = b.withColumn("_prev_in", F.max("hi").over(earlier))
    bins = b.groupBy(*keys, "_bin").agg(F.max("hi").alias("_bin_max"))
    before = (Window.partitionBy(*keys).orderBy("_bin")
              .rowsBetween(Window.unboundedPreceding, -1))
    bins = bins.withColumn("_prev_bins", F.max("_bin_max").over(before)).drop("_bin_max")
    prev = F.greatest(F.col("_prev_in"), F.col("_prev_bins"))
    runs = (b.join(bins, [*keys, "_bin"])
            .select(*keys, (prev + 1).alias("lo"), (F.col("lo") - 1).alias("hi")))
    return runs.filter(F.col("lo").isNotNull() & (F.col("lo") <= F.col("hi")))


def cut_runs(runs: DataFrame, keys: list[str], page_slots: int = 300) -> DataFrame:
    """Cut slot-index runs [lo, hi] into requests of at most ``page_slots``.

    Output: keys, start_time, end_time, slots, with times as index times g.
    """
    g = F.col("granularity").cast("bigint")
    n = F.floor((F.col("hi") - F.col("lo")) / page_slots) + 1
    ex = runs.withColumn("_k", F.explode(F.sequence(F.lit(0).cast("bigint"), (n - 1).cast("bigint"))))
    lo = F.col("lo") + F.col("_k") * page_slots
    hi = F.least(lo + (page_slots - 1), F.col("hi"))
    return ex.select(*keys, (lo * g).alias("start_time"), (hi * g).alias("end_time"),
                     (hi - lo + 1).cast("int").alias("slots"))
