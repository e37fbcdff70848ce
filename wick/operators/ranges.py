"""Range questions over stored candles, answered for a whole table of ranges.

Ranges (job_id, symbol, granularity, start_time, end_time) are first clipped
to the extent of their series, then cut into time bins of ``BIN_SLOTS`` grid
slots. Candles join on (symbol, granularity, bin) with the time test as a
residual, so no range is compared with every candle of its symbol and each
bin holds a bounded number of candles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wick.functions.grid import align_up
from wick.operators.intervals import BIN_SLOTS, consecutive_pairs

_SERIES = ["symbol", "granularity"]


def query_range(candles: DataFrame, symbol: str, granularity: int, start, end) -> DataFrame:
    """One series' candles with ``start <= time <= end``, oldest first.

    ``start`` and ``end`` are epoch seconds, as ints or literal Columns.

    When the input carries the store's ``year``/``month`` columns the month
    bounds are added as a predicate, so Spark skips other month folders.
    """
    cond = ((F.col("symbol") == symbol) & (F.col("granularity") == granularity)
            & F.col("time").between(start, end))
    if "year" in candles.columns and "month" in candles.columns:
        lo = F.timestamp_seconds(start if isinstance(start, Column) else F.lit(start))
        hi = F.timestamp_seconds(end if isinstance(end, Column) else F.lit(end))
        ym = F.col("year") * 100 + F.col("month")
        cond = cond & ym.between(F.year(lo) * 100 + F.month(lo), F.year(hi) * 100 + F.month(hi))
    return candles.filter(cond).orderBy("time")


def range_join(ranges: DataFrame, candles: DataFrame, how: str = "inner") -> DataFrame:
    """Pairs of (range, candle) with the candle of the range's series in range.

    Output: the range columns and all candle columns but symbol and
    granularity. ``how`` may be ``inner``.
    """
    extents = candles.groupBy(*_SERIES).agg(F.min("time").alias("_min"), F.max("time").alias("_max"))
    width = F.col("granularity").cast("bigint") * BIN_SLOTS
    clipped = (ranges.join(extents, _SERIES, "inner")
               .withColumn("_lo", F.greatest("start_time", "_min"))
               .withColumn("_hi", F.least("end_time", "_max"))
               .filter(F.col("_lo") <= F.col("_hi")))
    binned = clipped.withColumn("_bin", F.explode(F.sequence(
        F.floor(F.col("_lo") / width), F.floor(F.col("_hi") / width))))
    cbin = candles.withColumn("_bin", F.floor(F.col("time") / width))
    joined = binned.join(cbin, [*_SERIES, "_bin"], how).filter(
        F.col("time").between(F.col("start_time"), F.col("end_time")))
    return joined.drop("_bin", "_min", "_max", "_lo", "_hi")


def lookup_ranges(ranges: DataFrame, candles: DataFrame) -> DataFrame:
    """Every candle inside every range; overlapping ranges each get their rows."""
    return range_join(ranges, candles).select("job_id", "time", "low", "high", "open",
                                              "close", "volume")


def latest_in_range(ranges: DataFrame, candles: DataFrame, n: int = 300) -> DataFrame:
    """The newest ``n`` candles of each range, ranked 1 for the newest.

    Only the newest bins of a range that can hold its top ``n`` are joined at
    candle level: bins are counted first, and a bin is kept while the bins
    newer than it hold fewer than ``n`` candles for certain (bins cut by a
    range end count as empty, so the kept set always suffices). The final
    ``rank <= n`` over a row_number lets Spark insert a partial group limit
    before the shuffle.
    """
    width = F.col("granularity").cast("bigint") * BIN_SLOTS
    cbin = candles.withColumn("_bin", F.floor(F.col("time") / width))
    summary = cbin.groupBy(*_SERIES, "_bin").agg(
        F.count(F.lit(1)).alias("_n"), F.min("time").alias("_bmin"), F.max("time").alias("_bmax"))
    extents = summary.groupBy(*_SERIES).agg(F.min("_bmin").alias("_min"),
                                            F.max("_bmax").alias("_max"))
    clipped = (ranges.select("job_id", *_SERIES, "start_time", "end_time")
               .join(extents, _SERIES)
               .withColumn("_lo", F.greatest("start_time", "_min"))
               .withColumn("_hi", F.least("end_time", "_max"))
               .filter(F.col("_lo") <= F.col("_hi")))
    binned = clipped.select("job_id", *_SERIES, "start_time", "end_time", F.explode(F.sequence(
        F.floor(F.col("_lo") / width), F.floor(F.col("_hi") / width))).alias("_bin"))
    counted = binned.join(summary, [*_SERIES, "_bin"])
    surely = F.when((F.col("_bmin") >= F.col("start_time")) & (F.col("_bmax") <= F.col("end_time")),
                    F.col("_n")).otherwise(F.lit(0))
    newer = (Window.partitionBy("job_id").orderBy(F.col("_bin").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    kept = (counted.withColumn("_newer", F.coalesce(F.sum(surely).over(newer), F.lit(0)))
            .filter(F.col("_newer") < n)
            .select("job_id", *_SERIES, "_bin", "start_time", "end_time"))
    j = (kept.join(cbin, [*_SERIES, "_bin"])
         .filter(F.col("time").between(F.col("start_time"), F.col("end_time"))))
    w = Window.partitionBy("job_id").orderBy(F.col("time").desc())
    return (j.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("job_id", "time", "rank", "low", "high", "open", "close", "volume"))


def _first_in_bins(ranges: DataFrame, times: DataFrame) -> DataFrame:
    """Per range and bin, the least candle time inside the range.

    Bins are summarised first (least and greatest time). A bin whose times
    all lie inside the range answers from its summary; only the bins cut by
    a range end, at most two per range, are checked candle by candle. The
    work is thus proportional to the bins a range covers, not its candles.
    """
    width = F.col("granularity").cast("bigint") * BIN_SLOTS
    binned_times = times.select(*_SERIES, "time", F.floor(F.col("time") / width).alias("_bin"))
    summary = binned_times.groupBy(*_SERIES, "_bin").agg(F.min("time").alias("_bmin"),
                                                         F.max("time").alias("_bmax"))
    extents = summary.groupBy(*_SERIES).agg(F.min("_bmin").alias("_min"),
                                            F.max("_bmax").alias("_max"))
    clipped = (ranges.select("job_id", *_SERIES, "start_time", "end_time")
               .join(extents, _SERIES)
               .withColumn("_lo", F.greatest("start_time", "_min"))
               .withColumn("_hi", F.least("end_time", "_max"))
               .filter(F.col("_lo") <= F.col("_hi")))
    binned = clipped.select("job_id", *_SERIES, "start_time", "end_time", F.explode(F.sequence(
        F.floor(F.col("_lo") / width), F.floor(F.col("_hi") / width))).alias("_bin"))
    hit = binned.join(summary, [*_SERIES, "_bin"])
    inside = (F.col("_bmin") >= F.col("start_time")) & (F.col("_bmax") <= F.col("end_time"))
    whole = hit.filter(inside).select("job_id", F.col("_bmin").alias("time"))
    cut = hit.filter(~inside).select("job_id", *_SERIES, "_bin", "start_time", "end_time")
    edge = (cut.join(binned_times, [*_SERIES, "_bin"])
            .filter(F.col("time").between(F.col("start_time"), F.col("end_time")))
            .groupBy("job_id").agg(F.min("time").alias("time")))
    return whole.unionByName(edge)


def first_available(ranges: DataFrame, times: DataFrame, predicate=None) -> DataFrame:
    """Least candle time of each range's series inside the range.

    ``predicate``, a Column over the candle columns, restricts which candles
    count as data (for example a minimum volume).
    """
    if predicate is not None:
        times = times.filter(predicate)
    return (_first_in_bins(ranges, times).groupBy("job_id")
            .agg(F.min("time").alias("first_time")))


def first_data_estimate(ranges: DataFrame, times: DataFrame,
                        window_seconds: int = 300 * 60) -> DataFrame:
    """Where each range's data begins, to within one page-sized window.

    The range is divided into windows of ``window_seconds`` from its start,
    as a paging search probes it; the estimate is the start of the window
    holding the first candle, so it is never late and at most one window
    early.
    """
    first = first_available(ranges, times)
    j = first.join(ranges.select("job_id", "start_time"), "job_id")
    est = F.col("start_time") + F.floor((F.col("first_time") - F.col("start_time"))
                                        / window_seconds) * window_seconds
    return j.select("job_id", est.cast("bigint").alias("estimate_time"))


def missing_ranges(ranges: DataFrame, times: DataFrame) -> DataFrame:
    """Ranges whose series has no candle time inside them."""
    hit = _first_in_bins(ranges, times).select("job_id").distinct()
    return ranges.join(hit, "job_id", "left_anti").select("job_id", "symbol", "granularity")


def range_empty_runs(ranges: DataFrame, times: DataFrame) -> DataFrame:
    """Maximal runs of grid slots of each range that hold no candle.

    Leading and trailing runs count; a range with no candle gives one run
    over all its slots; a range without slots gives nothing.

    Work is done once per series, not per range, in slot-index space
    (time / g). The empty runs of a series are the stretches between its
    consecutive held slots, found per bin as in :func:`consecutive_pairs`,
    plus the stretches before the first and after the last held slot,
    bounded by the ranges asking. Each run is then intersected with the
    ranges it overlaps; runs and ranges are cut into bins, and a pair is
    matched only in the first bin both cover.
    """
    g = F.col("granularity").cast("bigint")
    r = (ranges.select("job_id", *_SERIES, F.ceil(F.col("start_time") / g).alias("a"),
                       F.floor(F.col("end_time") / g).alias("b"))
         .filter(F.col("a") <= F.col("b")))
    bounds = r.groupBy(*_SERIES).agg(F.min("a").alias("_amin"), F.max("b").alias("_bmax"))
    held = (times.filter(F.pmod("time", F.col("granularity")) == 0)
            .select(*_SERIES, (F.col("time") / g).cast("bigint").alias("idx"))
            .join(bounds.select(*_SERIES), _SERIES, "left_semi"))
    one = held.select(*_SERIES, F.col("idx").alias("time"), F.lit(1).alias("_unit"))
    pairs = consecutive_pairs(one, _SERIES, granularity_col="_unit")
    inner = (pairs.filter(F.col("t2") - F.col("t1") > 1)
             .select(*_SERIES, (F.col("t1") + 1).alias("lo"), (F.col("t2") - 1).alias("hi")))
    ends = held.groupBy(*_SERIES).agg(F.min("idx").alias("_first"), F.max("idx").alias("_last"))
    edge = bounds.join(ends, _SERIES, "left")
    outer = (edge.select(*_SERIES, F.col("_amin").alias("lo"),
                         F.coalesce(F.col("_first") - 1, F.col("_bmax")).alias("hi"))
             .unionByName(edge.filter(F.col("_last").isNotNull())
                          .select(*_SERIES, (F.col("_last") + 1).alias("lo"),
                                  F.col("_bmax").alias("hi"))))
    runs = (inner.unionByName(outer).join(bounds, _SERIES)
            .select(*_SERIES, F.greatest("lo", "_amin").alias("lo"),
                    F.least("hi", "_bmax").alias("hi"))
            .filter(F.col("lo") <= F.col("hi")))
    run_bins = runs.withColumn("_bin", F.explode(F.sequence(
        F.floor(F.col("lo") / BIN_SLOTS), F.floor(F.col("hi") / BIN_SLOTS))))
    range_bins = r.withColumn("_bin", F.explode(F.sequence(
        F.floor(F.col("a") / BIN_SLOTS), F.floor(F.col("b") / BIN_SLOTS))))
    first_common = F.greatest(F.floor(F.col("a") / BIN_SLOTS), F.floor(F.col("lo") / BIN_SLOTS))
    hits = (range_bins.join(run_bins, [*_SERIES, "_bin"])
            .filter((F.col("lo") <= F.col("b")) & (F.col("hi") >= F.col("a"))
                    & (F.col("_bin") == first_common)))
    lo = F.greatest("lo", "a")
    hi = F.least("hi", "b")
    return hits.select("job_id", (lo * g).alias("gap_start"), (hi * g).alias("gap_end"),
                       (hi - lo + 1).cast("bigint").alias("slots"))
