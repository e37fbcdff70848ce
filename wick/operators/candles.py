"""Candle sets: deduplication, building from prices, resampling, checks.

Open and close are taken with ``min``/``max`` over a struct whose leading
fields are the order key, so ties in time are broken by the full key and
the result does not depend on input order. These aggregates combine
partially on the map side before the shuffle, which keeps a hot symbol from
landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wick.functions.grid import bucket_start
from wick.schemas import GRANULARITIES

_VALUES = ("low", "high", "open", "close", "volume")


def latest_version(copies: DataFrame, keys=("symbol", "granularity", "time"),
                   version=("fetched_at", "response_id")) -> DataFrame:
    """One row per key: the copy with the greatest ``version`` tuple.

    NULL versions sort first, so a copy without a version loses to any copy
    with one. All other columns of the winning copy are kept.
    """
    keys = list(keys)
    rest = [c for c in copies.columns if c not in keys and c not in version]
    best = F.max(F.struct(*[F.col(v) for v in version], *[F.col(c) for c in rest]))
    return (copies.groupBy(*keys).agg(best.alias("_best"))
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest],
                    *[F.col(f"_best.{v}").alias(v) for v in version]))


def dedupe_candles(decoded: DataFrame) -> DataFrame:
    """Latest fetch per (symbol, granularity, time); later response_id on ties."""
    cols = ["symbol", "granularity", "time", *_VALUES, "response_id", "fetched_at"]
    return latest_version(decoded.select(*cols)).select(*cols)


def stored_candles(decoded: DataFrame) -> DataFrame:
    """Deduplicated candles with their UTC timestamp, in store column order."""
    d = dedupe_candles(decoded)
    return d.select("symbol", "granularity", "time", *_VALUES,
                    F.timestamp_seconds("time").alias("timestamp"),
                    "response_id", "fetched_at")


def _ohlc_aggs(price: str, order: list[str], size: str | None, count_name: str):
    key = F.struct(*[F.col(c) for c in order], F.col(price).alias("p"))
    aggs = [F.min(price).alias("low"), F.max(price).alias("high"),
            F.min(key).alias("_open"), F.max(key).alias("_close")]
    aggs.append(F.sum(size).alias("volume") if size else F.lit(None).cast("double").alias("volume"))
    aggs.append(F.count(F.lit(1)).alias(count_name))
    return aggs


def build_candles(prices: DataFrame, granularity: int, time_col: str = "ts",
                  price: str = "price", order: tuple[str, ...] = ("ts",),
                  size: str | None = "size", count_name: str = "trades",
                  keep_keys: bool = False) -> DataFrame:
    """OHLCV candles per symbol on the grid of ``granularity`` seconds.

    ``order`` is the total order of price events (open is the price of the
    least key, close of the greatest). ``size`` NULL gives NULL volume.
    ``keep_keys`` keeps the open/close structs so candles can be combined
    again exactly (see :func:`combine_candles`).
    """
    t = F.unix_seconds(F.col(time_col))
    df = prices.withColumn("_bucket", bucket_start(t, F.lit(granularity)))
    out = (df.groupBy("symbol", "_bucket")
           .agg(*_ohlc_aggs(price, list(order), size, count_name))
           .withColumnRenamed("_bucket", "time")
           .withColumn("granularity", F.lit(granularity)))
    return _finish(out, count_name, keep_keys)


def _finish(df: DataFrame, count_name: str, keep_keys: bool) -> DataFrame:
    cols = ["symbol", F.col("granularity").cast("int").alias("granularity"),
            F.col("time").cast("bigint").alias("time"), "low", "high",
            F.col("_open.p").alias("open"), F.col("_close.p").alias("close"),
            F.col("volume").cast("double").alias("volume"),
            F.col(count_name).cast("bigint").alias(count_name)]
    if keep_keys:
        cols += ["_open", "_close"]
    return df.select(*cols)


def combine_candles(candles: DataFrame, granularities, count_name: str = "trades",
                    keep_keys: bool = False) -> DataFrame:
    """Roll candles built with ``keep_keys`` up to coarser ``granularities``.

    Every source candle is sent to its bucket at each target granularity and
    all targets are combined in one aggregation, so one shuffle serves them
    all. Each target must be a multiple of the source granularity; the result
    equals building the coarser candles from the underlying prices directly.
    """
    targets = F.explode(F.array(*[F.lit(int(g)) for g in granularities]))
    df = (candles.withColumn("granularity", targets)
          .withColumn("_bucket", bucket_start(F.col("time"), F.col("granularity"))))
    out = (df.groupBy("symbol", "granularity", "_bucket")
           .agg(F.min("low").alias("low"), F.max("high").alias("high"),
                F.min("_open").alias("_open"), F.max("_close").alias("_close"),
                F.sum("volume").alias("volume"), F.sum(count_name).alias(count_name))
           .withColumnRenamed("_bucket", "time"))
    return _finish(out, count_name, keep_keys)


def candles_all_granularities(prices: DataFrame, time_col: str = "ts", price: str = "price",
                              order: tuple[str, ...] = ("ts",), size: str | None = "size",
                              count_name: str = "trades",
                              granularities=GRANULARITIES) -> DataFrame:
    """Candles at every granularity: the finest built once, the rest rolled up
    from it in a single aggregation."""
    base_g = min(granularities)
    coarser = sorted(g for g in granularities if g != base_g)
    bad = [g for g in coarser if g % base_g]
    if bad:
        raise ValueError(f"{bad} are not multiples of {base_g}")
    base = build_candles(prices, base_g, time_col, price, order, size, count_name,
                         keep_keys=True)
    out = base.drop("_open", "_close")
    if coarser:
        out = out.unionByName(combine_candles(base, coarser, count_name))
    return out


def _keyed(candles: DataFrame) -> DataFrame:
    """Stored candles with open/close keys, each counting as one source row."""
    return candles.select(
        "symbol", "time", "low", "high",
        F.struct("time", F.col("open").alias("p")).alias("_open"),
        F.struct("time", F.col("close").alias("p")).alias("_close"),
        "volume", F.lit(1).cast("bigint").alias("candles"))


def resample_candles(candles: DataFrame, granularity: int) -> DataFrame:
    """Coarser candles from stored candles of one finer granularity.

    Columns in: symbol, time, low, high, open, close, volume. Open comes from
    the least time of the bucket, close from the greatest; ``candles`` counts
    source rows.
    """
    return combine_candles(_keyed(candles), [granularity], "candles")


def resample_all(candles: DataFrame, granularities=(300, 900, 3600, 21600, 86400)) -> DataFrame:
    """:func:`resample_candles` at several targets in one aggregation."""
    return combine_candles(_keyed(candles), list(granularities), "candles")


def candle_violations(candles: DataFrame) -> DataFrame:
    """Candles breaking a basic law, with the first rule broken as reason."""
    g = F.col("granularity")
    reason = (F.when(F.pmod(F.col("time"), g) != 0, "off_grid")
              .when(F.col("low") > F.col("high"), "low_above_high")
              .when((F.col("open") < F.col("low")) | (F.col("open") > F.col("high"))
                    | (F.col("close") < F.col("low")) | (F.col("close") > F.col("high")),
                    "outside_range")
              .when(F.col("volume") < 0, "negative_volume")
              .when(F.col("low") < 0, "negative_price"))
    return candles.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def append_candles(*frames: DataFrame) -> DataFrame:
    """Concatenate candle sets by column name, keeping every copy."""
    if not frames:
        raise ValueError("no candle sets given")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def upsert_candles(existing: DataFrame, incoming: DataFrame,
                   keys=("symbol", "granularity", "time")) -> DataFrame:
    """Every incoming row, plus the existing rows whose key is not incoming.

    ``incoming`` must hold one row per key. Upserting the same rows again
    gives the same result.
    """
    keys = list(keys)
    kept = existing.join(incoming.select(*keys), keys, "left_anti")
    return kept.unionByName(incoming.select(*existing.columns))


def closed_months(candles: DataFrame, as_of) -> DataFrame:
    """Candles of months that ended by ``as_of`` (text or Column, UTC).

    Rows of the month holding ``as_of`` are held back until it closes.
    """
    t = F.to_timestamp(F.lit(as_of)) if isinstance(as_of, str) else as_of
    month_start = F.unix_seconds(F.date_trunc("month", t))
    return candles.filter(F.col("time") < month_start)


def resume_points(candles: DataFrame) -> DataFrame:
    """Per series: the last time held, the next fetch start and distinct times."""
    return (candles.groupBy("symbol", "granularity")
            .agg(F.max("time").alias("last_time"), F.count_distinct("time").alias("candles"))
            .select("symbol", "granularity", "last_time",
                    (F.col("last_time") + F.col("granularity")).alias("next_start"), "candles"))
