"""What was last known at each moment: as-of joins and candles for quiet slots.

A series can hold a large share of all rows, so nothing is carried along a whole
series. Rows are dealt out by series and time bin, values are carried inside each
bin, and one row per bin carries the last value of a bin into later ones.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wick.operators.intervals import BIN_SLOTS
from wick.schemas import WIRE_FIELDS


def last_known(events: DataFrame, keys: list[str], time: Column, width: Column | int,
               fact: str, other: str, order: list[Column]) -> DataFrame:
    """``events`` with ``fact`` replaced by the greatest one met so far in the series.

    Events hold ``keys``, ``fact`` and ``other``; either may be NULL. Facts are
    structs that start with their time, so the greatest is the latest. Inside a
    bin, ``width`` wide, events follow each other by ``order``, which may use
    those columns only. Events without a key or time are left out.
    """
    placed = reduce(and_, [F.col(c).isNotNull() for c in (*keys, "_bin")])
    binned = (events.withColumn("_bin", F.floor(time / width)).filter(placed)
              .repartition(*keys, "_bin"))
    so_far = (Window.partitionBy(*keys, "_bin").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = (Window.partitionBy(*keys).orderBy("_bin")
               .rowsBetween(Window.unboundedPreceding, -1))
    # With ``other``, both uses read the same columns of the binned events, which
    # are then computed and shuffled once.
    before = (binned.groupBy(*keys, "_bin").agg(F.max(fact).alias("_last"), F.max(other).alias("_o"))
              .withColumn("_before", F.max("_last").over(earlier))
              .filter(F.col("_o").isNotNull() & F.col("_before").isNotNull())
              .select(*keys, "_bin", "_before"))
    return (binned.withColumn(fact, F.max(fact).over(so_far)).filter(F.col(other).isNotNull())
            .join(before, [*keys, "_bin"], "left")
            .select(*keys, other, F.coalesce(fact, "_before").alias(fact)))


def match_ticks(trades: DataFrame, ticks: DataFrame, bin_seconds: int = 3600) -> DataFrame:
    """Every trade beside the last tick of its symbol at or before its time.

    ``trades`` holds trade_id, symbol, ts and price, ``ticks`` the order key
    (ts, seq, event_pos, ticker_pos) and a readable price. However old, a tick
    counts until the next one; ``tick_*`` and ``deviation`` are NULL before the
    first. ``deviation`` is also NULL for a tick price of 0.
    """
    tick = F.struct("ts", "seq", "event_pos", "ticker_pos", "price")
    trade = F.when(F.col("ts").isNotNull(), F.struct("trade_id", "ts", "price"))
    facts = ticks.select("symbol", "ts", tick.alias("tick"))
    events = facts.unionByName(trades.select("symbol", "ts", trade.alias("trade")),
                               allowMissingColumns=True)
    # At one time, ticks come before trades.
    moment = F.coalesce("tick.ts", "trade.ts")
    matched = last_known(events, ["symbol"], F.unix_seconds("ts"), bin_seconds, "tick", "trade",
                         [moment, F.col("trade").isNotNull()])
    return matched.select(
        "trade.trade_id", "symbol", "trade.ts", "trade.price", F.col("tick.price").alias("tick_price"),
        F.col("tick.ts").alias("tick_ts"), F.col("tick.seq").alias("tick_seq"),
        (F.try_divide("trade.price", "tick.price") - 1).alias("deviation"))


def fill_quiet_slots(answers: DataFrame) -> DataFrame:
    """Candles plus a flat candle for every slot known to have had no trades.

    ``answers`` are good pages, classified, with their candles in ``_rows``; of
    several copies of a candle the latest fetch counts. A slot that a page's window
    covers and no candle fills was quiet: it gets volume 0 and the last close
    before it. Slots before a series' first candle, and slots never asked for,
    stay absent.
    """
    keys, values = ["symbol", "granularity"], ["low", "high", "open", "close", "volume"]
    g = F.col("granularity").cast("bigint")
    first, last = F.ceil(F.col("start_time") / g) * g, F.floor(F.col("end_time") / g) * g

    def candle(row: Column) -> Column:
        wire = {name: row[n] for n, name in enumerate(WIRE_FIELDS)}
        return F.struct("fetched_at", "response_id", *[wire[v].alias(v) for v in values])

    traded = F.transform("_rows", lambda r: F.struct(r[0].cast("bigint").alias("time"),
                                                     candle(r).alias("candle")))
    nothing = F.when(F.lit(False), candle(F.get("_rows", F.lit(0))))
    covered = F.when(first <= last, F.transform(F.sequence(first, last, g), lambda t: F.struct(
        t.alias("time"), nothing.alias("candle"))))
    slots = (answers.select(*keys, F.inline(F.concat(traded, F.coalesce(covered, F.slice(traded, 1, 0)))))
             .groupBy(*keys, "time").agg(F.max("candle").alias("candle")))
    fact = F.when(F.col("candle").isNotNull(), F.struct("time", *[F.col(f"candle.{v}") for v in values]))
    events = slots.select(*keys, "time", fact.alias("known"))
    carried = last_known(events, keys, F.col("time"), g * BIN_SLOTS, "known", "time", [F.col("time")])
    quiet = F.col("known.time") != F.col("time")
    flat = F.col("known.close")
    return carried.filter(F.col("known").isNotNull()).select(
        *keys, "time",
        *[F.when(quiet, F.lit(0.0) if v == "volume" else flat).otherwise(F.col(f"known.{v}")).alias(v)
          for v in values], quiet.alias("filled"))
