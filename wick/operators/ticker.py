"""Ticker frames: ticks, quarantine and the price board."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wick.functions.tickjson import (event_tickers, frame_channel, frame_events, price_readable,
                                     price_text, price_value, string_value, with_frame)

#: Total order of ticks: landing time, frame sequence, event and ticker position.
TICK_ORDER = ("ts", "seq", "event_pos", "ticker_pos")


def parse_tickers(frames: DataFrame) -> DataFrame:
    """One typed tick per ticker entry of every readable ``ticker`` frame.

    Columns: symbol, ts, seq, event_pos, ticker_pos, price, size. Price is
    NULL when missing, null, empty or not a decimal number, NaN for 'NaN';
    size is NULL because the ticker carries none. Frames delivered twice give
    ticks under both seqs.
    """
    events = frames.select("seq", "ts", F.posexplode(with_frame("value", frame_events))
                           .alias("event_pos", "_e"))
    tickers = events.select("seq", "ts", "event_pos",
                            F.posexplode(event_tickers(F.col("_e"))).alias("ticker_pos", "_t"))
    product = string_value(F.try_variant_get("_t", "$.product_id", "variant"))
    return (tickers.select(product.alias("symbol"), "ts", "seq",
                           F.col("event_pos").cast("int"), F.col("ticker_pos").cast("int"),
                           price_value(price_text(F.col("_t"))).alias("price"),
                           F.lit(None).cast("double").alias("size"))
            .filter(F.col("symbol").isNotNull()))


def priced_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks with a readable price (NULL and NaN dropped)."""
    return ticks.filter(F.col("price").isNotNull() & ~F.isnan("price"))


def latest_prices(ticks: DataFrame) -> DataFrame:
    """The price board: per symbol the priced tick with the greatest order key."""
    last = F.max(F.struct(*[F.col(c) for c in TICK_ORDER], F.col("price")))
    return (priced_ticks(ticks).groupBy("symbol").agg(last.alias("_l"))
            .select("symbol", F.col("_l.price").alias("price"), F.col("_l.ts").alias("ts"),
                    F.col("_l.seq").alias("seq")))


def frame_quarantine(frames: DataFrame) -> DataFrame:
    """Frames that cannot be read or carry unreadable prices, with a reason.

    ``not_json``: NULL, empty, invalid (also truncated) or not a JSON object;
    ``no_channel``: no string ``channel`` field; ``bad_price``: a ticker frame
    with a ticker whose price is missing, null, empty, not a decimal or NaN.
    Columns: seq, reason, plus the input columns.
    """
    def fault(frame: Column) -> Column:
        prices = F.flatten(F.transform(frame_events(frame), lambda e: F.transform(
            F.coalesce(event_tickers(e), F.array()), price_text)))
        return (F.when(frame.isNull(), "not_json")
                .when(frame_channel(frame).isNull(), "no_channel")
                .when(F.exists(prices, lambda p: ~price_readable(p)), "bad_price"))

    reason = F.coalesce(with_frame("value", fault), F.when(F.col("value").isNull(), "not_json"))
    return frames.withColumn("reason", reason).filter(F.col("reason").isNotNull())
