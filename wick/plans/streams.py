"""Streaming jobs over a folder of landed tables, run until the feed is drained.

Each run takes fresh output and checkpoint folders under the shared
checkpoint folder; calling the streaming functions of :mod:`wick.streaming`
with the same folders again resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wick.plans import common
from wick.plans import feeds as _feeds
from wick.plans import pages as _pages
from wick.plans import reads as _reads
from wick.session import new_work_dir
from wick.streaming import board as sb
from wick.streaming import coarser as sc
from wick.streaming import pages as sp
from wick.streaming import ticks as st
from wick.streaming import trades as stt


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ticks of listed symbols from the ticker feed read as a stream."""
    work = new_work_dir(common.session(spark), "stream-ticks")
    symbols = common.pair_symbols(spark, data_dir)
    return st.stream_ticks(spark, _path(data_dir, "ticker_frames"), symbols, f"{work}/ticks",
                           f"{work}/checkpoint")


def live_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live price board of listed symbols, kept by a restartable stream."""
    work = new_work_dir(common.session(spark), "price-board")
    symbols = common.pair_symbols(spark, data_dir)
    return st.live_price_board(spark, _path(data_dir, "ticker_frames"), symbols,
                               f"{work}/board", f"{work}/checkpoint")


def stream_market_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest prices and the last 24 hours of listed symbols, kept by a restartable stream."""
    work = new_work_dir(common.session(spark), "market-board")
    symbols = common.pair_symbols(spark, data_dir)
    return sb.stream_market_board(spark, _path(data_dir, "ticker_frames"), symbols,
                                  f"{work}/board", f"{work}/checkpoint")


def stream_live_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute candles from the ticker feed, built by a restartable stream."""
    work = new_work_dir(common.session(spark), "live-candles")
    return st.stream_live_candles(spark, _path(data_dir, "ticker_frames"), f"{work}/candles",
                                  f"{work}/checkpoint")


def stream_trade_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute trade candles maintained as trade prints arrive."""
    work = new_work_dir(common.session(spark), "trade-candles")
    return stt.stream_trade_candles(spark, _path(data_dir, "trade_prints"), f"{work}/candles",
                                    f"{work}/checkpoint", f"{work}/staging")


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pages ingested continuously into the candle store."""
    work = new_work_dir(common.session(spark), "stream-ingest")
    return sp.stream_ingest_pages(spark, _path(data_dir, "candle_pages"), f"{work}/store",
                                  f"{work}/quarantine", f"{work}/checkpoint",
                                  f"{work}/staging")


def stream_coarser_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles of every coarser granularity, kept current as one-minute pages land."""
    work = new_work_dir(common.session(spark), "coarser-candles")
    return sc.stream_coarser_candles(spark, _path(data_dir, "candle_pages"), f"{work}/candles",
                                     f"{work}/checkpoint")


# Reference SQL (DuckDB): each stream's final result equals its batch form.

LISTED_TICKS_SQL = ("WITH " + _feeds._LISTED.strip() + "," + _feeds._TICKS
                    + "\nSELECT * FROM ticks WHERE symbol IN (SELECT symbol FROM listed)")

LISTED_PRICE_BOARD_SQL = ("WITH " + _feeds._LISTED.strip() + "," + _feeds._TICKS
                          + _feeds._BOARD.format(
                              extra="AND symbol IN (SELECT symbol FROM listed)"))

MARKET_BOARD_SQL = "WITH " + _feeds._LISTED.strip() + "," + _feeds._TICKS + """,
clock AS (SELECT max(ts) - INTERVAL 24 HOUR AS cut FROM ticker_frames),
t AS (SELECT *, ts > cut AS recent, (ts, seq, event_pos, ticker_pos) AS k FROM ticks, clock
      WHERE price IS NOT NULL AND NOT isnan(price) AND symbol IN (SELECT symbol FROM listed)),
b AS (
  SELECT symbol, arg_max(price, k) AS price, max(ts) AS ts, count(*) FILTER (recent) AS ticks_24h,
         min(price) FILTER (recent) AS low_24h, max(price) FILTER (recent) AS high_24h,
         arg_max(price, k) FILTER (NOT recent) AS price_24h_ago
  FROM t GROUP BY symbol)
SELECT *, price / nullif(price_24h_ago, 0) - 1 AS change_24h FROM b"""

LIVE_MINUTE_CANDLES_SQL = _feeds.TICKER_MINUTE_CANDLES_SQL
STREAMED_TRADE_CANDLES_SQL = _feeds.TRADE_MINUTE_CANDLES_SQL
STREAMED_STORE_SQL = _pages.STORE_AFTER_INGEST_SQL
COARSER_CANDLES_SQL = _reads.COARSER_FROM_MINUTES_SQL
