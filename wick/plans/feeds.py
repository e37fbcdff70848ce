"""Jobs over the symbol list, the ticker feed and trade prints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wick.operators import ticker as tk
from wick.operators import trades as tr
from wick.operators.candles import build_candles as build_op, candles_all_granularities
from wick.operators.carry import match_ticks
from wick.plans import common
from wick.session import new_work_dir
from wick.sources.symbols import select_symbols as select_op
from wick.sources.tables import read_table


def read_symbol_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct symbols of the pair list with the first line naming each."""
    return common.pair_symbols(spark, data_dir)


def select_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade prints of listed symbols only, as a subscription delivers them.

    The pair list is small enough for Spark to broadcast, so the prints are
    filtered without a shuffle.
    """
    prints = read_table(common.session(spark), data_dir, "trade_prints")
    return select_op(prints, common.pair_symbols(spark, data_dir))


def _frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(common.session(spark), data_dir, "ticker_frames")


def parse_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed tick per ticker entry of the feed."""
    return tk.parse_tickers(_frames(spark, data_dir))


def ticker_frame_quarantine(spark: SparkSession, data_dir: str,
                            quarantine: str | None = None) -> DataFrame:
    """Unreadable frames and frames with unreadable prices, with one reason."""
    bad = tk.frame_quarantine(_frames(spark, data_dir))
    quarantine = quarantine or new_work_dir(spark, "frame-quarantine")
    bad.write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine).select("seq", "reason")


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price board from the ticker feed."""
    return tk.latest_prices(tk.parse_tickers(_frames(spark, data_dir)))


def prices_as_of(spark: SparkSession, data_dir: str, as_of: str = "2024-04-01T00:00:00Z",
                 snapshot: str | None = None) -> DataFrame:
    """The price board as it stood at ``as_of``, saved as a table."""
    frames = _frames(spark, data_dir).filter(F.col("ts") < F.to_timestamp(F.lit(as_of)))
    board = tk.latest_prices(tk.parse_tickers(frames))
    snapshot = snapshot or new_work_dir(spark, "price-snapshot")
    board.write.mode("overwrite").parquet(snapshot)
    return spark.read.parquet(snapshot)


def unsubscribed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products in the ticker feed that are not on the pair list."""
    ticks = tk.parse_tickers(_frames(spark, data_dir))
    listed = common.pair_symbols(spark, data_dir).select("symbol")
    return (ticks.join(listed, "symbol", "left_anti")
            .groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("ticks"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))


def ticker_candles(spark: SparkSession, data_dir: str, granularity: int = 60) -> DataFrame:
    """One-minute price candles from the ticker feed; volume stays NULL."""
    ticks = tk.priced_ticks(tk.parse_tickers(_frames(spark, data_dir)))
    return build_op(ticks, granularity, order=tk.TICK_ORDER, size=None, count_name="ticks")


def _prints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(common.session(spark), data_dir, "trade_prints")


def dedupe_trades(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """One row per trade, the first delivery, written as a table."""
    trades = tr.dedupe_trades(_prints(spark, data_dir))
    table = table or new_work_dir(spark, "trades")
    trades.write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def build_candles(spark: SparkSession, data_dir: str, granularity: int = 60) -> DataFrame:
    """One-minute OHLCV trade candles, every trade counted once."""
    trades = tr.priced_trades(_prints(spark, data_dir))
    return build_op(trades, granularity, order=("ts", "trade_id"), size="size")


def trade_candles_all_granularities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade candles at all six standard granularities in one job."""
    trades = tr.priced_trades(_prints(spark, data_dir))
    return candles_all_granularities(trades, order=("ts", "trade_id"), size="size")


def trade_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's last traded price by trade time, not arrival."""
    return tr.latest_trade_prices(tr.priced_trades(_prints(spark, data_dir)))


def match_trades_to_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade beside the ticker price last known at its time."""
    return match_ticks(tr.priced_trades(_prints(spark, data_dir)),
                       tk.priced_ticks(tk.parse_tickers(_frames(spark, data_dir))))


# Reference SQL (DuckDB) for the jobs above, independent of the Spark code.
_LISTED = """
listed AS (
  SELECT s AS symbol, min(line_no) AS first_line FROM (
    SELECT regexp_replace(line, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') AS s, line_no
    FROM pair_lines)
  WHERE s <> '' AND NOT starts_with(s, '//') GROUP BY s)"""

_TICKS = """
frames AS (
  SELECT seq, ts, value::JSON AS j FROM ticker_frames
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.channel') = 'VARCHAR'
    AND json_extract_string(value, '$.channel') = 'ticker'),
events AS (
  SELECT seq, ts, e AS event_pos, json_extract(j, '$.events[' || e || ']') AS ev
  FROM frames, unnest(range(coalesce(json_array_length(j, '$.events'), 0)::BIGINT)) AS u(e)),
tickers AS (
  SELECT seq, ts, event_pos, k AS ticker_pos, json_extract(ev, '$.tickers[' || k || ']') AS t
  FROM events, unnest(range(coalesce(json_array_length(ev, '$.tickers'), 0)::BIGINT)) AS u(k)),
ticks AS (
  SELECT json_extract_string(t, '$.product_id') AS symbol, ts, seq, event_pos::INT AS event_pos,
         ticker_pos::INT AS ticker_pos,
         CASE WHEN json_extract_string(t, '$.price') = 'NaN' THEN 'NaN'::DOUBLE
              WHEN regexp_full_match(json_extract_string(t, '$.price'),
                                     '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN json_extract_string(t, '$.price')::DOUBLE END AS price,
         NULL::DOUBLE AS size
  FROM tickers WHERE json_type(t) = 'OBJECT' AND json_type(t, '$.product_id') = 'VARCHAR')"""

SYMBOL_LIST_SQL = "WITH " + _LISTED.strip() + "\nSELECT symbol, first_line FROM listed"

LISTED_TRADES_SQL = "WITH " + _LISTED.strip() + """
SELECT t.* FROM trade_prints t WHERE t.symbol IN (SELECT symbol FROM listed)"""

TICKS_SQL = "WITH " + _TICKS.strip() + "\nSELECT * FROM ticks"

_BOARD = """
SELECT symbol, arg_max(price, (ts, seq, event_pos, ticker_pos)) AS price,
       arg_max(ts, (ts, seq, event_pos, ticker_pos)) AS ts,
       arg_max(seq, (ts, seq, event_pos, ticker_pos)) AS seq
FROM ticks WHERE price IS NOT NULL AND NOT isnan(price) {extra} GROUP BY symbol"""

PRICE_BOARD_SQL = "WITH " + _TICKS.strip() + _BOARD.format(extra="")

PRICE_BOARD_AS_OF_SQL = "WITH " + _TICKS.strip() + _BOARD.format(
    extra="AND epoch_us(ts) < 1711929600000000")

UNLISTED_PRODUCTS_SQL = "WITH " + _LISTED.strip() + "," + _TICKS + """
SELECT symbol, count(*) AS ticks, min(ts) AS first_ts, max(ts) AS last_ts FROM ticks
WHERE symbol NOT IN (SELECT symbol FROM listed) GROUP BY symbol"""

TICKER_MINUTE_CANDLES_SQL = "WITH " + _TICKS.strip() + """
, m AS (SELECT *, epoch_us(ts) // 1000000 AS t FROM ticks WHERE price IS NOT NULL AND NOT isnan(price))
SELECT symbol, 60 AS granularity, t - t % 60 AS time, min(price) AS low, max(price) AS high,
       arg_min(price, (ts, seq, event_pos, ticker_pos)) AS open,
       arg_max(price, (ts, seq, event_pos, ticker_pos)) AS close, NULL::DOUBLE AS volume,
       count(*) AS ticks
FROM m GROUP BY symbol, t - t % 60"""

FIRST_DELIVERIES_SQL = """
SELECT trade_id, symbol, ts, price, size, side, received_at, deliveries FROM (
  SELECT *, count(*) OVER (PARTITION BY trade_id) AS deliveries,
         row_number() OVER (PARTITION BY trade_id ORDER BY received_at) AS n
  FROM trade_prints) WHERE n = 1"""

_TRADES = """
trades AS (
  SELECT * FROM trade_prints
  QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY received_at) = 1),
priced AS (SELECT *, epoch_us(ts) // 1000000 AS t FROM trades
            WHERE lower(price::VARCHAR) NOT LIKE '%nan%')"""

_TRADE_CANDLES = """
SELECT symbol, {g}::INT AS granularity, t - t % {g} AS time, min(price) AS low,
       max(price) AS high, arg_min(price, (ts, trade_id)) AS open,
       arg_max(price, (ts, trade_id)) AS close, sum(size) AS volume, count(*) AS trades
FROM priced GROUP BY symbol, t - t % {g}"""

TRADE_MINUTE_CANDLES_SQL = "WITH " + _TRADES.strip() + _TRADE_CANDLES.format(g=60)

TRADE_CANDLES_EVERY_GRANULARITY_SQL = "WITH " + _TRADES.strip() + "\nUNION ALL".join(
    _TRADE_CANDLES.format(g=g) for g in (60, 300, 900, 3600, 21600, 86400))

LAST_TRADE_PRICES_SQL = "WITH " + _TRADES.strip() + """
SELECT symbol, arg_max(price, (ts, trade_id)) AS price, max(ts) AS ts,
       arg_max(trade_id, (ts, trade_id)) AS trade_id
FROM priced GROUP BY symbol"""

FRAME_QUARANTINE_SQL = """
WITH f AS (
  SELECT seq, value,
    CASE WHEN value IS NULL OR NOT json_valid(value) THEN 'not_json'
         WHEN json_type(value) <> 'OBJECT' THEN 'not_json'
         WHEN coalesce(json_type(value, '$.channel'), '') <> 'VARCHAR' THEN 'no_channel'
    END AS first_reason
  FROM ticker_frames),
tick_frames AS (
  SELECT seq, value::JSON AS j FROM f
  WHERE first_reason IS NULL AND json_extract_string(value, '$.channel') = 'ticker'),
evs AS (
  SELECT seq, json_extract(j, '$.events[' || e || ']') AS ev FROM tick_frames,
    unnest(range(coalesce(json_array_length(j, '$.events'), 0)::BIGINT)) AS u(e)),
prices AS (
  SELECT seq, json_extract_string(ev, '$.tickers[' || k || '].price') AS p FROM evs,
    unnest(range(coalesce(json_array_length(ev, '$.tickers'), 0)::BIGINT)) AS u(k)),
bad AS (
  SELECT DISTINCT seq FROM prices
  WHERE p IS NULL
     OR NOT regexp_full_match(p, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
SELECT seq, first_reason AS reason FROM f WHERE first_reason IS NOT NULL
UNION ALL
SELECT seq, 'bad_price' FROM bad"""

TRADES_BESIDE_TICKS_SQL = "WITH " + _TICKS.strip() + "," + _TRADES + """,
moments AS (
  SELECT symbol, ts, max(seq) AS tick_seq, arg_max(price, (seq, event_pos, ticker_pos)) AS tick_price
  FROM ticks WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY symbol, ts)
SELECT p.trade_id, p.symbol, p.ts, p.price, m.tick_price, m.ts AS tick_ts, m.tick_seq,
       p.price / nullif(m.tick_price, 0) - 1 AS deviation
FROM priced p ASOF LEFT JOIN moments m ON p.symbol = m.symbol AND p.ts >= m.ts"""
