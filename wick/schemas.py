"""Schemas and constants of the candle data model."""

from __future__ import annotations

from pyspark.sql import types as T

#: The exchange's candle granularities, in seconds per candle.
GRANULARITIES = (60, 300, 900, 3600, 21600, 86400)
#: Granularity assumed when a command gives none.
DEFAULT_GRANULARITY = 60
#: Candle slots per REST page.
PAGE_SLOTS = 300
#: Start of history assumed when a command gives no start date.
DEFAULT_START = "2012-01-01T00:00:00Z"

#: Outcomes of a landed response.
OUTCOMES = ("ok", "no_data", "not_found", "rate_limited", "server_error",
            "timeout_error", "api_failure")
#: Outcomes worth fetching again.
RETRYABLE_OUTCOMES = ("timeout_error", "api_failure", "rate_limited", "server_error")

#: Positions of the six numbers of a candle on the wire. Not O-H-L-C order.
WIRE_FIELDS = ("time", "low", "high", "open", "close", "volume")

#: Column order of a stored candle.
CANDLE_COLUMNS = ("symbol", "granularity", "time", "low", "high", "open", "close",
                  "volume", "timestamp")
#: Partition columns of the candle store, outermost first.
STORE_PARTITIONS = ("granularity", "symbol", "year", "month")

CANDLE_STORE_SCHEMA = T.StructType([
    T.StructField("time", T.LongType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("granularity", T.IntegerType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

CANDLE_PAGES_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("job_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("granularity", T.IntegerType()),
    T.StructField("start_time", T.LongType()),
    T.StructField("end_time", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("body", T.StringType()),
])

TICKER_FRAMES_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

TRADE_PRINTS_SCHEMA = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.DoubleType()),
    T.StructField("side", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])
