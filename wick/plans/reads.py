"""Read-side jobs: range queries, page-shaped answers and resampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wick.functions.timeparse import iso_epoch_seconds
from wick.operators import ranges as R
from wick.operators.candles import resample_all, resample_candles as resample_op
from wick.operators.jobs import DEFAULT_AS_OF
from wick.plans import common
from wick.session import staged

_C = ["symbol", "granularity", "time", "low", "high", "open", "close", "volume", "timestamp"]


def candle_range_query(spark: SparkSession, data_dir: str, symbol: str = "KRN-USD",
                       granularity: int = 60, start: str = "2024-03-10",
                       end: str = "2024-03-20") -> DataFrame:
    """One series' candles between two dates, both inclusive, oldest first."""
    # Literal bounds, parsed like command dates; Catalyst folds them.
    lo, hi = iso_epoch_seconds(F.lit(start)), iso_epoch_seconds(F.lit(end))
    c = common.candle_set(spark, data_dir, symbol, granularity)
    return R.query_range(c, symbol, granularity, lo, hi).select(*_C)


def lookup_ranges(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stored candles inside every valid job's range."""
    return R.lookup_ranges(common.job_ranges(spark, data_dir, as_of),
                           common.candle_set(spark, data_dir))


def latest_in_range(spark: SparkSession, data_dir: str, n: int = 300,
                    as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The newest ``n`` stored candles of every valid job's range, newest first."""
    return R.latest_in_range(common.job_ranges(spark, data_dir, as_of),
                             staged(common.candle_set(spark, data_dir), "candles"), n)


def resample_candles(spark: SparkSession, data_dir: str, granularity: int = 3600) -> DataFrame:
    """Hourly candles rolled up from stored one-minute candles."""
    return resample_op(common.candle_set(spark, data_dir, granularity=60), granularity)


def resample_all_granularities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coarser standard granularity from stored one-minute candles."""
    return resample_all(common.candle_set(spark, data_dir, granularity=60))


# Reference SQL (DuckDB) for the jobs above; see wick.plans.common.
_WL = "WITH " + common.LATEST_CANDLES_SQL.strip()
_WJL = "WITH " + common.RESOLVED_JOBS_SQL.strip() + ",\n" + common.LATEST_CANDLES_SQL.strip()

SERIES_RANGE_SQL = _WL + """
SELECT symbol, granularity, time, low, high, open, close, volume,
       make_timestamp(time * 1000000) AS timestamp FROM c
WHERE symbol = 'KRN-USD' AND granularity = 60 AND time BETWEEN 1710028800 AND 1710892800
ORDER BY time"""

CANDLES_PER_RANGE_SQL = _WJL + """
SELECT r.job_id, c.time, c.low, c.high, c.open, c.close, c.volume FROM ranges r JOIN c
  ON c.symbol = r.symbol AND c.granularity = r.granularity
 AND c.time BETWEEN r.start_time AND r.end_time"""

NEWEST_CANDLES_PER_RANGE_SQL = _WJL + """
SELECT * FROM (
  SELECT r.job_id, c.time,
         row_number() OVER (PARTITION BY r.job_id ORDER BY c.time DESC)::INT AS rank,
         c.low, c.high, c.open, c.close, c.volume
  FROM ranges r JOIN c ON c.symbol = r.symbol AND c.granularity = r.granularity
   AND c.time BETWEEN r.start_time AND r.end_time) WHERE rank <= 300"""

_RESAMPLE = """
SELECT symbol, {g}::INT AS granularity, time - time % {g} AS time, min(low) AS low,
       max(high) AS high, arg_min(open, time) AS open, arg_max(close, time) AS close,
       sum(volume) AS volume, count(*) AS candles
FROM c WHERE granularity = 60 GROUP BY symbol, time - time % {g}"""

HOURLY_FROM_MINUTES_SQL = _WL + _RESAMPLE.format(g=3600)

COARSER_FROM_MINUTES_SQL = _WL + "\nUNION ALL".join(
    _RESAMPLE.format(g=g) for g in (300, 900, 3600, 21600, 86400))
