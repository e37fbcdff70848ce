"""Jobs over landed REST candle pages."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wick.operators.candles import candle_violations, closed_months as closed_op
from wick.operators.candles import dedupe_candles as dedupe_op
from wick.operators.responses import ingest_report as report_op
from wick.operators.responses import not_found_symbols as not_found_op
from wick.operators.responses import retry_requests
from wick.operators.versions import candle_versions as versions_op
from wick.plans import common
from wick.schemas import STORE_PARTITIONS
from wick.session import new_work_dir
from wick.sources.store import read_candles, upsert_into_store, with_month_keys

_C = ["symbol", "granularity", "time", "low", "high", "open", "close", "volume", "timestamp"]


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One outcome per landed response and the candle count of good pages."""
    return common.classified_pages(spark, data_dir).select("response_id", "outcome", "candles")


def decode_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candle of every good page, copies and fetch times kept."""
    return common.decoded_pages(spark, data_dir)


def dedupe_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One candle per key from all decoded copies, the latest fetch winning."""
    return dedupe_op(common.decoded_pages(spark, data_dir))


def candle_versions(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Every version of each candle with the period in which it was the latest known.

    Written to ``table``, laid out by series and month like the candle store. Read
    it with ``wick.operators.versions.known_at`` for the candles of any instant.
    """
    versions = with_month_keys(versions_op(common.decoded_pages(spark, data_dir)))
    table = table or new_work_dir(spark, "candle-versions")
    (versions.repartition(*STORE_PARTITIONS).sortWithinPartitions(*STORE_PARTITIONS, "time", "version")
     .write.mode("overwrite").partitionBy(*STORE_PARTITIONS).parquet(table))
    return spark.read.schema(versions.schema).parquet(table).select(
        "symbol", "granularity", "time", "version", "low", "high", "open", "close", "volume",
        "valid_from", "valid_to")


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses, candles and covered windows per symbol and outcome."""
    return report_op(common.classified_pages(spark, data_dir))


def not_found_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols the exchange answered with 404 every time."""
    return not_found_op(common.pages(spark, data_dir))


def retry_failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose latest response is a retryable failure, with attempts."""
    return retry_requests(common.classified_pages(spark, data_dir))


def candle_month_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The UTC year and month storage key of every stored candle."""
    c = common.candle_set(spark, data_dir)
    return with_month_keys(c).select("symbol", "granularity", "time", "year", "month")


def closed_months(spark: SparkSession, data_dir: str,
                  as_of: str = "2024-06-15T00:00:00Z") -> DataFrame:
    """Candles of months that ended by ``as_of``; the open month is held back."""
    return closed_op(common.candle_set(spark, data_dir), as_of).select(*_C)


def duplicate_candle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candle keys landed more than once: copies, versions and fetch times."""
    d = common.decoded_pages(spark, data_dir)
    version = F.struct("low", "high", "open", "close", "volume")
    return (d.groupBy("symbol", "granularity", "time")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(version).alias("versions"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at"))
            .filter(F.col("copies") >= 2))


def validate_candles(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Stored candles breaking a candle law, written to a quarantine table."""
    bad = candle_violations(common.candle_set(spark, data_dir))
    quarantine = quarantine or new_work_dir(spark, "candle-quarantine")
    bad.write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine).select("symbol", "granularity", "time", "reason")


def coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored candles per series and UTC month against the month's slots."""
    c = with_month_keys(common.candle_set(spark, data_dir))
    first_day = F.make_date("year", "month", F.lit(1))
    month_seconds = (F.unix_seconds(F.to_timestamp(F.add_months(first_day, 1)))
                     - F.unix_seconds(F.to_timestamp(first_day)))
    agg = (c.groupBy("symbol", "granularity", "year", "month")
           .agg(F.count(F.lit(1)).alias("candles"), F.min("time").alias("first_time"),
                F.max("time").alias("last_time")))
    slots = F.floor(month_seconds / F.col("granularity")).cast("bigint")
    return (agg.withColumn("slots", slots)
            .withColumn("coverage", F.col("candles") / F.col("slots")))


def ingest_landed_pages(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Decode all landed pages into the store, quarantining pages not good.

    The store is upserted: each (symbol, granularity, time) keeps the copy
    with the latest fetch, whatever order pages are ingested in.
    """
    # Both outputs below use the parsed bodies; keep them rather than parse twice.
    classified = common.classified_pages(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    work = new_work_dir(spark, "ingest")
    store = store or f"{work}/store"
    (classified.filter(~F.col("outcome").isin("ok", "no_data"))
     .select("response_id", "job_id", "symbol", "granularity", "start_time", "end_time",
             "fetched_at", "status", "error", "body", "outcome")
     .write.mode("append").parquet(f"{work}/quarantine"))
    from wick.operators.responses import decode_candles as decode_op
    upsert_into_store(spark, store, decode_op(classified, classified=True), f"{work}/staging")
    classified.unpersist()
    return read_candles(spark, store).select(*_C)


def rebuild_store_month(spark: SparkSession, data_dir: str, symbol: str = "KRN-USD",
                        granularity: int = 60, month: str = "2024-03",
                        store: str | None = None) -> DataFrame:
    """Rebuild one (symbol, granularity, UTC month) partition from landed pages.

    Pages are filtered on symbol and granularity at the scan; only the named
    partition of the store is overwritten.
    """
    year, mon = (int(x) for x in month.split("-"))
    lo = F.unix_seconds(F.make_timestamp(F.lit(year), F.lit(mon), F.lit(1), F.lit(0), F.lit(0),
                                         F.lit(0), F.lit("UTC")))
    hi = F.unix_seconds(F.add_months(F.make_date(F.lit(year), F.lit(mon), F.lit(1)), 1)
                        .cast("timestamp"))
    d = common.decoded_pages(spark, data_dir, symbol, granularity)
    d = d.filter((F.col("time") >= lo) & (F.col("time") < hi))
    work = new_work_dir(spark, "rebuild")
    store = store or f"{work}/store"
    from wick.sources.store import clear_partition, rewrite_partitions
    rewrite_partitions(spark, store, d, f"{work}/staging")
    if d.isEmpty():
        # An overwrite by partition leaves a month without new rows as it was.
        clear_partition(spark, store, granularity, symbol, year, mon)
    return (read_candles(spark, store)
            .filter((F.col("symbol") == symbol) & (F.col("granularity") == granularity)
                    & (F.col("year") == year) & (F.col("month") == mon))
            .select(*_C))


# Reference SQL (DuckDB) for the jobs above; see wick.plans.common.
_W = "WITH " + common.PAGE_OUTCOMES_SQL.strip()
_WC = "WITH " + common.CANDLE_COPIES_SQL.strip()
_WL = "WITH " + common.LATEST_CANDLES_SQL.strip()

OUTCOME_PER_RESPONSE_SQL = _W + """
SELECT response_id, outcome,
       CASE WHEN outcome = 'ok' THEN json_array_length(body::JSON) ELSE 0 END::INT AS candles
FROM page_outcomes"""

CANDLE_COPIES_SQL = _WC + """
SELECT response_id, symbol, granularity, time, low, high, open, close, volume,
       make_timestamp(time * 1000000) AS timestamp, fetched_at FROM copies"""

LATEST_CANDLE_COPIES_SQL = _WL + """
SELECT symbol, granularity, time, low, high, open, close, volume, response_id, fetched_at FROM c"""

VERSION_PERIODS_SQL = _WC + """,
fetched AS (
  SELECT *, {'l': low, 'h': high, 'o': open, 'c': close, 'v': volume} AS now FROM copies
  QUALIFY row_number() OVER (PARTITION BY symbol, granularity, time, fetched_at
                             ORDER BY response_id DESC) = 1),
marked AS (
  SELECT *, lag(now) OVER (PARTITION BY symbol, granularity, time ORDER BY fetched_at) AS was
  FROM fetched)
SELECT symbol, granularity, time, (row_number() OVER candle)::INT AS version, low, high, open, close,
       volume, fetched_at AS valid_from, lead(fetched_at) OVER candle AS valid_to
FROM marked WHERE was IS DISTINCT FROM now
WINDOW candle AS (PARTITION BY symbol, granularity, time ORDER BY fetched_at)"""

OUTCOMES_PER_SYMBOL_SQL = _W + """
SELECT symbol, outcome, count(*) AS responses,
       sum(CASE WHEN outcome = 'ok' THEN json_array_length(body::JSON) ELSE 0 END)::BIGINT AS candles,
       min(start_time) AS first_start, max(end_time) AS last_end
FROM page_outcomes GROUP BY symbol, outcome"""

ALL_404_SYMBOLS_SQL = """
SELECT symbol, count(*) AS responses, max(fetched_at) AS last_fetched_at
FROM candle_pages GROUP BY symbol
HAVING bool_and(coalesce(status = 404, false))"""

RETRYABLE_REQUESTS_SQL = _W + """
SELECT job_id, symbol, granularity, start_time, end_time, count(*) AS attempts,
       arg_max(outcome, (fetched_at, response_id)) AS last_outcome,
       max(fetched_at) AS last_fetched_at
FROM page_outcomes GROUP BY job_id, symbol, granularity, start_time, end_time
HAVING arg_max(outcome, (fetched_at, response_id))
       IN ('timeout_error', 'api_failure', 'rate_limited', 'server_error')"""

MONTH_KEYS_SQL = _WL + """
SELECT symbol, granularity, time,
       year(make_timestamp(time * 1000000))::INT AS year,
       month(make_timestamp(time * 1000000))::INT AS month FROM c"""

CLOSED_MONTH_CANDLES_SQL = _WL + """
SELECT symbol, granularity, time, low, high, open, close, volume,
       make_timestamp(time * 1000000) AS timestamp FROM c WHERE time < 1717200000"""

DUPLICATE_KEYS_SQL = _WC + """
SELECT symbol, granularity, time, count(*) AS copies,
       count(DISTINCT (low, high, open, close, volume)) AS versions,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM copies GROUP BY symbol, granularity, time HAVING count(*) >= 2"""

BROKEN_CANDLES_SQL = _WL + """
SELECT * FROM (
  SELECT symbol, granularity, time, CASE
      WHEN time % granularity <> 0 THEN 'off_grid'
      WHEN low > high THEN 'low_above_high'
      WHEN open < low OR open > high OR close < low OR close > high THEN 'outside_range'
      WHEN volume < 0 THEN 'negative_volume'
      WHEN low < 0 THEN 'negative_price' END AS reason
  FROM c) WHERE reason IS NOT NULL"""

MONTHLY_COVERAGE_SQL = _WL + """
, m AS (
  SELECT *, year(make_timestamp(time * 1000000))::INT AS year,
         month(make_timestamp(time * 1000000))::INT AS month FROM c)
SELECT symbol, granularity, year, month, count(*) AS candles, min(time) AS first_time,
       max(time) AS last_time,
       ((epoch_us(make_timestamp(year, month, 1, 0, 0, 0) + INTERVAL 1 MONTH)
         - epoch_us(make_timestamp(year, month, 1, 0, 0, 0))) // 1000000 // granularity)::BIGINT AS slots,
       count(*) / (((epoch_us(make_timestamp(year, month, 1, 0, 0, 0) + INTERVAL 1 MONTH)
         - epoch_us(make_timestamp(year, month, 1, 0, 0, 0))) // 1000000 // granularity))::DOUBLE AS coverage
FROM m GROUP BY symbol, granularity, year, month"""

STORE_AFTER_INGEST_SQL = _WL + """
SELECT symbol, granularity, time, low, high, open, close, volume,
       make_timestamp(time * 1000000) AS timestamp FROM c"""

REBUILT_MONTH_SQL = _WL + """
SELECT symbol, granularity, time, low, high, open, close, volume,
       make_timestamp(time * 1000000) AS timestamp FROM c
WHERE symbol = 'KRN-USD' AND granularity = 60 AND time >= 1709251200 AND time < 1711929600"""
