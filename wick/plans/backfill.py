"""Backfill jobs: commands, planning, resuming and the whole backfill."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wick.functions.timeparse import iso_epoch_seconds
from wick.operators.jobs import DEFAULT_AS_OF
from wick.operators.planning import plan_requests as plan_op
from wick.operators.planning import plan_full_history as plan_history
from wick.operators.responses import classify_responses, decode_candles, ingest_report
from wick.plans import common
from wick.session import new_work_dir
from wick.sources.store import read_candles, upsert_into_store
from wick.sources.tables import read_table

_C = ["symbol", "granularity", "time", "low", "high", "open", "close", "volume", "timestamp"]


def validate_backfill_jobs(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                           quarantine: str | None = None) -> DataFrame:
    """Every command checked and resolved; invalid ones go to a quarantine table."""
    jobs = read_table(common.session(spark), data_dir, "backfill_jobs")
    checked = common.checked_jobs(spark, data_dir, as_of)
    quarantine = quarantine or new_work_dir(spark, "job-quarantine")
    (jobs.join(checked.filter(~F.col("valid")).select("job_id", "reason"), "job_id")
     .write.mode("overwrite").parquet(quarantine))
    return checked


def resolve_ranges(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Closed epoch-second ranges of the valid commands."""
    return common.job_ranges(spark, data_dir, as_of)


def plan_requests(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Page requests of at most 300 grid slots for every valid command."""
    return plan_op(common.job_ranges(spark, data_dir, as_of))


def resume_backfill(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Planned requests with no landed response yet, whatever landed status."""
    planned = plan_op(common.job_ranges(spark, data_dir, as_of))
    # Distinct first: retries of one window collapse before the anti join.
    landed = common.pages(spark, data_dir).select("job_id", "start_time", "end_time").distinct()
    return (planned.join(landed, ["job_id", "start_time", "end_time"], "left_anti")
            .select("job_id", "symbol", "granularity", "start_time", "end_time"))


def list_backfill_requests(spark: SparkSession, data_dir: str, start: str = "2024-06-01",
                           as_of: str = DEFAULT_AS_OF, granularity: int = 3600) -> DataFrame:
    """Default backfill plan for every listed symbol from ``start`` to ``as_of``."""
    symbols = common.pair_symbols(spark, data_dir)
    ranges = symbols.select(
        "symbol", F.lit(granularity).alias("granularity"),
        iso_epoch_seconds(F.lit(start)).alias("start_time"),
        iso_epoch_seconds(F.lit(as_of)).alias("end_time"))
    return plan_op(ranges, keys=("symbol", "granularity"))


def backfill_candles(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                     store: str | None = None) -> DataFrame:
    """The whole backfill over landed responses, into an empty store.

    Steps: validate commands (invalid ones quarantined with a reason), plan
    requests, keep the responses of valid jobs as a table, classify them,
    write an ingest report, decode and deduplicate candles, and upsert them
    into the partitioned store. Running it again leaves the store unchanged.
    """
    common.session(spark)
    work = new_work_dir(spark, "backfill")
    store = store or f"{work}/store"
    jobs = read_table(spark, data_dir, "backfill_jobs")
    checked = common.checked_jobs(spark, data_dir, as_of)
    (jobs.join(checked.filter(~F.col("valid")).select("job_id", "reason"), "job_id")
     .write.mode("overwrite").parquet(f"{work}/job_quarantine"))
    valid = checked.filter("valid").select("job_id", "symbol", "granularity", "start_time",
                                           "end_time")
    plan_op(valid).write.mode("overwrite").parquet(f"{work}/requests")
    responses = common.pages(spark, data_dir).join(valid.select("job_id"), "job_id", "left_semi")
    responses.write.mode("overwrite").parquet(f"{work}/responses")
    landed = spark.read.parquet(f"{work}/responses")
    classified = classify_responses(landed).persist(StorageLevel.MEMORY_AND_DISK)
    ingest_report(classified).write.mode("overwrite").parquet(f"{work}/ingest_report")
    upsert_into_store(spark, store, decode_candles(classified, classified=True),
                      f"{work}/staging")
    classified.unpersist()
    return read_candles(spark, store).select(*_C)


def plan_full_history(spark: SparkSession, data_dir: str, start: int = 1325376000,
                      as_of: int = 1719792000) -> DataFrame:
    """The first load of all listed symbols: minute pages, or daily probes where data may begin.

    ``start`` and ``as_of`` are epoch seconds, 2012-01-01 and 2024-07-01 by default.
    """
    daily = common.pages(spark, data_dir).filter(F.col("granularity") == 86400)
    answers = classify_responses(daily).filter(F.col("outcome").isin("ok", "no_data"))
    return plan_history(common.pair_symbols(spark, data_dir), answers, start, as_of)


# Reference SQL (DuckDB) for the jobs above; see wick.plans.common.
_WJ = "WITH " + common.RESOLVED_JOBS_SQL.strip()

CHECKED_COMMANDS_SQL = _WJ + """
SELECT job_id, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN sym END AS symbol,
       CASE WHEN reason IS NULL THEN gran END::INT AS granularity,
       CASE WHEN reason IS NULL THEN s END AS start_time,
       CASE WHEN reason IS NULL THEN e END AS end_time
FROM checked"""

RESOLVED_RANGES_SQL = _WJ + """
SELECT job_id, symbol, granularity, start_time, end_time FROM ranges"""

_PLANNED = """,
firsts AS (
  SELECT *, start_time + ((granularity - start_time % granularity) % granularity) AS first
  FROM ranges),
planned AS (
  SELECT job_id, symbol, granularity, first + k * 300 * granularity AS start_time,
         least(first + k * 300 * granularity + 299 * granularity, end_time) AS end_time
  FROM firsts, unnest(range(0, CASE WHEN first <= end_time
                                     THEN (end_time - first) // (300 * granularity) + 1
                                     ELSE 0 END)) AS t(k))"""

PLANNED_REQUESTS_SQL = _WJ + _PLANNED + """
SELECT job_id, symbol, granularity, start_time, end_time,
       ((end_time - start_time) // granularity + 1)::INT AS slots FROM planned"""

UNLANDED_REQUESTS_SQL = _WJ + _PLANNED + """
SELECT job_id, symbol, granularity, start_time, end_time FROM planned p
WHERE NOT EXISTS (SELECT 1 FROM candle_pages c WHERE c.job_id = p.job_id
                  AND c.start_time = p.start_time AND c.end_time = p.end_time)"""

STORE_AFTER_BACKFILL_SQL = ("WITH " + common.RESOLVED_JOBS_SQL.strip() + ",\n"
                            + common.LATEST_CANDLES_SQL.strip().replace(
                                "FROM candle_pages p",
                                "FROM candle_pages p WHERE p.job_id IN (SELECT job_id FROM ranges)")
                            + """
SELECT symbol, granularity, time, low, high, open, close, volume,
       make_timestamp(time * 1000000) AS timestamp FROM c""")

DEFAULT_PLAN_SQL = """
WITH s AS (
  SELECT DISTINCT regexp_replace(line, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') AS symbol
  FROM pair_lines),
l AS (SELECT symbol FROM s WHERE symbol <> '' AND NOT starts_with(symbol, '//'))
SELECT symbol, 3600 AS granularity, 1717200000 + k * 1080000 AS start_time,
       least(1717200000 + k * 1080000 + 299 * 3600, 1719792000) AS end_time,
       ((least(1717200000 + k * 1080000 + 299 * 3600, 1719792000) - (1717200000 + k * 1080000))
        // 3600 + 1)::INT AS slots
FROM l, unnest(range(0, 3)) AS t(k)"""

FULL_HISTORY_SQL = "WITH " + common.CANDLE_COPIES_SQL.strip() + """,
stripped AS (
  SELECT DISTINCT regexp_replace(line, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') AS symbol
  FROM pair_lines),
listed AS (SELECT symbol FROM stripped WHERE symbol <> '' AND NOT starts_with(symbol, '//')),
firsts AS (SELECT symbol, min(time) AS first FROM copies WHERE granularity = 86400 GROUP BY symbol),
midnights AS (SELECT m FROM unnest(range(1325376000, 1719792001, 86400)) AS u(m)),
unproven AS (
  SELECT DISTINCT l.symbol FROM listed l LEFT JOIN firsts f USING (symbol), midnights
  WHERE m < coalesce(f.first, 1719792001) AND NOT EXISTS (
    SELECT 1 FROM page_outcomes o WHERE o.granularity = 86400 AND o.outcome IN ('ok', 'no_data')
      AND o.symbol = l.symbol AND m BETWEEN o.start_time AND o.end_time)),
chosen AS (
  SELECT l.symbol, u.symbol IS NULL AS known, f.first
  FROM listed l LEFT JOIN firsts f USING (symbol) LEFT JOIN unproven u USING (symbol)),
steps AS (
  SELECT symbol, CASE WHEN known THEN 'fetch' ELSE 'probe' END AS kind,
         CASE WHEN known THEN 60 ELSE 86400 END AS g,
         CASE WHEN known THEN first ELSE 1325376000 END AS s
  FROM chosen WHERE NOT known OR first IS NOT NULL)
SELECT symbol, kind, g::INT AS granularity, t AS start_time, least(t + 299 * g, 1719792000) AS end_time
FROM steps, unnest(range(s, 1719792001, 300 * g)) AS v(t)"""
