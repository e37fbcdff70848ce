"""Coverage jobs: where data starts and ends, and what is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wick.operators import carry
from wick.operators import ranges as R
from wick.operators.intervals import cut_runs, free_runs, series_gaps
from wick.operators.candles import resume_points as resume_op
from wick.operators.jobs import DEFAULT_AS_OF
from wick.plans import common
from wick.session import staged


def first_available(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Earliest landed candle time inside each valid job's range."""
    return R.first_available(common.job_ranges(spark, data_dir, as_of),
                             common.candle_times(spark, data_dir))


def first_data_estimate(spark: SparkSession, data_dir: str,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Start of the 300-minute window of each job that holds its first candle."""
    return R.first_data_estimate(common.job_ranges(spark, data_dir, as_of),
                                 common.candle_times(spark, data_dir))


def missing_symbols(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Valid jobs whose range holds no landed candle."""
    return R.missing_ranges(common.job_ranges(spark, data_dir, as_of),
                            common.candle_times(spark, data_dir))


def resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last held time per series and the start of the next fetch."""
    return resume_op(common.decoded_pages(spark, data_dir))


def find_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing stretches between consecutive candles of every series."""
    return series_gaps(common.candle_times(spark, data_dir))


def job_coverage_gaps(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Runs of empty grid slots in every valid job's range."""
    return R.range_empty_runs(common.job_ranges(spark, data_dir, as_of),
                              staged(common.candle_times(spark, data_dir), "times"))


def refill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests refetching missing slots that no good or empty page covered.

    Missing slots lie strictly between consecutive held times of a series.
    Slots inside the window of a page that answered ``ok`` or ``no_data``
    are known to be empty and are skipped. What remains forms maximal runs,
    each cut into requests of at most 300 slots from its start.

    In slot-index space (time / g) the held slots and the covered windows
    block; the free runs between blockers, clipped to lie strictly between
    the first and the last held time, are the runs to refetch.
    """
    keys = ["symbol", "granularity"]
    classified = common.classified_pages(spark, data_dir)
    # Written once: the sweep below reads the times in several places.
    times = staged(common.candle_times(spark, data_dir), "times")
    g = F.col("granularity").cast("bigint")
    held = (times.filter(F.pmod("time", g) == 0)
            .select(*keys, (F.col("time") / g).cast("bigint").alias("lo"))
            .withColumn("hi", F.col("lo")))
    covered = (classified.filter(F.col("outcome").isin("ok", "no_data"))
               .select(*keys, F.ceil(F.col("start_time") / g).alias("lo"),
                       F.floor(F.col("end_time") / g).alias("hi"))
               .filter(F.col("lo") <= F.col("hi"))
               # Windows fetched many times collapse before the per-bin sweep.
               .distinct())
    extent = times.groupBy(*keys).agg(
        (F.floor(F.min("time") / g) + 1).alias("_first"),
        (F.ceil(F.max("time") / g) - 1).alias("_last"))
    # Sentinels one slot outside the held extent close the first and last runs.
    sentinels = (extent.select(*keys, (F.col("_first") - 1).alias("lo"))
                 .withColumn("hi", F.col("lo"))
                 .unionByName(extent.select(*keys, (F.col("_last") + 1).alias("lo"))
                              .withColumn("hi", F.col("lo"))))
    blockers = held.unionByName(covered.join(extent.select(*keys), keys, "left_semi"))
    runs = free_runs(blockers.unionByName(sentinels), keys).join(extent, keys)
    runs = (runs.select(*keys, F.greatest("lo", "_first").alias("lo"),
                        F.least("hi", "_last").alias("hi"))
            .filter(F.col("lo") <= F.col("hi")))
    return cut_runs(runs, keys)


def fill_quiet_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular candle series: quiet slots filled with the last close, unfetched ones left out."""
    answered = common.classified_pages(spark, data_dir).filter(F.col("outcome").isin("ok", "no_data"))
    return carry.fill_quiet_slots(answered)


# Reference SQL (DuckDB) for the jobs above; see wick.plans.common.
_WJC = ("WITH " + common.RESOLVED_JOBS_SQL.strip() + ",\n" + common.CANDLE_COPIES_SQL.strip()
        + ",\nheld AS (SELECT DISTINCT symbol, granularity, time FROM copies)")

FIRST_TIME_IN_RANGE_SQL = _WJC + """
SELECT r.job_id, min(h.time) AS first_time FROM ranges r JOIN held h
  ON h.symbol = r.symbol AND h.granularity = r.granularity
 AND h.time BETWEEN r.start_time AND r.end_time
GROUP BY r.job_id"""

RANGES_WITHOUT_CANDLES_SQL = _WJC + """
SELECT r.job_id, r.symbol, r.granularity FROM ranges r
WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.symbol = r.symbol
                  AND h.granularity = r.granularity
                  AND h.time BETWEEN r.start_time AND r.end_time)"""

SERIES_RESUME_POINTS_SQL = "WITH " + common.CANDLE_COPIES_SQL.strip() + """
SELECT symbol, granularity, max(time) AS last_time, max(time) + granularity AS next_start,
       count(DISTINCT time) AS candles
FROM copies GROUP BY symbol, granularity"""

SERIES_GAPS_SQL = "WITH " + common.CANDLE_COPIES_SQL.strip() + """,
t AS (SELECT DISTINCT symbol, granularity, time FROM copies),
p AS (SELECT *, lead(time) OVER (PARTITION BY symbol, granularity ORDER BY time) AS t2 FROM t)
SELECT symbol, granularity, time + granularity AS gap_start, t2 - granularity AS gap_end,
       ((t2 - time) // granularity - 1)::BIGINT AS slots
FROM p WHERE t2 - time > granularity"""

RANGE_EMPTY_RUNS_SQL = _WJC + """,
slots AS (
  SELECT r.job_id, r.symbol, r.granularity, s AS slot
  FROM ranges r, unnest(range(
      r.start_time + ((r.granularity - r.start_time % r.granularity) % r.granularity),
      r.end_time + 1, r.granularity)) AS t(s)),
empty AS (
  SELECT s.* FROM slots s LEFT JOIN held h
    ON h.symbol = s.symbol AND h.granularity = s.granularity AND h.time = s.slot
  WHERE h.time IS NULL),
runs AS (
  SELECT *, slot // granularity - row_number() OVER (PARTITION BY job_id ORDER BY slot) AS grp
  FROM empty)
SELECT job_id, min(slot) AS gap_start, max(slot) AS gap_end, count(*) AS slots
FROM runs GROUP BY job_id, grp"""

REFILL_REQUESTS_SQL = "WITH " + common.CANDLE_COPIES_SQL.strip() + """,
t AS (SELECT DISTINCT symbol, granularity, time FROM copies),
p AS (SELECT *, lead(time) OVER (PARTITION BY symbol, granularity ORDER BY time) AS t2 FROM t),
missing AS (
  SELECT symbol, granularity, s AS slot FROM p,
    unnest(range((time // granularity + 1) * granularity,
                 ((t2 + granularity - 1) // granularity) * granularity, granularity)) AS u(s)
  WHERE t2 IS NOT NULL),
left_over AS (
  SELECT m.* FROM missing m WHERE NOT EXISTS (
    SELECT 1 FROM page_outcomes o WHERE o.outcome IN ('ok', 'no_data')
      AND o.symbol = m.symbol AND o.granularity = m.granularity
      AND m.slot BETWEEN o.start_time AND o.end_time)),
runs AS (
  SELECT *, slot // granularity - row_number() OVER (PARTITION BY symbol, granularity
                                                     ORDER BY slot) AS grp FROM left_over),
numbered AS (
  SELECT *, (row_number() OVER (PARTITION BY symbol, granularity, grp ORDER BY slot) - 1) // 300 AS page
  FROM runs)
SELECT symbol, granularity, min(slot) AS start_time, max(slot) AS end_time, count(*)::INT AS slots
FROM numbered GROUP BY symbol, granularity, grp, page"""

QUIET_SLOTS_FILLED_SQL = "WITH " + common.LATEST_CANDLES_SQL.strip() + """,
firsts AS (SELECT symbol, granularity, min(time) AS first FROM c GROUP BY symbol, granularity),
quiet AS (
  SELECT DISTINCT o.symbol, o.granularity, s AS time
  FROM page_outcomes o JOIN firsts f ON f.symbol = o.symbol AND f.granularity = o.granularity,
    unnest(range(((o.start_time + o.granularity - 1) // o.granularity) * o.granularity,
                 o.end_time + 1, o.granularity)) AS u(s)
  WHERE o.outcome IN ('ok', 'no_data') AND s > f.first
    AND NOT EXISTS (SELECT 1 FROM c WHERE c.symbol = o.symbol AND c.granularity = o.granularity
                    AND c.time = s))
SELECT symbol, granularity, time, low, high, open, close, volume, false AS filled FROM c
UNION ALL
SELECT q.symbol, q.granularity, q.time, c.close, c.close, c.close, c.close, 0, true
FROM quiet q ASOF JOIN c ON q.symbol = c.symbol AND q.granularity = c.granularity AND q.time >= c.time"""
