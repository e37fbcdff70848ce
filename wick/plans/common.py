"""Inputs shared by the jobs: landed tables and the candle sets derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wick.operators.candles import stored_candles
from wick.operators.jobs import DEFAULT_AS_OF, validate_jobs
from wick.operators.responses import classify_responses, decode_candles
from wick.session import checkpoint_root, configure
from wick.sources.tables import read_table


def session(spark: SparkSession) -> SparkSession:
    """The session with the engine's settings applied."""
    return configure(spark)


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed REST responses."""
    return read_table(configure(spark), data_dir, "candle_pages")


def classified_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed responses with their outcome and parsed candles."""
    return classify_responses(pages(spark, data_dir))


def decoded_pages(spark: SparkSession, data_dir: str, symbol: str | None = None,
                  granularity: int | None = None) -> DataFrame:
    """Candle copies of the good pages; filters reach the Parquet scan."""
    p = pages(spark, data_dir)
    if symbol is not None:
        p = p.filter(F.col("symbol") == symbol)
    if granularity is not None:
        p = p.filter(F.col("granularity") == granularity)
    return decode_candles(p)


def candle_set(spark: SparkSession, data_dir: str, symbol: str | None = None,
               granularity: int | None = None) -> DataFrame:
    """The stored candle set: one per (symbol, granularity, time), latest fetch winning."""
    return stored_candles(decoded_pages(spark, data_dir, symbol, granularity))


def candle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (symbol, granularity, time) held by good pages."""
    return decoded_pages(spark, data_dir).select("symbol", "granularity", "time").distinct()


def checked_jobs(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every command validated, checkpointed to the shared checkpoint folder.

    One row per submitted command, so the table stays small. Cutting the
    lineage here keeps later filters on ``valid`` from inlining the date
    parsing into every predicate Catalyst pushes down.
    """
    checkpoint_root(configure(spark))
    jobs = read_table(spark, data_dir, "backfill_jobs")
    return validate_jobs(jobs, as_of).checkpoint(eager=True)


def job_ranges(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Closed ranges of the valid commands."""
    return (checked_jobs(spark, data_dir, as_of).filter("valid")
            .select("job_id", "symbol", "granularity", "start_time", "end_time"))


def pair_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct symbols of the landed pair list."""
    from wick.sources.symbols import symbols_from_lines
    return symbols_from_lines(read_table(configure(spark), data_dir, "pair_lines"))


# Reference SQL (DuckDB dialect) over the landed tables registered as views
# under their names. The fragments below define, independently of the Spark
# code, the outcome of each page, the candle copies of good pages and ``c``,
# the latest copy per (symbol, granularity, time). Tests compare jobs with it.
PAGE_OUTCOMES_SQL = """
pages_judged AS (
  SELECT p.*,
    CASE WHEN p.body IS NOT NULL AND json_valid(p.body) THEN
      CASE WHEN json_type(p.body) = 'ARRAY' THEN
        coalesce(list_bool_and([
          json_type(e) = 'ARRAY' AND json_array_length(e) = 6
          AND list_bool_and([json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                             FOR x IN from_json(e, '["JSON"]')])
          FOR e IN from_json(p.body::JSON, '["JSON"]')]), true)
      ELSE false END
    ELSE false END AS body_good
  FROM candle_pages p
),
page_outcomes AS (
  SELECT *, CASE
      WHEN error = 'timeout' THEN 'timeout_error'
      WHEN error IS NOT NULL THEN 'api_failure'
      WHEN status = 404 THEN 'not_found'
      WHEN status = 429 THEN 'rate_limited'
      WHEN status >= 500 THEN 'server_error'
      WHEN status IS NULL OR status <> 200 THEN 'api_failure'
      WHEN NOT body_good THEN 'api_failure'
      WHEN json_array_length(body::JSON) = 0 THEN 'no_data'
      ELSE 'ok' END AS outcome
  FROM pages_judged
)"""

CANDLE_COPIES_SQL = PAGE_OUTCOMES_SQL + """,
good_pages AS (SELECT * FROM page_outcomes WHERE outcome = 'ok'),
copies AS (
  SELECT g.response_id, g.symbol, g.granularity, g.fetched_at,
         trunc((e->>0)::DOUBLE)::BIGINT AS time,
         (e->>1)::DOUBLE AS low, (e->>2)::DOUBLE AS high, (e->>3)::DOUBLE AS open,
         (e->>4)::DOUBLE AS close, (e->>5)::DOUBLE AS volume
  FROM good_pages g, unnest(from_json(g.body::JSON, '["JSON"]')) AS u(e)
)"""

LATEST_CANDLES_SQL = CANDLE_COPIES_SQL + """,
c AS (
  SELECT * FROM copies
  QUALIFY row_number() OVER (PARTITION BY symbol, granularity, time
                             ORDER BY fetched_at DESC, response_id DESC) = 1
)"""

def iso_epoch_sql(x: str) -> str:
    """DuckDB expression: epoch seconds of ISO 8601 text column ``x``, or NULL."""
    return rf"""(CASE WHEN regexp_full_match({x}, '(\d{{4}}-\d{{2}}-\d{{2}})(?:[T ](\d{{2}}:\d{{2}})(?::(\d{{2}})(?:\.\d{{1,9}})?)?(Z|[+-]\d{{2}}:\d{{2}})?)?')
  THEN epoch_us(try_strptime(
         regexp_extract({x}, '^(\d{{4}}-\d{{2}}-\d{{2}})', 1) || ' ' ||
         coalesce(nullif(regexp_extract({x}, '^\d{{4}}-\d{{2}}-\d{{2}}[T ](\d{{2}}:\d{{2}})', 1), ''), '00:00') || ':' ||
         coalesce(nullif(regexp_extract({x}, '^\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}:(\d{{2}})', 1), ''), '00'),
         '%Y-%m-%d %H:%M:%S')) // 1000000
       - CASE WHEN regexp_extract({x}, '([+-]\d{{2}}:\d{{2}})$', 1) = '' THEN 0
              ELSE (CASE WHEN regexp_extract({x}, '([+-])\d{{2}}:\d{{2}}$', 1) = '-' THEN -1 ELSE 1 END)
                   * (regexp_extract({x}, '[+-](\d{{2}}):\d{{2}}$', 1)::INT * 3600
                      + regexp_extract({x}, '[+-]\d{{2}}:(\d{{2}})$', 1)::INT * 60) END
  END)"""


#: Valid commands resolved into closed ranges (as_of 2024-07-01), in DuckDB.
RESOLVED_JOBS_SQL = f"""
jobs_parsed AS (
  SELECT job_id, regexp_replace(pair, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS sym,
         coalesce(granularity, 60) AS gran, start_date, end_date
  FROM backfill_jobs
),
dates AS (
  SELECT *,
    CASE WHEN start_date IS NULL THEN 1325376000 ELSE {iso_epoch_sql("start_date")} END AS s,
    CASE WHEN end_date IS NULL THEN 1719792000
         ELSE least({iso_epoch_sql("end_date")}, 1719792000) END AS e
  FROM jobs_parsed
),
checked AS (
  SELECT *, CASE
      WHEN NOT contains(sym, '-USD') THEN 'bad_pair'
      WHEN gran NOT IN (60, 300, 900, 3600, 21600, 86400) THEN 'bad_granularity'
      WHEN s IS NULL OR e IS NULL THEN 'bad_date'
      WHEN s > e THEN 'inverted' END AS reason
  FROM dates
),
ranges AS (
  SELECT job_id, sym AS symbol, gran::INT AS granularity, s AS start_time, e AS end_time
  FROM checked WHERE reason IS NULL
)"""
