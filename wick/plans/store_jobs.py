"""Jobs that write, read, merge, compact and migrate candle stores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wick.operators.candles import append_candles as append_op
from wick.plans import common
from wick.session import new_work_dir
from wick.sources import legacy
from wick.sources.store import (read_candles, rewrite_partitions, upsert_into_store,
                                write_candles, write_latest)
from wick.sources.tables import read_table

_STORE_COLS = ["symbol", "granularity", "year", "month", "time", "low", "high", "open",
               "close", "volume", "timestamp"]
_C = ["symbol", "granularity", "time", "low", "high", "open", "close", "volume", "timestamp"]
#: Bytes that a file counts as beside its own when Spark deals files out to tasks. At the default
#: of 4 MB a task reads only a few small files, and every task reports to the driver.
_OPEN_COST = "spark.sql.files.openCostInBytes"


def write_candle_store(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Write the deduplicated candles to a fresh partitioned store and read it back.

    The copies of each key are resolved in the same shuffle that lays out
    the store partitions.
    """
    copies = common.decoded_pages(spark, data_dir)
    store = store or f"{new_work_dir(spark, 'write')}/store"
    write_latest(copies, store, mode="append")
    return read_candles(spark, store).select(*_STORE_COLS)


def read_candle_store(spark: SparkSession, store: str) -> DataFrame:
    """Typed candle rows of the store folder at ``store``."""
    common.session(spark)
    return read_candles(spark, store).select(*_STORE_COLS)


def compact_store(spark: SparkSession, store: str, work_root: str | None = None) -> None:
    """Rewrite every fragmented partition of the store as one time-sorted file.

    Partitions already held in one file (as the store writers leave them)
    are not touched, so repeated compaction costs only a footer scan. The rows
    of fragmented partitions are staged outside the store first; dynamic
    partition overwrite then swaps each partition's files at job commit.
    Every row is kept, copies included, so running it twice changes nothing.
    """
    common.session(spark)
    work_root = work_root or new_work_dir(spark, "compact")
    keys = ["granularity", "symbol", "year", "month"]
    rows = read_candles(spark, store, with_versions=True)
    # Taken from the same rows, so that the store's files are listed only once.
    files = rows.select(*keys, F.col("_metadata.file_path").alias("_file"))
    fragmented = (files.groupBy(*keys).agg(F.count_distinct("_file").alias("_files"))
                  .filter(F.col("_files") > 1).select(*keys))
    before = spark.conf.get(_OPEN_COST)
    spark.conf.set(_OPEN_COST, "128k")
    try:
        rewrite_partitions(spark, store, rows.join(fragmented, keys, "left_semi"), work_root,
                           keep_copies=True)
    finally:
        spark.conf.set(_OPEN_COST, before)


def _legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(common.session(spark), data_dir, "candle_store")


def append_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy one-minute rows and decoded page candles in one typed set."""
    leg = legacy.legacy_rows(_legacy(spark, data_dir), "data")
    old = leg.select("symbol", F.lit(60).alias("granularity"), "time", "low", "high", "open",
                     "close", "volume", F.lit("legacy").alias("source"))
    new = common.decoded_pages(spark, data_dir).select(
        "symbol", "granularity", "time", "low", "high", "open", "close", "volume",
        F.lit("pages").alias("source"))
    return append_op(old, new)


def migrate_legacy_store(spark: SparkSession, data_dir: str, root: str = "data",
                         granularity: int = 60, store: str | None = None) -> DataFrame:
    """Import one legacy root into the partitioned store, one row per key."""
    rows = legacy.migrate(_legacy(spark, data_dir), root, granularity)
    store = store or f"{new_work_dir(spark, 'migrate')}/store"
    write_candles(rows, store, mode="append")
    return read_candles(spark, store).select(*_C)


def import_legacy_files(spark: SparkSession, legacy_dir: str, roots: list[str],
                        store: str) -> DataFrame:
    """Merge the month files of all ``roots`` below ``legacy_dir`` into ``store``.

    Of the legacy copies of a candle the one with the greatest path counts. It is
    added where the store holds no such candle and never replaces one that was
    fetched, so importing again changes nothing. Only the partitions that receive
    rows are rewritten.
    """
    common.session(spark)
    rows = reduce(DataFrame.unionByName,
                  [legacy.read_monthly_store(spark, legacy_dir, root) for root in roots])
    upsert_into_store(spark, store, legacy.every_root(rows), new_work_dir(spark, "legacy-import"))
    return read_candles(spark, store).select(*_C)


def upsert_candles(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge landed page candles into the migrated legacy store.

    The legacy rows are written first; the incoming candles then rewrite
    only the partitions they touch, each key keeping the incoming row.
    """
    work = new_work_dir(spark, "upsert")
    store = store or f"{work}/store"
    existing = legacy.migrate(_legacy(spark, data_dir), "data", 60)
    write_candles(existing, store, mode="append")
    incoming = common.decoded_pages(spark, data_dir)
    upsert_into_store(spark, store, incoming, f"{work}/staging")
    return read_candles(spark, store).select(*_C)


def misfiled_legacy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy rows filed under a month other than their own UTC month."""
    return legacy.misfiled(_legacy(spark, data_dir))


def legacy_range_query(spark: SparkSession, data_dir: str, root: str = "data",
                       symbol: str = "KRN-USD", start: str = "2024-02-29",
                       end: str = "2024-03-01") -> DataFrame:
    """The collector's own query on its legacy store: one symbol, both bounds inclusive."""
    rows = _legacy(spark, data_dir)
    lo = F.to_timestamp(F.lit(start))
    hi = F.to_timestamp(F.lit(end))
    return (rows.filter(F.col("path").startswith(f"{root}/{symbol}/")
                        & F.col("timestamp").between(lo, hi))
            .select("time", *[F.col(c).cast("double").alias(c)
                              for c in ("low", "high", "open", "close", "volume")],
                    "timestamp")
            .orderBy("timestamp"))


# Reference SQL (DuckDB) for the jobs above; see wick.plans.common.
_WL = "WITH " + common.LATEST_CANDLES_SQL.strip()

STORED_ROWS_SQL = _WL + """
SELECT symbol, granularity, year(make_timestamp(time * 1000000))::INT AS year,
       month(make_timestamp(time * 1000000))::INT AS month, time, low, high, open, close,
       volume, make_timestamp(time * 1000000) AS timestamp FROM c"""

LEGACY_AND_PAGE_COPIES_SQL = "WITH " + common.CANDLE_COPIES_SQL.strip() + """
SELECT split_part(path, '/', 2) AS symbol, 60 AS granularity, time, low::DOUBLE AS low,
       high::DOUBLE AS high, open::DOUBLE AS open, close::DOUBLE AS close,
       volume::DOUBLE AS volume, 'legacy' AS source
FROM candle_store WHERE starts_with(path, 'data/')
UNION ALL
SELECT symbol, granularity, time, low, high, open, close, volume, 'pages' FROM copies"""

_MIGRATED = """
migrated AS (
  SELECT split_part(path, '/', 2) AS symbol, 60 AS granularity, time,
         arg_max(low::DOUBLE, (path, volume, close)) AS low,
         arg_max(high::DOUBLE, (path, volume, close)) AS high,
         arg_max(open::DOUBLE, (path, volume, close)) AS open,
         arg_max(close::DOUBLE, (path, volume, close)) AS close,
         arg_max(volume::DOUBLE, (path, volume, close)) AS volume
  FROM candle_store WHERE starts_with(path, 'data/')
  GROUP BY split_part(path, '/', 2), time)"""

MIGRATED_LEGACY_SQL = "WITH " + _MIGRATED.strip() + """
SELECT symbol, granularity, time, low, high, open, close, volume,
       make_timestamp(time * 1000000) AS timestamp FROM migrated"""

UPSERTED_STORE_SQL = _WL + "," + _MIGRATED + """
SELECT symbol, granularity, time, low, high, open, close, volume,
       make_timestamp(time * 1000000) AS timestamp FROM c
UNION ALL
SELECT m.symbol, m.granularity, m.time, m.low, m.high, m.open, m.close, m.volume,
       make_timestamp(m.time * 1000000) FROM migrated m
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.symbol = m.symbol AND c.granularity = m.granularity
                  AND c.time = m.time)"""

MISFILED_ROWS_SQL = """
SELECT path, time, split_part(path, '/', 3) || '-' || left(split_part(path, '/', 4), 2) AS path_month,
       strftime(make_timestamp(time * 1000000), '%Y-%m') AS time_month
FROM candle_store
WHERE split_part(path, '/', 3) || '-' || left(split_part(path, '/', 4), 2)
      <> strftime(make_timestamp(time * 1000000), '%Y-%m')"""

LEGACY_SERIES_RANGE_SQL = """
SELECT time, low::DOUBLE AS low, high::DOUBLE AS high, open::DOUBLE AS open,
       close::DOUBLE AS close, volume::DOUBLE AS volume, timestamp
FROM candle_store
WHERE starts_with(path, 'data/KRN-USD/')
  AND epoch_us(timestamp) BETWEEN 1709164800000000 AND 1709251200000000
ORDER BY timestamp"""
