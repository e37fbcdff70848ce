"""Coarser candles kept current while one-minute pages land.

Each micro-batch logs its minute candles. Only days that received minutes are
opened, and only coarser candles with a minute whose values changed are written
again, as new rows beside the old ones. Readers take the newest row of each
candle, so none is ever missing while a batch is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wick.functions.grid import bucket_start
from wick.operators.candles import latest_version
from wick.operators.responses import decode_candles
from wick.schemas import CANDLE_PAGES_SCHEMA, GRANULARITIES
from wick.streaming.sources import landed_stream, run_to_end, start_batches

_VALUES = ["low", "high", "open", "close", "volume"]
_NUMBERS = "low double, high double, open double, close double, volume double"
_MINUTES = (f"symbol string, time bigint, {_NUMBERS}, fetched_at timestamp, response_id bigint, "
            "month date, batch bigint")
_COARSER = (f"symbol string, granularity int, time bigint, {_NUMBERS}, candles bigint, "
            "month date, batch bigint")
_DAY = 86400


def _log(rows: DataFrame, batch_id: int, path: str) -> None:
    """Write a batch's rows by month; a replay replaces what its first attempt wrote."""
    (rows.withColumn("month", F.trunc(F.timestamp_seconds("time"), "month"))
     .withColumn("batch", F.lit(batch_id).cast("bigint")).hint("rebalance", "month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month", "batch").parquet(path))


def _changed_candles(minutes: DataFrame, batch_id: int) -> DataFrame:
    """Coarser candles of logged ``minutes``, those that ``batch_id`` changed."""
    copy = F.struct("fetched_at", "response_id", *_VALUES)
    latest = minutes.groupBy("symbol", "time").agg(
        F.max(copy).alias("now"), F.max(F.when(F.col("batch") < batch_id, copy)).alias("was"))
    now, was = (F.struct(*[F.col(f"{side}.{v}") for v in _VALUES]) for side in ("now", "was"))
    targets = F.explode(F.array(*[F.lit(g) for g in GRANULARITIES if g > 60]))
    return (latest.select("symbol", F.col("time").alias("minute"), "now.*",
                          (~now.eqNullSafe(was)).alias("changed"), targets.alias("granularity"))
            .groupBy("symbol", "granularity", bucket_start("minute", "granularity").alias("time"))
            .agg(F.min("low").alias("low"), F.max("high").alias("high"),
                 F.min_by("open", "minute").alias("open"), F.max_by("close", "minute").alias("close"),
                 F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("candles"),
                 F.bool_or("changed").alias("changed"))
            .filter("changed").drop("changed"))


def update_coarser(pages: DataFrame, batch_id: int, table: str) -> None:
    """Bring the coarser candles at ``table`` up to date with one batch of pages.

    A batch builds only on minutes logged by itself and before it, so replaying
    it gives the same rows.
    """
    spark, log = pages.sparkSession, f"{table}/minutes"
    copies = decode_candles(pages.filter(F.col("granularity") == 60))
    _log(latest_version(copies.select("symbol", "time", *_VALUES, "fetched_at", "response_id"),
                        keys=("symbol", "time")), batch_id, log)
    logged = spark.read.schema(_MINUTES).parquet(log).filter(F.col("batch") <= batch_id)
    # A struct, so that a missing symbol matches itself.
    logged = logged.withColumn("day", F.struct("symbol", bucket_start("time", F.lit(_DAY)).alias("start")))
    arrived = logged.filter(F.col("batch") == batch_id)
    # Written as values, so that the scan skips all other months.
    months = [month for month, in arrived.select("month").distinct().collect()]
    if months:
        touched = logged.filter(F.col("month").isin(months)).join(
            arrived.select("day").distinct(), "day", "left_semi")
        _log(_changed_candles(touched, batch_id), batch_id, f"{table}/candles")


def read_coarser(spark: SparkSession, table: str) -> DataFrame:
    """The current coarser candles, one per symbol, granularity and time."""
    rows = spark.read.schema(_COARSER).parquet(f"{table}/candles").drop("month")
    return latest_version(rows, version=("batch",)).drop("batch")


def start_coarser(spark: SparkSession, pages_path: str, table: str, checkpoint: str,
                  max_files_per_trigger: int | None = None,
                  trigger: dict | None = None) -> StreamingQuery:
    """Start keeping coarser candles current as pages land."""
    return start_batches(
        landed_stream(spark, pages_path, CANDLE_PAGES_SCHEMA, max_files_per_trigger),
        lambda df, i: update_coarser(df, i, table), checkpoint, trigger)


def stream_coarser_candles(spark: SparkSession, pages_path: str, table: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the coarser candles up to date with all landed pages and return them."""
    run_to_end(start_coarser(spark, pages_path, table, checkpoint, max_files_per_trigger))
    return read_coarser(spark, table)
