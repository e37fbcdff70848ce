"""Trade candles maintained from a stream of trade deliveries.

Each micro-batch keeps, per trade_id, its first delivery (least
received_at), then drops trades already seen in earlier batches by an
anti join with the table of seen trades. That table is partitioned by ranges
of trade_id, so a batch reads only the ranges it touches, and a redelivery is
known whatever time it gives. Late trades may belong to any past minute,
so minute state is not held in memory: each batch combines its new trades
into the candle table, rewriting only the day partitions it touches. Rows
of both tables carry the batch that wrote them, so a replayed batch is not
applied twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wick.operators.trades import dedupe_trades
from wick.schemas import TRADE_PRINTS_SCHEMA
from wick.sources.store import Staged
from wick.streaming.sources import landed_stream, run_to_end, start_batches

#: Trade ids in one partition of the seen trades, which bounds a write task.
IDS_PER_RANGE = 500_000
_SEEN = ("trade_id bigint, symbol string, ts timestamp, price double, size double, side string, "
         "received_at timestamp, id_range bigint, batch bigint")
_KEY = "struct<ts: timestamp, trade_id: bigint, p: double>"
_CANDLES = (f"symbol string, time bigint, low double, high double, _open {_KEY}, _close {_KEY}, "
            "volume double, trades bigint, batch bigint, day date")
_ROW = ["symbol", "time", "day", "low", "high", "_open", "_close", "volume", "trades", "batch"]


def _partial_candles(trades: DataFrame, granularity: int, batch_id: int) -> DataFrame:
    t = F.unix_seconds("ts")
    key = F.struct("ts", "trade_id", F.col("price").alias("p"))
    return (trades.withColumn("time", t - F.pmod(t, F.lit(granularity)))
            .groupBy("symbol", "time")
            .agg(F.min("price").alias("low"), F.max("price").alias("high"),
                 F.min(key).alias("_open"), F.max(key).alias("_close"),
                 F.sum("size").alias("volume"), F.count(F.lit(1)).alias("trades"))
            .withColumn("day", F.to_date(F.timestamp_seconds("time")))
            .withColumn("batch", F.lit(batch_id).cast("bigint")))


def _combine(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("symbol", "time", "day")
            .agg(F.min("low").alias("low"), F.max("high").alias("high"),
                 F.min("_open").alias("_open"), F.max("_close").alias("_close"),
                 F.sum("volume").alias("volume"), F.sum("trades").alias("trades"),
                 F.max("batch").alias("batch")))


def _values(rows: DataFrame, column: str) -> list:
    """The partitions that a batch touches: the few distinct values of ``column``."""
    return [value for value, in rows.select(column).distinct().collect()]


def new_trades(deliveries: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """First deliveries of trades not seen before, recorded in ``seen``."""
    spark = deliveries.sparkSession
    first = (dedupe_trades(deliveries).drop("deliveries")
             .withColumn("id_range", F.floor(F.col("trade_id") / IDS_PER_RANGE).cast("bigint")))
    # Written as values, so that the scan skips all other folders.
    ranges = _values(deliveries.select(
        F.floor(F.col("trade_id") / IDS_PER_RANGE).cast("bigint").alias("id_range")), "id_range")
    try:
        earlier = (spark.read.schema(_SEEN).parquet(seen)
                   .filter((F.col("batch") < batch_id) & F.col("id_range").isin(ranges))
                   .select("trade_id"))
        fresh = first.join(earlier, "trade_id", "left_anti")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        fresh = first
    (fresh.withColumn("batch", F.lit(batch_id).cast("bigint"))
     .repartition("id_range").write.mode("overwrite").partitionBy("id_range", "batch").parquet(seen))
    return spark.read.schema(_SEEN).parquet(seen).filter(F.col("batch") == batch_id)


def apply_trade_batch(deliveries: DataFrame, batch_id: int, table: str, work_root: str,
                      granularity: int = 60) -> None:
    """Combine one batch of trade deliveries into the candle table at ``table``."""
    spark = deliveries.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    trades = new_trades(deliveries, batch_id, f"{work_root}/seen_trades")
    partial = _partial_candles(trades.filter(~F.isnan("price")), granularity, batch_id)
    partial_staged = Staged(partial, spark, f"{work_root}/partial-{batch_id}")
    partial = partial_staged.df
    try:
        existing = spark.read.schema(_CANDLES).parquet(table).filter(
            F.col("day").isin(_values(partial, "day")))
        keys = existing.select("symbol", "time", F.col("batch").alias("_applied"))
        # A key already changed by this batch (a replay) keeps its stored row.
        fresh = (partial.join(keys, ["symbol", "time"], "left")
                 .filter(F.col("_applied").isNull() | (F.col("_applied") < batch_id))
                 .drop("_applied"))
        merged = _combine(existing.select(*_ROW).unionByName(fresh.select(*_ROW)))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        merged = partial.select(*_ROW)
    staged = Staged(merged, spark, f"{work_root}/merged-{batch_id}")
    staged.df.repartition("day").write.mode("overwrite").partitionBy("day").parquet(table)
    staged.remove()
    partial_staged.remove()


def read_trade_candles(spark: SparkSession, table: str, granularity: int = 60) -> DataFrame:
    rows = spark.read.schema(_CANDLES).parquet(table)
    return rows.select("symbol", F.lit(granularity).alias("granularity"), "time", "low", "high",
                       F.col("_open.p").alias("open"), F.col("_close.p").alias("close"),
                       "volume", "trades")


def start_trade_candles(spark: SparkSession, prints_path: str, table: str, checkpoint: str,
                        work_root: str, granularity: int = 60,
                        max_files_per_trigger: int | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Start maintaining trade candles as trade prints arrive."""
    return start_batches(
        landed_stream(spark, prints_path, TRADE_PRINTS_SCHEMA, max_files_per_trigger),
        lambda df, i: apply_trade_batch(df, i, table, work_root, granularity), checkpoint, trigger)


def stream_trade_candles(spark: SparkSession, prints_path: str, table: str, checkpoint: str,
                         work_root: str, granularity: int = 60,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the trade candles up to date with all landed prints and return them."""
    run_to_end(start_trade_candles(spark, prints_path, table, checkpoint, work_root, granularity,
                                   max_files_per_trigger))
    return read_trade_candles(spark, table, granularity)
