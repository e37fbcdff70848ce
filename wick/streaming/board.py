"""A live market board over a moving 24 hours.

Each micro-batch logs what its ticks add per symbol and minute, with the ticks
themselves in one nested column. A new board is then made of the minutes since
the last one's horizon, and only the minute that the 24 hours begin in is opened.
Of what lies before, a symbol needs its last tick alone, which the previous board
holds. So a batch's work depends on a day's minutes, not on the feed's age, and
ticks may land in any order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wick.operators.ticker import TICK_ORDER, priced_ticks
from wick.schemas import TICKER_FRAMES_SCHEMA
from wick.streaming.sources import Versions, landed_stream, run_to_end, start_batches
from wick.streaming.ticks import listed_ticks

SPAN = dt.timedelta(hours=24)
_TICK = "struct<ts: timestamp, seq: bigint, event_pos: int, ticker_pos: int, price: double>"
_MINUTES = (f"symbol string, minute bigint, ticks bigint, low double, high double, last {_TICK}, "
            f"detail array<{_TICK}>, day date, batch bigint")
#: A row without a symbol keeps the time that the board has reached.
_BOARD = (f"symbol string, last {_TICK}, ago {_TICK}, ticks_24h bigint, low_24h double, "
          "high_24h double, now timestamp, batch bigint")


def _log_minutes(frames: DataFrame, symbols: DataFrame, batch_id: int, path: str) -> None:
    """Write the batch's ticks per symbol and minute; a replay replaces its own files."""
    tick = F.struct(*TICK_ORDER, "price")
    seconds = F.unix_seconds("ts")
    minutes = (priced_ticks(listed_ticks(frames, symbols))
               .groupBy("symbol", (seconds - F.pmod(seconds, F.lit(60))).alias("minute"))
               .agg(F.count(F.lit(1)).alias("ticks"), F.min("price").alias("low"),
                    F.max("price").alias("high"), F.max(tick).alias("last"),
                    F.collect_list(tick).alias("detail")))
    (minutes.withColumn("day", F.to_date(F.timestamp_seconds("minute")))
     .withColumn("batch", F.lit(batch_id).cast("bigint")).repartition("day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch").parquet(path))


def _minutes(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """The logged minutes whose folders match ``pattern``, perhaps none."""
    try:
        return spark.read.schema(_MINUTES).option("basePath", path).parquet(f"{path}/{pattern}")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], _MINUTES)


def _board_at(minutes: DataFrame, before: DataFrame | None, now: dt.datetime) -> DataFrame:
    """The board at ``now`` from logged minutes and the last ticks of an earlier board."""
    cut = F.lit(now - SPAN).cast("timestamp")
    opened = F.unix_seconds(cut) - F.pmod(F.unix_seconds(cut), F.lit(60))
    nothing = (F.lit(0).alias("ticks"), F.lit(None).cast("double").alias("low"),
               F.lit(None).cast("double").alias("high"))
    # ``recent`` says on which side of the cut ticks lie; NULL if they may lie on either.
    parts = minutes.filter(F.col("minute") != opened).select(
        "symbol", (F.col("minute") > opened).alias("recent"), "ticks", "low", "high", "last")
    single = minutes.filter(F.col("minute") == opened).select("symbol", F.explode("detail").alias("t"))
    parts = parts.unionByName(single.select(
        "symbol", (F.col("t.ts") > cut).alias("recent"), F.lit(1).alias("ticks"),
        F.col("t.price").alias("low"), F.col("t.price").alias("high"), F.col("t").alias("last")))
    if before is not None:
        known = before.filter(F.col("symbol").isNotNull())
        parts = parts.unionByName(known.select(
            "symbol", F.lit(None).cast("boolean").alias("recent"), *nothing, "last"))
        parts = parts.unionByName(known.select(
            "symbol", F.lit(False).alias("recent"), *nothing, F.col("ago").alias("last")))
    recent = F.col("recent")
    return parts.groupBy("symbol").agg(
        F.max("last").alias("last"), F.max(F.when(~recent, F.col("last"))).alias("ago"),
        F.coalesce(F.sum(F.when(recent, F.col("ticks"))), F.lit(0)).alias("ticks_24h"),
        F.min(F.when(recent, F.col("low"))).alias("low_24h"),
        F.max(F.when(recent, F.col("high"))).alias("high_24h"))


def update_board(frames: DataFrame, batch_id: int, board: str, symbols: DataFrame,
                 versions: Versions) -> None:
    """Bring the board at ``board`` up to date with one batch of frames.

    Time advances with every frame, of whatever kind. A batch builds only on
    versions before its own, so replaying it gives the same board.
    """
    spark = frames.sparkSession
    log = f"{board}/minutes"
    _log_minutes(frames, symbols, batch_id, log)
    before = versions.before(spark, batch_id)
    reached = None if before is None else before.agg(F.max("now")).first()[0]
    newest = frames.agg(F.max("ts")).first()[0]
    now = max((t for t in (reached, newest) if t is not None), default=None)
    if now is None:
        return
    minutes = _minutes(spark, log, f"day=*/batch={batch_id}")
    if reached is not None:
        # All earlier ticks up to the last cut are in the earlier board.
        first = (reached - SPAN).date()
        days = [str(first + dt.timedelta(days=n)) for n in range((now.date() - first).days + 1)]
        minutes = minutes.filter(F.col("day") < F.lit(first)).unionByName(
            _minutes(spark, log, f"day={{{','.join(days)}}}").filter(F.col("batch") <= batch_id))
    clock = spark.range(1).select(F.lit(None).cast("string").alias("symbol"))
    rows = _board_at(minutes, before, now).unionByName(clock, allowMissingColumns=True)
    versions.write(rows.withColumn("now", F.lit(now).cast("timestamp")), batch_id)


def read_market_board(spark: SparkSession, board: str) -> DataFrame:
    """The newest board: latest price of each symbol, and its last 24 hours."""
    rows = Versions(f"{board}/current", _BOARD).newest(spark)
    ago = F.col("ago.price")
    return rows.filter(F.col("symbol").isNotNull()).select(
        "symbol", F.col("last.price").alias("price"), F.col("last.ts").alias("ts"), "ticks_24h",
        "low_24h", "high_24h", ago.alias("price_24h_ago"),
        (F.try_divide("last.price", ago) - 1).alias("change_24h"))


def start_market_board(spark: SparkSession, frames_path: str, symbols: DataFrame, board: str,
                       checkpoint: str, max_files_per_trigger: int | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep the market board of ``symbols`` up to date until the returned query is stopped.

    ``trigger`` is how often, such as ``{"processingTime": "10 seconds"}``; by
    default the query ends once all landed frames are read. Started again with
    the same folders, it goes on where it stopped.
    """
    versions = Versions(f"{board}/current", _BOARD)
    return start_batches(
        landed_stream(spark, frames_path, TICKER_FRAMES_SCHEMA, max_files_per_trigger),
        lambda df, i: update_board(df, i, board, symbols, versions), checkpoint, trigger)


def stream_market_board(spark: SparkSession, frames_path: str, symbols: DataFrame, board: str,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the market board up to date with all landed frames and return it."""
    run_to_end(start_market_board(spark, frames_path, symbols, board, checkpoint,
                                  max_files_per_trigger))
    return read_market_board(spark, board)
