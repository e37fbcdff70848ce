"""Ticker streams: typed ticks, the live price board and live candles."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wick.operators.ticker import TICK_ORDER, parse_tickers, priced_ticks
from wick.schemas import TICKER_FRAMES_SCHEMA
from wick.sources.symbols import select_symbols
from wick.streaming.sources import Versions, landed_stream, run_to_end, start, start_batches


def listed_ticks(frames: DataFrame, symbols: DataFrame) -> DataFrame:
    """Ticks of listed symbols."""
    return select_symbols(parse_tickers(frames), symbols)


def start_ticks(spark: SparkSession, frames_path: str, symbols: DataFrame, out: str,
                checkpoint: str, max_files_per_trigger: int | None = None,
                trigger: dict | None = None) -> StreamingQuery:
    """Start writing typed ticks of listed symbols to the Parquet folder ``out``.

    The file sink records committed files in its own log, so readers of
    ``out`` see each tick exactly once, also across restarts.
    """
    frames = landed_stream(spark, frames_path, TICKER_FRAMES_SCHEMA, max_files_per_trigger)
    return start(listed_ticks(frames, symbols).writeStream.format("parquet").option("path", out),
                 checkpoint, trigger)


def stream_ticks(spark: SparkSession, frames_path: str, symbols: DataFrame, out: str,
                 checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Write the typed ticks of all landed frames and return those in ``out``."""
    run_to_end(start_ticks(spark, frames_path, symbols, out, checkpoint, max_files_per_trigger))
    return spark.read.parquet(out)


_BOARD = ("symbol string, ts timestamp, seq bigint, event_pos int, ticker_pos int, price double, "
          "batch bigint")


def _board_row():
    return F.max(F.struct(*[F.col(c) for c in TICK_ORDER], F.col("price"))).alias("_l")


def _board_rows(rows: DataFrame) -> DataFrame:
    """One row per symbol: the tick with the greatest order key."""
    return (rows.groupBy("symbol").agg(_board_row())
            .select("symbol", *[F.col(f"_l.{c}").alias(c) for c in TICK_ORDER],
                    F.col("_l.price").alias("price")))


def _versions(board: str) -> Versions:
    return Versions(f"{board}/current", _BOARD)


def read_board(spark: SparkSession, board: str) -> DataFrame:
    """The board table: the newest complete version, one row per symbol."""
    return _versions(board).newest(spark).select("symbol", "price", "ts", "seq")


def _write_board_batch(df: DataFrame, batch_id: int, board: str, versions: Versions) -> None:
    """Log one batch's changed symbols and write the complete board after it.

    The board holds one row per listed symbol, so writing it whole per batch
    stays small. Version ``batch_id`` is built only from versions before it,
    so a replayed batch rewrites the same version.
    """
    spark = df.sparkSession
    log = f"{board}/log/batch={batch_id}"
    df.write.mode("overwrite").parquet(log)
    # Read back, so that the stateful query behind the batch runs once.
    rows = spark.read.schema(df.schema).parquet(log)
    earlier = versions.before(spark, batch_id)
    versions.write(_board_rows(rows if earlier is None else earlier.unionByName(rows)), batch_id)


def start_price_board(spark: SparkSession, frames_path: str, symbols: DataFrame, board: str,
                      checkpoint: str, max_files_per_trigger: int | None = None,
                      trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the price board of listed symbols.

    The state store holds one row per symbol. Each micro-batch emits the
    symbols it changed (update mode); they are logged under
    ``log/batch=<id>`` and merged into a new complete version of the board
    table under ``current/batch=<id>``, keyed by symbol. A replay overwrites
    the same folders. :func:`read_board` reads the newest version.
    """
    frames = landed_stream(spark, frames_path, TICKER_FRAMES_SCHEMA, max_files_per_trigger)
    agg, versions = _board_rows(priced_ticks(listed_ticks(frames, symbols))), _versions(board)
    return start(agg.writeStream.outputMode("update").foreachBatch(
        lambda df, i: _write_board_batch(df, i, board, versions)), checkpoint, trigger)


def live_price_board(spark: SparkSession, frames_path: str, symbols: DataFrame, board: str,
                     checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the price board up to date with all landed frames and return it."""
    run_to_end(start_price_board(spark, frames_path, symbols, board, checkpoint,
                                 max_files_per_trigger))
    return read_board(spark, board)


#: Rows of the candle log: one batch's share of a minute, with the ordered keys
#: of its first and last tick.
_KEY = "struct<ts: timestamp, seq: bigint, event_pos: int, ticker_pos: int, p: double>"
_LOG = (f"symbol string, time bigint, low double, high double, _open {_KEY}, _close {_KEY}, "
        "ticks bigint, batch bigint, day date")
_FINISHED = ("symbol string, granularity int, time bigint, low double, high double, open double, "
             "close double, volume double, ticks bigint, batch bigint")


def partial_candles(ticks: DataFrame, granularity: int = 60) -> DataFrame:
    """What a batch of ticks adds to each candle it touches."""
    key = F.struct(*[F.col(c) for c in TICK_ORDER], F.col("price").alias("p"))
    t = F.unix_seconds("ts")
    return (priced_ticks(ticks).groupBy("symbol", (t - F.pmod(t, F.lit(granularity))).alias("time"))
            .agg(F.min("price").alias("low"), F.max("price").alias("high"),
                 F.min(key).alias("_open"), F.max(key).alias("_close"),
                 F.count(F.lit(1)).alias("ticks")))


def merge_partials(rows: DataFrame, granularity: int = 60) -> DataFrame:
    """Whole candles from partial ones, whatever the order their ticks came in."""
    return (rows.groupBy("symbol", "time")
            .agg(F.min("low").alias("low"), F.max("high").alias("high"),
                 F.min("_open").alias("_open"), F.max("_close").alias("_close"),
                 F.sum("ticks").alias("ticks"))
            .select("symbol", F.lit(granularity).alias("granularity"), "time", "low", "high",
                    F.col("_open.p").alias("open"), F.col("_close.p").alias("close"),
                    F.lit(None).cast("double").alias("volume"), "ticks"))


def _log(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(_LOG).parquet(f"{table}/log")


def read_live_candles(spark: SparkSession, table: str, granularity: int = 60) -> DataFrame:
    """Live candles: every minute seen so far, merged from its batches."""
    return merge_partials(_log(spark, table), granularity)


def read_finished_candles(spark: SparkSession, table: str) -> DataFrame:
    """The minutes already published, each as its latest batch published it."""
    rows = spark.read.schema(_FINISHED).parquet(f"{table}/finished")
    names = [c for c in rows.columns if c not in ("symbol", "time", "batch")]
    last = F.max(F.struct("batch", *names)).alias("_r")
    return rows.groupBy("symbol", "time").agg(last).select(
        *[c if c in ("symbol", "time") else F.col(f"_r.{c}").alias(c)
          for c in rows.columns if c != "batch"])


def _write_candle_batch(df: DataFrame, batch_id: int, table: str, granularity: int,
                        delay_seconds: int) -> None:
    """Log one batch's partial candles and publish the minutes it finishes.

    The horizon is the newest minute start seen so far minus the delay; a
    minute is finished once its end is at or before the horizon. A finished
    minute that a late tick changes is published again. Each batch records
    its horizon, so a replayed batch recomputes the same minutes.
    """
    spark = df.sparkSession
    # The log is partitioned by the minute's UTC day, so publishing reads only
    # the days of the minutes it needs.
    (df.withColumn("day", F.to_date(F.timestamp_seconds("time")))
     .write.mode("overwrite").partitionBy("day").parquet(f"{table}/log/batch={batch_id}"))
    log = _log(spark, table).filter(F.col("batch") <= batch_id)
    changed = log.filter(F.col("batch") == batch_id).select("symbol", "time", "day")
    now = changed.agg(F.max("time")).first()[0]
    try:
        prev_seen, prev_upto = (spark.read.schema("seen bigint, upto bigint, batch bigint")
                                .parquet(f"{table}/horizon").filter(F.col("batch") < batch_id)
                                .agg(F.max("seen"), F.max("upto")).first())
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        prev_seen, prev_upto = None, None
    seen = max((v for v in (prev_seen, now) if v is not None), default=None)
    upto = None if seen is None else max(seen - delay_seconds, prev_upto or 0)
    if upto is not None:
        end = F.col("time") + granularity
        due = log.filter((end <= upto) & (F.col("day") <= F.to_date(F.timestamp_seconds(F.lit(upto)))))
        if prev_upto is not None:
            since = F.to_date(F.timestamp_seconds(F.lit(prev_upto - granularity)))
            late = changed.filter(end <= prev_upto)
            due = due.filter((end > prev_upto) & (F.col("day") >= since)).unionByName(
                due.filter(end <= prev_upto).join(late, ["symbol", "time", "day"], "left_semi")
                .select(*due.columns))
        (merge_partials(due, granularity)
         .write.mode("overwrite").parquet(f"{table}/finished/batch={batch_id}"))
    (spark.createDataFrame([(seen, upto)], "seen bigint, upto bigint")
     .write.mode("overwrite").parquet(f"{table}/horizon/batch={batch_id}"))


def start_live_candles(spark: SparkSession, frames_path: str, table: str, checkpoint: str,
                       granularity: int = 60, delay: str = "10 minutes",
                       max_files_per_trigger: int | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Start building candles from the ticker feed.

    Frames may land in any order: each micro-batch logs its partial candles
    under ``log/batch=<id>``, and minutes are merged from all batches, so no
    tick is ever too late. Minutes whose end lies ``delay`` behind the newest
    one seen are written to ``finished``.
    """
    delay_seconds = _seconds(delay)
    return start_batches(
        landed_stream(spark, frames_path, TICKER_FRAMES_SCHEMA, max_files_per_trigger),
        lambda df, i: _write_candle_batch(partial_candles(parse_tickers(df), granularity), i, table,
                                          granularity, delay_seconds), checkpoint, trigger)


def stream_live_candles(spark: SparkSession, frames_path: str, table: str, checkpoint: str,
                        granularity: int = 60, delay: str = "10 minutes",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Build candles from all landed frames and return every minute."""
    run_to_end(start_live_candles(spark, frames_path, table, checkpoint, granularity, delay,
                                  max_files_per_trigger))
    return read_live_candles(spark, table, granularity)


def _seconds(delay: str) -> int:
    """Seconds of a delay such as '10 minutes' or '30 seconds'."""
    amount, unit = delay.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s").lower()]
    return int(amount) * scale
