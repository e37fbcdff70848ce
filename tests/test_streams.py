"""Streams resumed from their checkpoint equal the batch jobs.

Each landed table is split into time-ordered files. The stream first sees
half of them, stops, then resumes from the same checkpoint after the rest
have landed; its final result must equal the batch job over the whole table.
"""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.compare import assert_same, duck
from wick.operators.candles import dedupe_candles, resample_all
from wick.operators.responses import decode_candles
from wick.plans import feeds, pages, streams
from wick.plans.common import pair_symbols
from wick.streaming import board as sb
from wick.streaming import coarser as sc
from wick.streaming import pages as sp
from wick.streaming import ticks as st
from wick.streaming import trades as stt
from wick.streaming.sources import Versions


def split_feed(spark, src: str, order: str, parts: int, out: str) -> list[str]:
    staged = f"{out}/staged"
    spark.read.parquet(src).repartitionByRange(parts, order).write.parquet(staged)
    return sorted(glob.glob(f"{staged}/part-*.parquet"))


_CLOCK = [1_700_000_000]


def land(files: list[str], folder: str) -> None:
    """Copy files in, each newer than the last, so the stream sees them in order."""
    os.makedirs(folder, exist_ok=True)
    for f in files:
        dst = shutil.copy(f, folder)
        _CLOCK[0] += 10
        os.utime(dst, (_CLOCK[0], _CLOCK[0]))


def same_rows(a, b, round_to: int = 9) -> None:
    def norm(df):
        return df.select([F.round(c, round_to).alias(c) if t == "double" else F.col(c)
                          for c, t in df.dtypes])
    a, b = norm(a), norm(b)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request):
    return str(data_root() / request.param)


def _restarted(spark, scratch, data_dir, table, order, run):
    files = split_feed(spark, f"{data_dir}/{table}.parquet", order, 4, scratch)
    landing = f"{scratch}/landing"
    land(files[:2], landing)
    run(landing)
    land(files[2:], landing)
    return run(landing)


def test_stream_ticks_restart(spark, scratch, data_dir):
    symbols = pair_symbols(spark, data_dir)
    got = _restarted(spark, scratch, data_dir, "ticker_frames", "seq", lambda p: st.stream_ticks(
        spark, p, symbols, f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1))
    want = feeds.parse_tickers(spark, data_dir).join(symbols.select("symbol"), "symbol",
                                                     "left_semi")
    same_rows(got.select(*want.columns), want)


def test_live_price_board_restart(spark, scratch, data_dir):
    symbols = pair_symbols(spark, data_dir)
    got = _restarted(spark, scratch, data_dir, "ticker_frames", "seq", lambda p: st.live_price_board(
        spark, p, symbols, f"{scratch}/board", f"{scratch}/ck", max_files_per_trigger=1))
    want = feeds.latest_prices(spark, data_dir).join(symbols.select("symbol"), "symbol",
                                                     "left_semi")
    same_rows(got, want)


def test_live_candles_restart(spark, scratch, data_dir):
    got = _restarted(spark, scratch, data_dir, "ticker_frames", "seq",
                     lambda p: st.stream_live_candles(spark, p, f"{scratch}/c", f"{scratch}/ck",
                                                      max_files_per_trigger=1))
    same_rows(got, feeds.ticker_candles(spark, data_dir))


def test_live_candles_keep_frames_landing_in_any_order(spark, scratch):
    data_dir = str(data_root() / "sf0.01")
    files = split_feed(spark, f"{data_dir}/ticker_frames.parquet", "seq", 4, scratch)

    def run():
        return st.stream_live_candles(spark, f"{scratch}/landing", f"{scratch}/c", f"{scratch}/ck",
                                      max_files_per_trigger=1)
    land([files[3], files[1]], f"{scratch}/landing")
    run()
    land([files[2], files[0]], f"{scratch}/landing")
    same_rows(run(), feeds.ticker_candles(spark, data_dir))


def test_trade_redelivered_with_another_time_counts_once(spark, scratch):
    def prints(*rows):
        return spark.createDataFrame(rows, "trade_id long, symbol string, ts string, price double, "
                                     "size double, side string, received_at string").selectExpr(
            "trade_id", "symbol", "timestamp(ts) ts", "price", "size", "side",
            "timestamp(received_at) received_at")
    # A first batch without a readable price must not stop the ones after it.
    batches = [prints((1, "A", "2024-01-01 00:00:00", float("nan"), 1.0, "buy", "2024-01-01 00:00:01")),
               prints((2, "A", "2024-01-02 00:00:00", 5.0, 1.0, "buy", "2024-01-02 00:00:01")),
               prints((2, "A", "2024-01-03 00:00:00", 5.0, 1.0, "buy", "2024-01-03 00:00:01"))]
    for i, batch in enumerate(batches):
        stt.apply_trade_batch(batch, i, f"{scratch}/c", f"{scratch}/w")
    assert [r.trades for r in stt.read_trade_candles(spark, f"{scratch}/c").collect()] == [1]


def test_trade_candles_restart(spark, scratch, data_dir):
    got = _restarted(spark, scratch, data_dir, "trade_prints", "received_at",
                     lambda p: stt.stream_trade_candles(spark, p, f"{scratch}/c", f"{scratch}/ck",
                                                        f"{scratch}/w", max_files_per_trigger=1))
    same_rows(got, feeds.build_candles(spark, data_dir), round_to=6)


def test_trade_batch_replay_is_idempotent(spark, scratch, data_dir):
    prints = spark.read.parquet(f"{data_dir}/trade_prints.parquet")
    for _ in range(2):
        stt.apply_trade_batch(prints, 0, f"{scratch}/c", f"{scratch}/w")
    same_rows(stt.read_trade_candles(spark, f"{scratch}/c"), feeds.build_candles(spark, data_dir),
              round_to=6)


def test_ingest_pages_restart_in_reverse_order(spark, scratch, data_dir):
    files = split_feed(spark, f"{data_dir}/candle_pages.parquet", "fetched_at", 4, scratch)
    landing = f"{scratch}/landing"

    def run():
        return sp.stream_ingest_pages(spark, landing, f"{scratch}/store", f"{scratch}/q",
                                      f"{scratch}/ck", f"{scratch}/w", max_files_per_trigger=1)
    # Newest pages land first: the latest fetch must still win.
    land(files[2:], landing)
    run()
    land(files[:2], landing)
    got = run()
    same_rows(got, pages.ingest_landed_pages(spark, data_dir))


def test_finished_minutes_are_final_and_complete(spark, scratch, data_dir):
    from wick.streaming.ticks import read_finished_candles
    got = _restarted(spark, scratch, data_dir, "ticker_frames", "seq",
                     lambda p: st.stream_live_candles(spark, p, f"{scratch}/c", f"{scratch}/ck",
                                                      max_files_per_trigger=1))
    finished = read_finished_candles(spark, f"{scratch}/c")
    keys = finished.select("symbol", "time")
    assert keys.count() == keys.distinct().count()
    same_rows(finished, got.join(keys, ["symbol", "time"], "left_semi").select(*finished.columns))
    newest = got.agg(F.max("time")).first()[0]
    due = got.filter(F.col("time") + 60 <= newest - 600).select("symbol", "time")
    assert due.exceptAll(keys).count() == 0


def test_market_board_with_files_in_any_order_and_restarts(spark, scratch, data_dir):
    files = split_feed(spark, f"{data_dir}/ticker_frames.parquet", "seq", 6, scratch)
    symbols = pair_symbols(spark, data_dir)
    for turn in ([3, 1], [5], [0, 4, 2]):
        land([files[n] for n in turn], f"{scratch}/landing")
        board = sb.stream_market_board(spark, f"{scratch}/landing", symbols, f"{scratch}/board",
                                       f"{scratch}/ck", max_files_per_trigger=1)
    assert_same(board, duck(data_dir), streams.MARKET_BOARD_SQL)


def test_market_board_runs_until_stopped(spark, scratch):
    data_dir = str(data_root() / "sf0.01")
    files = split_feed(spark, f"{data_dir}/ticker_frames.parquet", "seq", 2, scratch)
    land(files[:1], f"{scratch}/landing")
    query = sb.start_market_board(spark, f"{scratch}/landing", pair_symbols(spark, data_dir),
                                  f"{scratch}/board", f"{scratch}/ck",
                                  trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        land(files[1:], f"{scratch}/landing")
        query.processAllAvailable()
        assert query.isActive
        assert_same(sb.read_market_board(spark, f"{scratch}/board"), duck(data_dir),
                    streams.MARKET_BOARD_SQL)
    finally:
        query.stop()


def test_coarser_candles_equal_a_full_resample_after_every_batch(spark, scratch, data_dir):
    files = split_feed(spark, f"{data_dir}/candle_pages.parquet", "fetched_at", 4, scratch)
    seen = []
    # Newest first, one file twice: the latest fetch must still win.
    for batch, n in enumerate([3, 1, 1, 0, 2]):
        page = spark.read.parquet(files[n])
        for _ in range(1 + (n == 0)):  # a replayed batch changes nothing
            sc.update_coarser(page, batch, f"{scratch}/coarser")
        seen.append(files[n])
        minutes = dedupe_candles(decode_candles(spark.read.parquet(*seen))).filter("granularity = 60")
        want = resample_all(minutes)
        same_rows(sc.read_coarser(spark, f"{scratch}/coarser").select(*want.columns), want, round_to=5)
    written = spark.read.parquet(f"{scratch}/coarser/candles")
    assert written.filter("batch = 2").isEmpty()  # repeated pages change no candle


def test_coarser_candles_restart(spark, scratch, data_dir):
    got = _restarted(spark, scratch, data_dir, "candle_pages", "fetched_at",
                     lambda p: sc.stream_coarser_candles(spark, p, f"{scratch}/c", f"{scratch}/ck",
                                                         max_files_per_trigger=1))
    assert_same(got, duck(data_dir), streams.COARSER_CANDLES_SQL)


def test_versions_are_one_file_made_by_many_tasks(spark, scratch):
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "bigint")
    versions = Versions(f"{scratch}/v", "made_by bigint, batch bigint")
    versions.write(spark.range(0, 8, 1, 8).select(task("id").alias("made_by")), 0)
    assert versions.newest(spark).distinct().count() == 8
    assert len(glob.glob(f"{scratch}/v/batch=0/*.parquet")) == 1
