"""Fetching and the end-to-end backfill against a made-up exchange.

The exchange below is made up for the test: it answers every window of
``AAA-USD`` with candles computed from the slot time, rate-limits one window
of ``BBB-USD``, and does not know ``NOPE-USD``.
"""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from wick.plans.collect import backfill
from wick.schemas import CANDLE_PAGES_SCHEMA
from wick.sources.store import read_candles

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def made_up_candle(t: int) -> list:
    base = 100 + (t // 60) % 17
    return [t, base - 1, base + 2, base, base + 1, float((t // 60) % 5)]


class MadeUpExchange:
    def __call__(self, req: dict) -> tuple:
        if req["symbol"] == "NOPE-USD":
            return 404, None, '{"message":"NotFound"}'
        if req["symbol"] == "BBB-USD" and req["start_time"] == 1707523200:
            return 429, None, "slow down"
        times = range(req["start_time"], req["end_time"] + 1, req["granularity"])
        return 200, None, json.dumps([made_up_candle(t) for t in reversed(times)])


def test_backfill_lands_every_reply_and_stores_the_candles(spark, scratch):
    symbols = spark.createDataFrame([("AAA-USD",), ("BBB-USD",), ("NOPE-USD",)], "symbol string")
    report = backfill(spark, symbols, "2024-02-10", "2024-02-11", 60, MadeUpExchange(),
                      f"{scratch}/store", f"{scratch}/work")
    got = {(r.symbol, r.outcome): (r.responses, r.candles) for r in report.collect()}
    assert got == {("AAA-USD", "ok"): (5, 1441), ("BBB-USD", "ok"): (4, 1141),
                   ("BBB-USD", "rate_limited"): (1, 0), ("NOPE-USD", "not_found"): (5, 0)}
    store = read_candles(spark, f"{scratch}/store")
    aaa = store.filter(F.col("symbol") == "AAA-USD").orderBy("time").collect()
    assert [r.time for r in aaa] == list(range(1707523200, 1707609601, 60))
    assert all([r.time, r.low, r.high, r.open, r.close, r.volume] == made_up_candle(r.time)
               for r in aaa)
    assert store.filter(F.col("symbol") == "NOPE-USD").count() == 0


class FlakyExchange(MadeUpExchange):
    """Made up for the test: the first call for one window times out."""

    def __init__(self, flaky_start: int, marker: str):
        self.flaky_start = flaky_start
        self.marker = marker

    def __call__(self, req: dict) -> tuple:
        import os
        if req["start_time"] == self.flaky_start and not os.path.exists(self.marker):
            open(self.marker, "w").close()
            return None, "timeout", None
        return super().__call__(req)


def test_backfill_until_current_retries_until_complete(spark, scratch):
    import datetime as dt
    from wick.plans.collect import backfill_until_current
    data = f"{scratch}/landed"
    spark.createDataFrame([(1, "AAA-USD"), (2, "// BBB-USD"), (3, "NOPE-USD")],
                          "line_no bigint, line string").write.parquet(f"{data}/pair_lines.parquet")
    spark.createDataFrame(
        [(10, "AAA-USD", "2024-02-10", "2024-02-11", 60, "data",
          dt.datetime(2024, 2, 12, tzinfo=dt.timezone.utc)),
         (11, "NOPE-USD", "2024-02-10", "2024-02-10T01:00", 60, "data",
          dt.datetime(2024, 2, 12, tzinfo=dt.timezone.utc))],
        "job_id bigint, pair string, start_date string, end_date string, granularity int, "
        "store_dir string, submitted_at timestamp").write.parquet(f"{data}/backfill_jobs.parquet")
    first = [made_up_candle(t) for t in range(1707523200 + 299 * 60, 1707523200 - 1, -60)]
    spark.createDataFrame(
        [(1, 10, "AAA-USD", 60, 1707523200, 1707523200 + 299 * 60,
          dt.datetime(2024, 2, 12, tzinfo=dt.timezone.utc), 200, None, json.dumps(first))],
        "response_id bigint, job_id bigint, symbol string, granularity int, start_time bigint, "
        "end_time bigint, fetched_at timestamp, status int, error string, body string"
    ).write.parquet(f"{data}/candle_pages.parquet")
    transport = FlakyExchange(1707523200 + 600 * 60, f"{scratch}/flaked")
    store = backfill_until_current(spark, data, as_of="2024-02-11", transport=transport,
                                   work=f"{scratch}/work")
    times = [r.time for r in store.filter(F.col("symbol") == "AAA-USD").orderBy("time").collect()]
    assert times == list(range(1707523200, 1707609601, 60))
    landed = spark.read.parquet(f"{scratch}/work/responses")
    assert landed.filter("error = 'timeout'").count() == 1
    assert landed.filter("symbol = 'NOPE-USD' AND status = 404").count() == 1


class BrokenExchange(MadeUpExchange):
    """Made up for the test: nothing after one moment can be reached."""

    def __call__(self, req: dict) -> tuple:
        return (None, "network", None) if req["start_time"] > 1707523200 + 600 * 60 else super().__call__(req)


def test_backfill_until_current_goes_on_after_an_outage(spark, scratch):
    import datetime as dt
    from wick.plans.collect import backfill_until_current
    data = f"{scratch}/landed"
    spark.createDataFrame([(1, "AAA-USD")], "line_no bigint, line string").write.parquet(
        f"{data}/pair_lines.parquet")
    spark.createDataFrame(
        [(10, "AAA-USD", "2024-02-10", "2024-02-11", 60, "data", dt.datetime(2024, 2, 12))],
        "job_id bigint, pair string, start_date string, end_date string, granularity int, "
        "store_dir string, submitted_at timestamp").write.parquet(f"{data}/backfill_jobs.parquet")
    spark.createDataFrame([], CANDLE_PAGES_SCHEMA).write.parquet(f"{data}/candle_pages.parquet")

    def call(transport) -> list[int]:
        store = backfill_until_current(spark, data, as_of="2024-02-11", transport=transport,
                                       work=f"{scratch}/work")
        return sorted(r.time for r in store.collect())

    assert call(BrokenExchange()) == list(range(1707523200, 1707523200 + 900 * 60, 60))
    assert call(MadeUpExchange()) == list(range(1707523200, 1707609601, 60))
    landed = spark.read.parquet(f"{scratch}/work/responses")
    asked = landed.count()
    assert landed.filter("status = 200").groupBy("start_time").count().filter("count > 1").isEmpty()
    assert len(call(MadeUpExchange())) == 1441
    assert spark.read.parquet(f"{scratch}/work/responses").count() == asked


class YoungExchange(MadeUpExchange):
    """Made up for the test: candles exist from one moment on, before it pages are empty."""

    def __init__(self, first: int):
        self.first = first

    def __call__(self, req: dict) -> tuple:
        status, error, body = super().__call__(req)
        if status == 200:
            kept = [c for c in json.loads(body) if c[0] + req["granularity"] > self.first]
            body = json.dumps(kept)
        return status, error, body


def test_backfill_until_current_covers_listed_symbols_without_a_job(spark, scratch):
    import datetime as dt
    from wick.plans.collect import backfill_until_current
    data, day = f"{scratch}/landed", 1707523200
    submitted = dt.datetime(2024, 2, 12, tzinfo=dt.timezone.utc)
    spark.createDataFrame([(1, "AAA-USD"), (2, "CCC-USD"), (3, "NOPE-USD")],
                          "line_no bigint, line string").write.parquet(f"{data}/pair_lines.parquet")
    spark.createDataFrame(
        [(10, "AAA-USD", "2024-02-10", "2024-02-10T05:00", 3600, "data", submitted)],
        "job_id bigint, pair string, start_date string, end_date string, granularity int, "
        "store_dir string, submitted_at timestamp").write.parquet(f"{data}/backfill_jobs.parquet")
    spark.createDataFrame([], CANDLE_PAGES_SCHEMA).write.parquet(f"{data}/candle_pages.parquet")
    store = backfill_until_current(spark, data, as_of="2024-02-11T06:00:00Z",
                                   transport=YoungExchange(day), work=f"{scratch}/work")
    got = {}
    for row in store.select("symbol", "granularity", "time").collect():
        got.setdefault((row.symbol, row.granularity), []).append(row.time)
    end = day + 30 * 3600
    assert {k: sorted(v) for k, v in got.items()} == {
        ("AAA-USD", 3600): list(range(day, end + 1, 3600)),
        ("CCC-USD", 60): list(range(day, end + 1, 60))}
    landed = spark.read.parquet(f"{scratch}/work/responses")
    assert landed.filter("symbol = 'CCC-USD'").agg(F.min("start_time")).first()[0] == day
    assert landed.filter("symbol = 'NOPE-USD'").isEmpty()
