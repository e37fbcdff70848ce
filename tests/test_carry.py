"""As-of joins, quiet slots and full-history plans against brute force.

All trades, ticks and pages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.conftest import data_root
from wick.functions.pagejson import page_candles
from wick.operators.carry import fill_quiet_slots, match_ticks
from wick.operators.planning import plan_full_history
from wick.plans import coverage, feeds

DAY = 86400


def test_each_trade_meets_the_last_tick_before_it(spark):
    rng = random.Random(1)

    def moment(seconds: int) -> dt.datetime:
        return dt.datetime(2024, 1, 1) + dt.timedelta(seconds=seconds)

    # Few ticks over many bins, so that most are carried, and many equal times.
    ticks = [(s, moment(rng.choice([0, 5, 5, 61, 400, 9000])), n, rng.randrange(2), k, rng.choice([0.0, 2.0, 3.5]))
             for n, s in enumerate("AABBab" * 4) for k in range(2)]
    trades = [(n, s, moment(rng.choice([0, 4, 5, 60, 61, 62, 500, 8999, 9000, 20000])), 7.0)
              for n, s in enumerate("ABab?" * 30)]
    got = match_ticks(
        spark.createDataFrame(trades, "trade_id long, symbol string, ts timestamp, price double"),
        spark.createDataFrame(ticks, "symbol string, ts timestamp, seq long, event_pos int, "
                                     "ticker_pos int, price double"), bin_seconds=60).collect()
    want = {}
    for trade_id, symbol, ts, price in trades:
        known = max((t[1:] for t in ticks if t[0] == symbol and t[1] <= ts), default=None)
        want[trade_id] = (symbol, ts, price, *((None,) * 4 if known is None else (
            known[4], known[0], known[1], price / known[4] - 1 if known[4] else None)))
    assert len(got) == len(trades) and {r.trade_id: tuple(r)[1:] for r in got} == want


def test_inputs_are_read_once(spark):
    for job, scans in ((feeds.match_trades_to_ticker, 2), (coverage.fill_quiet_slots, 1)):
        rows = job(spark, str(data_root() / "sf0.001"))
        rows.collect()
        final = rows._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert final.count("FileScan") == scans


def test_quiet_slots_take_the_last_close(spark):
    # One series over several bins with copies, uncovered stretches and windows asked twice.
    g, bins = 60, 1440 * 60

    def page(symbol: str, start: int, end: int, fetched: int, *candles: tuple[int, int]) -> tuple:
        rows = [[t, v, v + 1, v + 0.5, v + 0.25, 9] for t, v in candles]
        return symbol, g, start, end, fetched, 1, str(rows)

    pages = [page("A", 0, 150 * g, 1, (120, 1), (300, 3)), page("A", 0, 150 * g, 2, (120, 2)),
             page("A", 151 * g, 300 * g - g, 1), page("A", bins - 60, bins - 60, 1, (bins - 60, 4)),
             page("A", 2 * bins + 30, 2 * bins + 200, 1), page("A", 61, 62, 1), page("B", 0, 600, 1)]
    got = fill_quiet_slots(spark.createDataFrame(
        pages, "symbol string, granularity int, start_time long, end_time long, fetched_at int, "
               "response_id int, body string").withColumn("_rows", page_candles("body")))
    rows = {r.time: r for r in got.collect()}
    slots = {*range(120, 300 * g, g), bins - 60, *range(2 * bins + 60, 2 * bins + 201, g)}
    assert rows.keys() == slots and got.count() == len(slots)
    for t, row in rows.items():
        close = 4.25 if t >= bins - 60 else 3.25 if t >= 300 else 2.25
        assert row.close == close and row.filled == (t not in (120, 300, bins - 60))
        assert not row.filled or (row.low, row.high, row.open, row.volume) == (close, close, close, 0.0)


def test_full_history_is_planned_from_proven_first_days(spark):
    start, as_of = 10 * DAY, 20 * DAY + 5
    pages = [("known", 10, 14, [15]), ("known", 9, 12, []), ("known", 15, 18, [15, 16]),
             ("hole", 10, 12, []), ("hole", 14, 18, [16]), ("dead", 10, 15, []), ("dead", 16, 20, []),
             ("quiet", 10, 19, []), ("first", 10, 12, [10])]
    answers = spark.createDataFrame(
        [(s, a * DAY, b * DAY, str([[d * DAY, 1, 1, 1, 1, 1] for d in days])) for s, a, b, days in pages],
        "symbol string, start_time long, end_time long, body string").withColumn("_rows", page_candles("body"))
    symbols = spark.createDataFrame([(s,) for s in ("known", "hole", "dead", "quiet", "first", "new")],
                                    "symbol string")
    rows = plan_full_history(symbols, answers, start, as_of).collect()
    assert {r.symbol: r.kind for r in rows} == {"known": "fetch", "hole": "probe", "quiet": "probe",
                                                "first": "fetch", "new": "probe"}
    asked = sorted((r.start_time, r.end_time, r.granularity) for r in rows if r.symbol == "known")
    assert asked[0] == (15 * DAY, 15 * DAY + 299 * 60, 60) and asked[-1][1] == as_of
    assert all(b[0] == a[1] + 60 for a, b in zip(asked, asked[1:], strict=False))
    assert [(r.start_time, r.end_time) for r in rows if r.symbol == "new"] == [(start, as_of)]
    assert plan_full_history(symbols, answers.where(F.lit(False)), start, as_of).count() == 6
