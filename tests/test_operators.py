"""Hand-worked cases for the operators, on small rows built here.

All prices, symbols and bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wick.functions.timeparse import iso_epoch_seconds
from wick.operators.candles import (candles_all_granularities, dedupe_candles,
                                    resample_candles)
from wick.operators.intervals import series_gaps
from wick.operators.jobs import validate_jobs
from wick.operators.planning import plan_requests
from wick.operators.ranges import latest_in_range, range_empty_runs
from wick.operators.responses import classify_responses, decode_candles
from wick.operators.ticker import frame_quarantine, latest_prices, parse_tickers
from wick.sources import legacy
from wick.sources.store import read_candles, upsert_into_store, write_candles
from wick.sources.symbols import symbols_from_lines

UTC = dt.timezone.utc
PAGES = ("response_id bigint, job_id bigint, symbol string, granularity int, start_time bigint, "
         "end_time bigint, fetched_at timestamp, status int, error string, body string")


def page(rid, body, status=200, error=None, symbol="AAA-USD", g=60, fetched=1):
    return (rid, 1, symbol, g, 0, 0, dt.datetime(2024, 3, 1, 0, fetched, tzinfo=UTC), status,
            error, body)


OUTCOMES = [
    (200, None, "[[1707569940,1,2.5,1,2,0.1]]", "ok"),
    (200, None, "[]", "no_data"),
    (200, None, ' [ ] ', "no_data"),
    (200, None, '{"message":"x"}', "api_failure"),
    (200, None, "<html>", "api_failure"),
    (200, None, "[[1,2]]", "api_failure"),
    (200, None, '[["1",2,3,4,5,6]]', "api_failure"),
    (200, None, "[[1,2,3,4,5,null]]", "api_failure"),
    (200, None, "[[1,2,3,4,5,6]] trailing", "api_failure"),
    (200, None, "[[1,2,3,4,5,6]]]", "api_failure"),
    (200, None, "[[1,2,3,4,5,6],[1,2", "api_failure"),
    (200, None, None, "api_failure"),
    (200, None, "[[1,2,3,4,5,6,7]]", "api_failure"),
    (200, None, "[[1.5e3,2,3,4,5,6]]", "ok"),
    (400, None, "[]", "api_failure"),
    (404, None, "[]", "not_found"),
    (429, None, "[]", "rate_limited"),
    (503, None, "[]", "server_error"),
    (None, "timeout", None, "timeout_error"),
    (None, "network", None, "api_failure"),
    (None, None, None, "api_failure"),
]


def test_outcomes(spark):
    rows = [page(i, body, status, error) for i, (status, error, body, _) in enumerate(OUTCOMES)]
    got = dict(classify_responses(spark.createDataFrame(rows, PAGES))
               .select("response_id", "outcome").collect())
    assert [got[i] for i in range(len(OUTCOMES))] == [o for *_, o in OUTCOMES]


def overlapping_pages(spark):
    first = ("[[1706745660,101,104,102,103,2.5],[1706745600,100,103,101,102,1],"
             "[1706745540,99,102,100,101,4]]")
    second = "[[1706745900,105,107,106,105,3],[1706745660,101,104,102,103.5,3]]"
    return spark.createDataFrame([page(1, first, fetched=1), page(2, second, fetched=5)], PAGES)


def test_overlapping_pages_across_a_month_end(spark, scratch):
    decoded = decode_candles(overlapping_pages(spark))
    assert decoded.count() == 5
    c = dedupe_candles(decoded)
    rows = {r.time: r for r in c.collect()}
    assert sorted(rows) == [1706745540, 1706745600, 1706745660, 1706745900]
    assert (rows[1706745660].close, rows[1706745660].volume) == (103.5, 3.0)
    write_candles(c, scratch)
    stored = read_candles(spark, scratch)
    months = {(r.year, r.month): r["count"] for r in stored.groupBy("year", "month").count().collect()}
    assert months == {(2024, 1): 1, (2024, 2): 3}
    gaps = series_gaps(c.select("symbol", "granularity", "time")).collect()
    assert [(g.gap_start, g.gap_end, g.slots) for g in gaps] == [(1706745720, 1706745840, 3)]
    hourly = resample_candles(c, 300).orderBy("time").collect()
    assert [(r.time, r.low, r.high, r.open, r.close, r.volume) for r in hourly] == [
        (1706745300, 99, 102, 100, 101, 4), (1706745600, 100, 104, 101, 103.5, 4),
        (1706745900, 105, 107, 106, 105, 3)]


def test_upsert_twice_equals_once_and_latest_wins(spark, scratch):
    c = dedupe_candles(decode_candles(overlapping_pages(spark)))
    older = c.withColumn("close", F.lit(1.0)).withColumn("fetched_at", F.lit(None).cast("timestamp"))
    write_candles(older, f"{scratch}/store")
    for i in range(2):
        upsert_into_store(spark, f"{scratch}/store", c, f"{scratch}/w{i}")
    got = read_candles(spark, f"{scratch}/store").select("time", "close").orderBy("time").collect()
    assert [(r.time, r.close) for r in got] == [
        (1706745540, 101.0), (1706745600, 102.0), (1706745660, 103.5), (1706745900, 105.0)]


def test_symbol_list(spark):
    text = "BTC-USD\n\n// ETH-USD\n  SOL-USD\t\r\n  //XRP-USD\ncbETH-USD\n00-USD\nBTC-USD\n"
    lines = spark.createDataFrame(list(enumerate(text.split("\n"), 1)), "line_no bigint, line string")
    got = {r.symbol: r.first_line for r in symbols_from_lines(lines).collect()}
    assert got == {"BTC-USD": 1, "SOL-USD": 4, "cbETH-USD": 6, "00-USD": 7}


def test_ticker_messages(spark):
    msgs = [
        '{"channel":"ticker","events":[{"tickers":[{"product_id":"AAA-USD","price":"10.5"},'
        '{"product_id":"BBB-USD","price":"2"}]}]}',
        '{"channel":"subscriptions","events":[]}',
        '{"channel":"ticker","events":[{"tickers":[{"product_id":"AAA-USD","price":"11"}]},'
        '{"tickers":[{"product_id":"AAA-USD","price":"9.75"}]}]}',
        "not json",
        '{"channel":"ticker","events":[{"tickers":[{"product_id":"CCC-USD","price":""}]}]}',
        '{"events":[]}',
        None,
    ]
    frames = spark.createDataFrame(
        [(i + 1, dt.datetime(2024, 1, 1, 0, 0, i, tzinfo=UTC), m) for i, m in enumerate(msgs)],
        "seq bigint, ts timestamp, value string")
    ticks = parse_tickers(frames)
    assert ticks.count() == 5
    board = {r.symbol: r.price for r in latest_prices(ticks).collect()}
    assert board == {"AAA-USD": 9.75, "BBB-USD": 2.0}
    reasons = dict(frame_quarantine(frames).select("seq", "reason").collect())
    assert reasons == {4: "not_json", 5: "bad_price", 6: "no_channel", 7: "not_json"}


JOBS = "job_id bigint, pair string, start_date string, end_date string, granularity int"


def test_job_validation(spark):
    jobs = spark.createDataFrame([
        (1, " BTC-USD ", "2024-02-10T12:00", "2024-02-10T13:00", 60),
        (2, "BTC-EUR", None, None, None),
        (3, "BTC-USD", "2024-02-10", "2024-02-10T12:00", 45),
        (4, "BTC-USD", "2024-02-30", None, 60),
        (5, "BTC-USD", "2024-02-11", "2024-02-10", 60),
        (6, "BTC-USD", "2024-02-10T14:00:00+02:00", "2030-01-01", None),
        (7, "BTC-USD", "yesterday", None, 60),
        (8, "BTC-USD", None, None, 86400),
    ], JOBS)
    got = {r.job_id: r for r in validate_jobs(jobs).collect()}
    assert got[1].symbol == "BTC-USD" and (got[1].start_time, got[1].end_time) == (
        1707566400, 1707570000)
    assert [got[i].reason for i in (2, 3, 4, 5, 7)] == [
        "bad_pair", "bad_granularity", "bad_date", "inverted", "bad_date"]
    assert (got[6].start_time, got[6].end_time, got[6].granularity) == (1707566400, 1719792000, 60)
    assert got[8].start_time == 1325376000
    assert got[2].symbol is None and got[2].valid is False


def test_two_symbols_one_day_give_five_requests_each(spark):
    ranges = spark.createDataFrame([(1, "BTC-USDT", 60, 1707523200, 1707609600),
                                    (2, "ETH-USDT", 60, 1707523200, 1707609600)],
                                   "job_id bigint, symbol string, granularity int, "
                                   "start_time bigint, end_time bigint")
    got = plan_requests(ranges).filter("job_id = 1").orderBy("start_time").collect()
    assert [r.slots for r in got] == [300, 300, 300, 300, 241]


@settings(max_examples=25, deadline=None)
@given(start=st.integers(0, 10_000), length=st.integers(-50, 5_000),
       g=st.sampled_from([60, 300, 900]))
def test_requests_hold_every_slot_once(spark, start, length, g):
    end = start + length
    ranges = spark.createDataFrame([(1, "X-USD", g, start, end)],
                                   "job_id bigint, symbol string, granularity int, "
                                   "start_time bigint, end_time bigint")
    reqs = plan_requests(ranges, page_slots=7).collect()
    covered = [s for r in reqs for s in range(r.start_time, r.end_time + 1, g)]
    assert covered == [s for s in range(start, end + 1) if s % g == 0]
    assert all(r.slots <= 7 and r.end_time <= end for r in reqs)
    assert all(r.slots == (r.end_time - r.start_time) // g + 1 for r in reqs)


def test_empty_runs_include_leading_and_trailing(spark):
    ranges = spark.createDataFrame([(1, "A-USD", 60, 0, 600), (2, "A-USD", 60, 1000, 1100),
                                    (3, "A-USD", 60, 61, 119)],
                                   "job_id bigint, symbol string, granularity int, "
                                   "start_time bigint, end_time bigint")
    times = spark.createDataFrame([("A-USD", 60, t) for t in (120, 180, 420, 450)],
                                  "symbol string, granularity int, time bigint")
    got = sorted(tuple(r) for r in range_empty_runs(ranges, times).collect())
    assert got == [(1, 0, 60, 2), (1, 240, 360, 3), (1, 480, 600, 3), (2, 1020, 1080, 2)]


def test_latest_in_range_ranks_newest_first(spark):
    ranges = spark.createDataFrame([(1, "A-USD", 60, 0, 6000)],
                                   "job_id bigint, symbol string, granularity int, "
                                   "start_time bigint, end_time bigint")
    candles = spark.range(0, 100).select(
        F.lit("A-USD").alias("symbol"), F.lit(60).alias("granularity"),
        (F.col("id") * 60).alias("time"), *[F.lit(1.0).alias(c) for c in
                                            ("low", "high", "open", "close", "volume")])
    got = latest_in_range(ranges, candles, n=3).orderBy("rank").collect()
    assert [(r.rank, r.time) for r in got] == [(1, 5940), (2, 5880), (3, 5820)]


def test_all_granularities_equal_direct_builds(spark):
    rows = [(i, "A-USD", dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=37 * i),
             float(i % 11), float(i % 3)) for i in range(2000)]
    trades = spark.createDataFrame(rows, "trade_id bigint, symbol string, ts timestamp, "
                                         "price double, size double")
    from wick.operators.candles import build_candles
    rolled = candles_all_granularities(trades, order=("ts", "trade_id"))
    for g in (300, 3600, 86400):
        direct = build_candles(trades, g, order=("ts", "trade_id"))
        assert rolled.filter(F.col("granularity") == g).exceptAll(direct).count() == 0


def test_iso_dates(spark):
    cases = {"2024-01-01": 1704067200, "2024-01-01T10:00": 1704103200,
             "2024-01-01 10:00:05": 1704103205, "2024-01-01T10:00:00Z": 1704103200,
             "2024-01-01T10:00:00+02:00": 1704096000, "2024-01-01T10:00:00.9-01:30": 1704108600,
             "2024-02-30": None, "2024-01-01T24:00": None, "yesterday": None, "": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = dict(df.select("s", iso_epoch_seconds("s")).collect())
    assert got == cases


def test_monthly_store_with_mixed_types(spark, scratch):
    root = f"{scratch}/_arch/legacy"
    base = [(1706745540, 99.0, 102.0, 100.0, 101.0, 4.0)]
    spark.createDataFrame(base, "time bigint, low double, high double, open double, close double, "
                                "volume double").withColumn(
        "timestamp", F.timestamp_seconds("time")).coalesce(1).write.parquet(
        f"{root}/data/AAA-USD/2024/01.parquet")
    spark.createDataFrame([(1706745600, 100, 103, 101, 102, 1)],
                          "time bigint, low bigint, high bigint, open bigint, close bigint, "
                          "volume bigint").withColumn(
        "timestamp", F.timestamp_seconds("time")).coalesce(1).write.parquet(
        f"{root}/data/AAA-USD/2024/02.parquet")
    spark.range(2).write.parquet(f"{root}/data/AAA-USD/2024/02.parquet/_delta_log")
    rows = legacy.read_monthly_store(spark, root, "data")
    assert dict(rows.dtypes)["low"] == "double"
    got = legacy.import_monthly_store(spark, root, "data").orderBy("time").collect()
    assert [(r.symbol, r.time, r.low) for r in got] == [("AAA-USD", 1706745540, 99.0),
                                                       ("AAA-USD", 1706745600, 100.0)]


if __name__ == "__main__":
    sys.exit(pytest.main([__file__]))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6000), st.integers(0, 400)), min_size=1, max_size=25))
def test_free_runs_match_brute_force(spark, spans):
    from wick.operators.intervals import free_runs
    blockers = [(lo, lo + w) for lo, w in spans]
    df = spark.createDataFrame([("A", lo, hi) for lo, hi in blockers], "k string, lo bigint, hi bigint")
    got = sorted((r.lo, r.hi) for r in free_runs(df, ["k"]).collect())
    blocked = {x for lo, hi in blockers for x in range(lo, hi + 1)}
    first_end = min(hi for _, hi in blockers)
    last_start = max(lo for lo, _ in blockers)
    free = [x for x in range(first_end + 1, last_start) if x not in blocked]
    want = []
    for x in free:
        if want and want[-1][1] == x - 1:
            want[-1] = (want[-1][0], x)
        else:
            want.append((x, x))
    # Only stretches after some blocker's end and before a later start count.
    assert got == want


def test_upsert_candles_replaces_and_is_idempotent(spark):
    from wick.operators.candles import upsert_candles
    cols = "symbol string, granularity int, time bigint, close double"
    existing = spark.createDataFrame([("A", 60, 0, 1.0), ("A", 60, 60, 1.0), ("B", 60, 0, 1.0)], cols)
    incoming = spark.createDataFrame([("A", 60, 60, 2.0), ("A", 60, 120, 2.0)], cols)
    once = upsert_candles(existing, incoming)
    twice = upsert_candles(once, incoming)
    want = {("A", 60, 0, 1.0), ("A", 60, 60, 2.0), ("A", 60, 120, 2.0), ("B", 60, 0, 1.0)}
    assert {tuple(r) for r in once.collect()} == want
    assert sorted(tuple(r) for r in twice.collect()) == sorted(want)


@settings(max_examples=15, deadline=None)
@given(times=st.lists(st.integers(0, 5 * 1440), min_size=0, max_size=40, unique=True),
       spans=st.lists(st.tuples(st.integers(0, 5 * 1440), st.integers(0, 3 * 1440)),
                      min_size=1, max_size=6))
def test_first_available_matches_brute_force(spark, times, spans):
    from wick.operators.ranges import first_available, missing_ranges
    ranges = spark.createDataFrame(
        [(i, "A-USD", 60, lo * 60 + 7, (lo + w) * 60) for i, (lo, w) in enumerate(spans)],
        "job_id bigint, symbol string, granularity int, start_time bigint, end_time bigint")
    cand = spark.createDataFrame([("A-USD", 60, t * 60) for t in times],
                                 "symbol string, granularity int, time bigint")
    got = dict(first_available(ranges, cand).collect())
    want = {}
    for i, (lo, w) in enumerate(spans):
        inside = [t * 60 for t in times if lo * 60 + 7 <= t * 60 <= (lo + w) * 60]
        if inside:
            want[i] = min(inside)
    assert got == want
    assert {r.job_id for r in missing_ranges(ranges, cand).collect()} == set(range(len(spans))) - set(want)


@settings(max_examples=15, deadline=None)
@given(times=st.lists(st.integers(0, 4 * 1440), min_size=0, max_size=60, unique=True),
       spans=st.lists(st.tuples(st.integers(0, 4 * 1440), st.integers(0, 3 * 1440)),
                      min_size=1, max_size=5),
       n=st.integers(1, 12))
def test_latest_in_range_matches_brute_force(spark, times, spans, n):
    ranges = spark.createDataFrame(
        [(i, "A-USD", 60, lo * 60 + 7, (lo + w) * 60) for i, (lo, w) in enumerate(spans)],
        "job_id bigint, symbol string, granularity int, start_time bigint, end_time bigint")
    cand = spark.createDataFrame([("A-USD", 60, t * 60, 1.0, 1.0, 1.0, 1.0, 1.0) for t in times],
                                 "symbol string, granularity int, time bigint, low double, "
                                 "high double, open double, close double, volume double")
    got = sorted((r.job_id, r.time, r.rank) for r in latest_in_range(ranges, cand, n).collect())
    want = []
    for i, (lo, w) in enumerate(spans):
        inside = sorted((t * 60 for t in times if lo * 60 + 7 <= t * 60 <= (lo + w) * 60),
                        reverse=True)[:n]
        want += [(i, t, k + 1) for k, t in enumerate(inside)]
    assert got == sorted(want)


def test_read_symbols_from_a_file_or_one_pair(spark, scratch):
    from wick.sources.symbols import read_symbols
    path = f"{scratch}/pairs.txt"
    with open(path, "w") as f:
        f.write("BTC-USD\n\n// ETH-USD\n  SOL-USD\t\r\n  //XRP-USD\ncbETH-USD\n00-USD\nBTC-USD\n")
    assert {r.symbol for r in read_symbols(spark, path).collect()} == {
        "BTC-USD", "SOL-USD", "cbETH-USD", "00-USD"}
    assert [r.symbol for r in read_symbols(spark, "BTC-USDT").collect()] == ["BTC-USDT"]
    with pytest.raises(ValueError):
        read_symbols(spark, "BTC-EUR")


@settings(max_examples=15, deadline=None)
@given(times=st.lists(st.tuples(st.integers(0, 4 * 1440), st.sampled_from([0, 0, 0, 7])).map(
           lambda p: p[0] * 60 + p[1]), min_size=0, max_size=60, unique=True),
       spans=st.lists(st.tuples(st.integers(0, 4 * 1440 * 60), st.integers(-100, 3 * 1440 * 60)),
                      min_size=1, max_size=5))
def test_range_empty_runs_match_brute_force(spark, times, spans):
    ranges = spark.createDataFrame(
        [(i, "A-USD", 60, lo, lo + w) for i, (lo, w) in enumerate(spans)],
        "job_id bigint, symbol string, granularity int, start_time bigint, end_time bigint")
    cand = spark.createDataFrame([("A-USD", 60, t) for t in times],
                                 "symbol string, granularity int, time bigint")
    got = sorted(tuple(r) for r in range_empty_runs(ranges, cand).collect())
    held = set(times)
    want = []
    for i, (lo, w) in enumerate(spans):
        run = None
        for s in range(lo + (-lo) % 60, lo + w + 1, 60):
            if s in held:
                if run:
                    want.append((i, run[0], run[1], (run[1] - run[0]) // 60 + 1))
                run = None
            else:
                run = (run[0], s) if run else (s, s)
        if run:
            want.append((i, run[0], run[1], (run[1] - run[0]) // 60 + 1))
    assert got == sorted(want)


def test_dedupe_does_not_depend_on_input_order(spark):
    decoded = decode_candles(overlapping_pages(spark))
    a = dedupe_candles(decoded)
    b = dedupe_candles(decoded.repartition(7, F.rand(seed=3)).orderBy(F.rand(seed=5)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_overlapping_pages_range_month_cut_first_and_resume(spark):
    from wick.operators.candles import closed_months, resume_points
    from wick.operators.ranges import first_available, query_range
    c = dedupe_candles(decode_candles(overlapping_pages(spark)))
    day_lo = iso_epoch_seconds(F.lit("2024-01-31"))
    day_hi = iso_epoch_seconds(F.lit("2024-02-01"))
    got = [r.time for r in query_range(c, "AAA-USD", 60, day_lo, day_hi).collect()]
    assert got == [1706745540, 1706745600]
    assert [r.time for r in closed_months(c, "2024-02-15T00:00:00Z").collect()] == [1706745540]
    ranges = spark.createDataFrame([(1, "AAA-USD", 60, 0, 1719792000)],
                                   "job_id bigint, symbol string, granularity int, "
                                   "start_time bigint, end_time bigint")
    assert first_available(ranges, c).collect()[0].first_time == 1706745540
    r = resume_points(c).collect()[0]
    assert (r.last_time, r.next_start, r.candles) == (1706745900, 1706745960, 4)
