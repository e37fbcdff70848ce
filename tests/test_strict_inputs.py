"""Text that only looks valid, and replies that never come, are told apart from good input."""

from __future__ import annotations

import urllib.error

from pyspark.sql import functions as F

from wick.functions.timeparse import iso_epoch_seconds
from wick.operators.ticker import frame_quarantine, parse_tickers
from wick.sources import fetch
from wick.sources.store import read_candles, write_candles


def test_date_with_a_trailing_newline_is_no_date(spark):
    df = spark.createDataFrame([("2024-01-01\n",), ("2024-01-01",)], "d string")
    assert [r[0] for r in df.select(iso_epoch_seconds("d")).collect()] == [None, 1704067200]


def test_only_single_objects_with_text_products_are_frames(spark):
    def frame(product: str, price: str) -> str:
        return ('{"channel":"ticker","events":[{"tickers":[{"product_id":%s,"price":%s}]}]}'
                % (product, price))
    # Frames made up for the test: good, two joined, listed, numeric product, bare NaN,
    # and good ones with brackets and more behind them.
    good = frame('"A-USD"', '"1.5"')
    values = [good, good + good, f"{good},{good}", frame("5", '"1.5"'), frame('"A-USD"', "NaN"),
              f"{good}]", f"{good}] trailing", f"{good}],[1", f'{good},"x"', f"[{good}]", "", None]
    frames = spark.createDataFrame(list(enumerate(values)), "seq long, value string").withColumn(
        "ts", F.timestamp_seconds("seq"))
    assert [(r.seq, r.symbol, r.price) for r in parse_tickers(frames).collect()] == [(0, "A-USD", 1.5)]
    reasons = {r.seq: r.reason for r in frame_quarantine(frames).collect()}
    assert reasons == {n: "not_json" for n in range(1, len(values)) if n != 3}


def test_every_failure_becomes_a_reply(monkeypatch):
    request = {"symbol": "A B-USD", "granularity": 60, "start_time": 0, "end_time": 60}
    asked = []

    def fail(failure):
        def urlopen(request, timeout):
            asked.append(request.full_url)
            raise failure
        monkeypatch.setattr(fetch.urllib.request, "urlopen", urlopen)
        return fetch.HttpTransport("http://exchange.invalid")(request)
    assert fail(urllib.error.URLError(TimeoutError())) == (None, "timeout", None)
    assert fail(fetch.http.client.IncompleteRead(b"")) == (None, "network", None)
    assert "/products/A%20B-USD/" in asked[0]


def test_requests_are_spread_over_tasks(spark):
    requests = spark.range(40).selectExpr("id job_id", "'A' symbol", "60 granularity",
                                          "id start_time", "id end_time").coalesce(1)
    got = fetch.fetch_pages(requests, lambda r: (200, None, "[]"), 4)
    assert got.select(F.spark_partition_id()).distinct().count() > 1
    assert got.count() == 40


def test_compaction_keeps_copies(spark, scratch):
    from wick.plans.store_jobs import compact_store
    row = spark.createDataFrame([("A", 60, 0, 1.0, 2.0, 1.0, 2.0, 3.0)],
                                "symbol string, granularity int, time long, low double, "
                                "high double, open double, close double, volume double")
    for _ in range(2):
        write_candles(row, f"{scratch}/store")
    compact_store(spark, f"{scratch}/store", f"{scratch}/work")
    assert read_candles(spark, f"{scratch}/store").count() == 2
