"""Candles as known at an instant, and delays that grow with failures."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import data_root
from tests.test_streams import same_rows
from wick.operators.candles import dedupe_candles
from wick.operators.progress import retry_delays, page_answers
from wick.operators.responses import decode_candles
from wick.operators.versions import candle_versions, known_at

UTC = dt.timezone.utc


def at(minute: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, 0, minute, tzinfo=UTC)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_any_instant_shows_what_pages_fetched_by_then_held(spark, folder):
    pages = spark.read.parquet(f"{data_root() / folder}/candle_pages.parquet")
    versions = candle_versions(decode_candles(pages)).persist()
    times = [t for t, in pages.select("fetched_at").dropna().distinct().orderBy("fetched_at").collect()]
    for instant in (times[0], times[len(times) // 3], times[-2], times[-1]):
        then = dedupe_candles(decode_candles(pages.filter(pages.fetched_at <= instant)))
        shown = known_at(versions, instant)
        same_rows(shown, then.select(*shown.columns))
    versions.unpersist()


def test_values_that_return_make_a_new_version(spark):
    def copy(response, minute, close):
        return (response, "A-USD", 60, 0, 1.0, 9.0, 2.0, close, 5.0, at(minute))
    copies = spark.createDataFrame(
        [copy(1, 1, 3.0), copy(2, 2, 3.0), copy(3, 3, 4.0), copy(5, 4, 3.0), copy(4, 4, 8.0)],
        "response_id long, symbol string, granularity int, time long, low double, high double, "
        "open double, close double, volume double, fetched_at timestamp")
    rows = candle_versions(copies).orderBy("version").selectExpr(
        "version", "close", "minute(valid_from) a", "minute(valid_to) b").collect()
    assert [tuple(r) for r in rows] == [(1, 3.0, 1, 3), (2, 4.0, 3, 4), (3, 3.0, 4, None)]


def test_delays_double_with_the_longer_run_of_failures(spark):
    def answer(response, symbol, start, outcome):
        return (response, 1, symbol, 60, start, start + 60, at(response), outcome)
    classified = spark.createDataFrame([
        answer(1, "A", 0, "timeout_error"), answer(2, "A", 60, "server_error"),
        answer(3, "A", 60, "rate_limited"),
        # Another request's success ends the run of symbol B, but not that of its failed request.
        answer(4, "B", 0, "api_failure"), answer(5, "B", 0, "api_failure"), answer(6, "B", 60, "ok"),
        # A failure before the success no longer counts.
        answer(7, "C", 0, "timeout_error"), answer(8, "C", 0, "no_data"),
        answer(9, None, 0, "timeout_error")],
        "response_id long, job_id long, symbol string, granularity int, start_time long, "
        "end_time long, fetched_at timestamp, outcome string")
    rows = retry_delays(page_answers(classified), 0.5).selectExpr(
        "symbol", "start_time", "request_failures", "symbol_failures", "delay",
        "minute(last_failed_at)").collect()
    assert {tuple(r) for r in rows} == {
        ("A", 0, 1, 3, 2.0, 3), ("A", 60, 2, 3, 2.0, 3), ("B", 0, 2, 0, 1.0, 5), (None, 0, 1, 1, 0.5, 9)}
