"""Physical plans: pruning, push-down, join strategy and Python nodes."""

from __future__ import annotations

from tests.conftest import data_root
from wick.operators.ranges import query_range
from wick.plans import backfill, coverage, feeds, pages, reads
from wick.plans.collect import fetch_pages
from wick.plans.common import candle_set
from wick.sources.fetch import HttpTransport
from wick.sources.store import read_candles, write_candles

SF = str(data_root() / "sf0.01")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_store_range_query_prunes_partitions_and_pushes_time(spark, scratch):
    write_candles(candle_set(spark, SF), scratch)
    q = query_range(read_candles(spark, scratch), "KRN-USD", 60, 1710028800, 1710892800)
    p = plan_of(q)
    assert "PartitionFilters: [" in p and "symbol" in p.split("PartitionFilters: [")[1][:400]
    part = p.split("PartitionFilters: [")[1].split("]")[0]
    assert "granularity" in part and "year" in part and "month" in part
    assert "PushedFilters: [" in p and "time" in p.split("PushedFilters: [")[1].split("]")[0]
    assert q.count() == reads.candle_range_query(spark, SF).count()


def test_series_query_filters_at_the_page_scan(spark):
    p = plan_of(reads.candle_range_query(spark, SF))
    pushed = p.split("PushedFilters: [")[1].split("]")[0]
    assert "EqualTo(symbol,KRN-USD)" in pushed and "EqualTo(granularity,60)" in pushed


def test_range_jobs_use_no_nested_loop_or_cartesian_join(spark):
    for job in (reads.lookup_ranges, reads.latest_in_range, coverage.first_available,
                coverage.missing_symbols, coverage.job_coverage_gaps, coverage.refill_gaps):
        p = plan_of(job(spark, SF))
        assert "BroadcastNestedLoopJoin" not in p and "CartesianProduct" not in p, job.__name__


def test_only_fetching_runs_python(spark, scratch):
    for job in (backfill.plan_requests, pages.classify_responses, pages.dedupe_candles,
                reads.resample_all_granularities, feeds.parse_tickers,
                feeds.trade_candles_all_granularities, coverage.find_gaps):
        p = plan_of(job(spark, SF))
        assert not any(n in p for n in PYTHON_NODES), job.__name__
    fetched = fetch_pages(spark, SF, transport=HttpTransport(None), landed=f"{scratch}/landed")
    assert fetched.filter("error = 'network'").count() == fetched.count() > 0


def test_newest_pages_use_a_partial_group_limit(spark):
    p = reads.latest_in_range(spark, SF)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in p
