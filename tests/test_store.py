"""Physical layout of the candle store and partition-scoped rewrites."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import data_root
from wick.plans import common, coverage, pages
from wick.plans.store_jobs import compact_store, import_legacy_files, read_candle_store
from wick.sources.store import _store_frame, read_candles, upsert_into_store, write_candles

SF = str(data_root() / "sf0.01")


def partition_files(store: str) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for f in glob.glob(f"{store}/granularity=*/symbol=*/year=*/month=*/*.parquet"):
        out.setdefault(os.path.dirname(f), []).append(f)
    return out


def snapshot(store: str) -> dict[str, tuple]:
    return {d: tuple(sorted((os.path.basename(f), os.stat(f).st_mtime_ns) for f in fs))
            for d, fs in partition_files(store).items()}


def test_write_sorts_each_partition_into_one_file(spark, scratch):
    c = common.candle_set(spark, SF)
    write_candles(c, f"{scratch}/s")
    parts = partition_files(f"{scratch}/s")
    assert parts and all(len(fs) == 1 for fs in parts.values())
    for fs in parts.values():
        table = pq.read_table(fs[0])
        times = table.column("time").to_pylist()
        assert times == sorted(times)
        ts_type = table.schema.field("timestamp").type
        assert str(ts_type).startswith("timestamp[us")
    assert read_candles(spark, f"{scratch}/s").count() == c.count()


def test_compaction_keeps_rows_and_leaves_one_sorted_file(spark, scratch):
    c = common.candle_set(spark, SF)
    store = f"{scratch}/s"
    (_store_frame(c).repartition(40).write.partitionBy("granularity", "symbol", "year", "month")
     .parquet(store))
    read_candle_store(spark, store).write.parquet(f"{scratch}/before")
    before = spark.read.parquet(f"{scratch}/before")
    assert any(len(fs) > 1 for fs in partition_files(store).values())
    for i in range(2):
        compact_store(spark, store, f"{scratch}/w{i}")
        parts = partition_files(store)
        assert all(len(fs) == 1 for fs in parts.values())
        for fs in parts.values():
            times = pq.read_table(fs[0]).column("time").to_pylist()
            assert times == sorted(times)
        after = read_candle_store(spark, store)
        assert after.count() == before.count()
        assert after.exceptAll(before).count() == 0 and before.exceptAll(after).count() == 0


def test_upsert_rewrites_only_touched_partitions(spark, scratch):
    c = common.candle_set(spark, SF)
    store = f"{scratch}/s"
    write_candles(c, store)
    before = snapshot(store)
    one = c.filter((F.col("symbol") == "KRN-USD") & (F.col("granularity") == 60)
                   & (F.month(F.timestamp_seconds("time")) == 3))
    changed = one.withColumn("close", F.col("close") + 1).withColumn(
        "fetched_at", F.col("fetched_at") + F.expr("INTERVAL 1 DAY"))
    upsert_into_store(spark, store, changed, f"{scratch}/w")
    after = snapshot(store)
    touched = {d for d in after if before.get(d) != after[d]}
    assert touched == {d for d in after if "symbol=KRN-USD" in d and "granularity=60" in d
                       and "month=3" in d.split("/")[-1] and "year=2024" in d}
    got = read_candles(spark, store).join(changed.select("symbol", "granularity", "time",
                                                         F.col("close").alias("want")),
                                          ["symbol", "granularity", "time"])
    assert got.filter(F.col("close") != F.col("want")).count() == 0


def test_rebuild_clears_a_month_without_landed_candles(spark, scratch):
    store = f"{scratch}/s"
    # Made up for the test: no page was ever landed for this symbol.
    write_candles(spark.createDataFrame(
        [("GONE-USD", 60, 1709251200, 1.0, 2.0, 1.0, 2.0, 3.0),
         ("GONE-USD", 60, 1711929600, 1.0, 2.0, 1.0, 2.0, 3.0)],
        "symbol string, granularity int, time bigint, low double, high double, open double, "
        "close double, volume double"), store)
    assert pages.rebuild_store_month(spark, SF, symbol="GONE-USD", store=store).count() == 0
    assert [r.time for r in read_candles(spark, store).collect()] == [1711929600]


def test_rebuild_month_touches_only_that_partition(spark, scratch):
    store = f"{scratch}/s"
    write_candles(common.candle_set(spark, SF), store)
    before = snapshot(store)
    rows = pages.rebuild_store_month(spark, SF, store=store)
    after = snapshot(store)
    touched = {d for d in after if before.get(d) != after[d]}
    assert len(touched) == 1
    assert all("symbol=KRN-USD" in d and "month=3" in d and "granularity=60" in d for d in touched)
    assert set(after) == set(before)
    assert rows.count() > 0


def test_first_data_estimate_is_never_late_and_within_one_window(spark):
    est = coverage.first_data_estimate(spark, SF)
    first = coverage.first_available(spark, SF)
    ranges = common.job_ranges(spark, SF)
    j = est.join(first, "job_id").join(ranges, "job_id")
    assert j.count() == first.count()
    bad = j.filter((F.col("estimate_time") > F.col("first_time"))
                   | (F.col("estimate_time") < F.col("first_time") - 18000)
                   | (F.col("estimate_time") < F.col("start_time")))
    assert bad.count() == 0


def test_backfill_rerun_leaves_the_store_unchanged(spark, scratch):
    from wick.plans import backfill
    store = f"{scratch}/store"
    first = backfill.backfill_candles(spark, SF, store=store)
    first.write.parquet(f"{scratch}/first")
    again = backfill.backfill_candles(spark, SF, store=store)
    before = spark.read.parquet(f"{scratch}/first")
    assert again.count() == before.count()
    assert again.exceptAll(before).count() == 0


def test_ingesting_twice_equals_once(spark, scratch):
    store = f"{scratch}/store"
    once = pages.ingest_landed_pages(spark, SF, store=store)
    once.write.parquet(f"{scratch}/once")
    twice = pages.ingest_landed_pages(spark, SF, store=store)
    before = spark.read.parquet(f"{scratch}/once")
    assert twice.count() == before.count() and twice.exceptAll(before).count() == 0


def test_compacting_a_compact_store_touches_no_file(spark, scratch):
    c = common.candle_set(spark, SF)
    store = f"{scratch}/s"
    (_store_frame(c).repartition(20).write.partitionBy("granularity", "symbol", "year", "month")
     .parquet(store))
    compact_store(spark, store, f"{scratch}/w0")
    before = snapshot(store)
    compact_store(spark, store, f"{scratch}/w1")
    assert snapshot(store) == before


def test_compaction_reads_many_small_files_in_few_tasks(spark, scratch):
    store = f"{scratch}/s"
    # Candles made up for the test, each in a file of its own.
    (_store_frame(spark.range(200).selectExpr(
        "'A-USD' symbol", "60 granularity", "1704067200 + 60 * id time", "1D low", "2D high", "1D open",
        "2D close", "3D volume")).repartitionByRange(200, "time")
     .write.partitionBy("granularity", "symbol", "year", "month").parquet(store))
    assert len(next(iter(partition_files(store).values()))) > 150
    cost, most = (spark.conf.get(f"spark.sql.files.{c}") for c in ("openCostInBytes", "maxPartitionBytes"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16m")
    spark.sparkContext.setJobGroup("compaction", "compaction")
    try:
        compact_store(spark, store, f"{scratch}/w")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", most)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("compaction")
              for s in tracker.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages if s) <= 16
    assert spark.conf.get("spark.sql.files.openCostInBytes") == cost
    assert [len(fs) for fs in partition_files(store).values()] == [1]
    assert read_candles(spark, store).count() == 200


def test_reader_skips_log_and_hidden_folders(spark, scratch):
    store = f"{scratch}/s"
    c = common.candle_set(spark, SF)
    write_candles(c, store)
    part = sorted(partition_files(store))[0]
    spark.range(5).write.parquet(f"{part}/_delta_log")
    spark.range(5).write.parquet(f"{store}/.staging")
    assert read_candles(spark, store).count() == c.count()


def test_legacy_import_adds_to_a_filled_store(spark, scratch):
    # Files made up for the test: whole numbers in one month, an archive root, odd symbols.
    def month_file(path: str, kind: str, *rows: tuple) -> None:
        schema = "time bigint, " + ", ".join(f"{c} {kind}" for c in ("low", "high", "open", "close", "volume"))
        (spark.createDataFrame(rows, schema).selectExpr("*", "timestamp_seconds(time) timestamp")
         .coalesce(1).write.mode("append").parquet(f"{scratch}/old/{path}"))

    t = 1704067200
    month_file("data/A B%2+C-USD/2024/01.parquet", "bigint", (t, 1, 2, 1, 2, 3), (t + 60, 1, 2, 1, 2, 3))
    month_file("data/A B%2+C-USD/2024/02.parquet", "double", (t + 86400 * 31, 1.5, 2.5, 1.5, 2.5, 3.5))
    month_file("data/A B%2+C-USD/2024/02.parquet/_delta_log", "double", (5, 0.0, 0.0, 0.0, 0.0, 0.0))
    month_file("_arch/cbX-USD/2024/01.parquet", "double", (t, 7.0, 8.0, 7.0, 8.0, 9.0))
    fetched = spark.createDataFrame(
        [("A B%2+C-USD", 60, s, 5.0, 6.0, 5.0, 6.0, 1.0, 1) for s in (t + 60, t + 120)],
        "symbol string, granularity int, time bigint, low double, high double, open double, close double, "
        "volume double, response_id bigint").selectExpr("*", "timestamp_seconds(time) fetched_at",
                                                        "timestamp_seconds(time) timestamp")
    upsert_into_store(spark, f"{scratch}/store", fetched, f"{scratch}/work")
    for _ in range(2):
        found = import_legacy_files(spark, f"{scratch}/old", ["data", "_arch"], f"{scratch}/store")
        assert {(r.symbol, r.granularity, r.time): r.low for r in found.collect()} == {
            ("A B%2+C-USD", 60, t): 1.0, ("A B%2+C-USD", 60, t + 60): 5.0,
            ("A B%2+C-USD", 60, t + 120): 5.0, ("A B%2+C-USD", 60, t + 86400 * 31): 1.5,
            ("cbX-USD", 86400, t): 7.0}
