"""Continuous ingest of landed candle pages into the candle store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wick.operators.responses import classify_responses, decode_candles
from wick.schemas import CANDLE_PAGES_SCHEMA
from wick.sources.store import read_candles, upsert_into_store
from wick.streaming.sources import landed_stream, run_to_end, start_batches

_QUARANTINE_COLS = ["response_id", "job_id", "symbol", "granularity", "start_time", "end_time",
                    "fetched_at", "status", "error", "body", "outcome"]


def ingest_batch(pages: DataFrame, batch_id: int, store: str, quarantine: str,
                 work_root: str) -> None:
    """Classify one batch of pages, quarantine the bad ones, upsert the rest.

    The store keeps each row's version (fetched_at, response_id) and an
    upsert keeps the greatest, so applying a batch twice, or batches in any
    order, gives the same store.
    """
    spark = pages.sparkSession
    classified = classify_responses(pages)
    (classified.filter(~F.col("outcome").isin("ok", "no_data")).select(*_QUARANTINE_COLS)
     .write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}"))
    upsert_into_store(spark, store, decode_candles(classified, classified=True),
                      f"{work_root}/batch-{batch_id}")


def start_ingest(spark: SparkSession, pages_path: str, store: str, quarantine: str,
                 checkpoint: str, work_root: str, max_files_per_trigger: int | None = None,
                 trigger: dict | None = None) -> StreamingQuery:
    """Start ingesting landed pages into the partitioned store."""
    return start_batches(
        landed_stream(spark, pages_path, CANDLE_PAGES_SCHEMA, max_files_per_trigger),
        lambda df, i: ingest_batch(df, i, store, quarantine, work_root), checkpoint, trigger)


def stream_ingest_pages(spark: SparkSession, pages_path: str, store: str, quarantine: str,
                        checkpoint: str, work_root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest all landed pages into the partitioned store and return its candles."""
    run_to_end(start_ingest(spark, pages_path, store, quarantine, checkpoint, work_root,
                            max_files_per_trigger))
    return read_candles(spark, store).select(
        "symbol", "granularity", "time", "low", "high", "open", "close", "volume", "timestamp")
