"""Landed REST responses: outcomes, decoded candles and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wick.functions.pagejson import page_candles, response_outcome
from wick.schemas import RETRYABLE_OUTCOMES


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``outcome``, ``candles`` (count, 0 unless ok) and the parsed rows.

    The parsed array ``_rows`` is kept so later operators parse each body once;
    drop it before output.
    """
    parsed = responses.withColumn("_rows", page_candles("body"))
    outcome = response_outcome("status", "error", "_rows")
    return (parsed.withColumn("outcome", outcome)
            .withColumn("candles", F.when(F.col("outcome") == "ok", F.size("_rows"))
                        .otherwise(F.lit(0)).cast("int")))


def decode_candles(responses: DataFrame, classified: bool = False) -> DataFrame:
    """One row per candle of every good page, copies kept.

    Positions on the wire are [time, low, high, open, close, volume]. Output:
    response_id, symbol, granularity, time, low, high, open, close, volume,
    timestamp, fetched_at.
    """
    df = responses if classified else classify_responses(responses)
    good = df.filter(F.col("outcome").isin("ok", "no_data"))
    rows = good.select("response_id", "symbol", "granularity", "fetched_at",
                       F.explode("_rows").alias("_c"))
    c = F.col("_c")
    return rows.select(
        "response_id", "symbol", "granularity",
        c[0].cast("bigint").alias("time"),
        c[1].alias("low"), c[2].alias("high"), c[3].alias("open"),
        c[4].alias("close"), c[5].alias("volume"),
        F.timestamp_seconds(c[0].cast("bigint")).alias("timestamp"),
        "fetched_at")


def ingest_report(classified: DataFrame) -> DataFrame:
    """Per symbol and outcome: responses, candles, first start and last end."""
    return (classified.groupBy("symbol", "outcome")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.sum("candles").cast("bigint").alias("candles"),
                 F.min("start_time").alias("first_start"),
                 F.max("end_time").alias("last_end")))


def not_found_symbols(responses: DataFrame) -> DataFrame:
    """Symbols every response of which is a 404 (a NULL status breaks this)."""
    is404 = F.coalesce(F.col("status") == 404, F.lit(False))
    return (responses.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.bool_and(is404).alias("_all404"),
                 F.max("fetched_at").alias("last_fetched_at"))
            .filter("_all404")
            .select("symbol", "responses", "last_fetched_at"))


def retry_requests(classified: DataFrame) -> DataFrame:
    """Requests whose latest response is a retryable failure.

    A request is (job_id, symbol, granularity, start_time, end_time); its
    latest response has the greatest (fetched_at, response_id). Output adds
    attempts, last_outcome and last_fetched_at.
    """
    keys = ["job_id", "symbol", "granularity", "start_time", "end_time"]
    latest = F.max(F.struct("fetched_at", "response_id", "outcome"))
    return (classified.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("attempts"), latest.alias("_last"))
            .filter(F.col("_last.outcome").isin(*RETRYABLE_OUTCOMES))
            .select(*keys, "attempts",
                    F.col("_last.outcome").alias("last_outcome"),
                    F.col("_last.fetched_at").alias("last_fetched_at")))
