"""How far the planned page requests have got, and which to send next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wick.schemas import RETRYABLE_OUTCOMES

#: What identifies a page request.
REQUEST = ["job_id", "start_time", "end_time"]
#: Outcomes after which a request is not sent again.
SETTLED = ("ok", "no_data", "not_found")


def request_states(requests: DataFrame, classified: DataFrame) -> DataFrame:
    """``requests`` with attempts, outcome and last_fetched_at.

    The outcome is that of the response with the greatest (fetched_at,
    response_id). A request without a response has 0 attempts and a NULL
    outcome; responses to other requests are ignored.
    """
    latest = F.max(F.struct("fetched_at", "response_id", "outcome"))
    answered = (classified.groupBy(*REQUEST)
                .agg(F.count(F.lit(1)).alias("attempts"), latest.alias("_last"))
                .select(*REQUEST, "attempts", F.col("_last.outcome").alias("outcome"),
                        F.col("_last.fetched_at").alias("last_fetched_at")))
    return requests.join(answered, REQUEST, "left").withColumn(
        "attempts", F.coalesce("attempts", F.lit(0).cast("bigint")))


def job_progress(ranges: DataFrame, states: DataFrame) -> DataFrame:
    """Per range of a job, its requests counted by state.

    ``complete`` holds when no request failed or is pending, so also for a range
    that needs no request.
    """
    outcome = F.col("outcome")
    counted = {
        "planned": F.lit(True), "ok": outcome == "ok", "empty": outcome == "no_data",
        "not_found": outcome == "not_found", "failed": ~outcome.isin(*SETTLED),
        "pending": outcome.isNull()}
    counts = states.groupBy("job_id").agg(
        *[F.count_if(test).alias(name) for name, test in counted.items()],
        F.max("last_fetched_at").alias("last_fetched_at"))
    zero = F.lit(0).cast("bigint")
    return (ranges.join(counts, "job_id", "left")
            .select("job_id", "symbol", "granularity",
                    *[F.coalesce(name, zero).alias(name) for name in counted], "last_fetched_at")
            .withColumn("complete", (F.col("failed") == 0) & (F.col("pending") == 0))
            .select("job_id", "symbol", "granularity", *counted, "complete", "last_fetched_at"))


def send_order(requests: DataFrame, per_second: int) -> DataFrame:
    """``requests`` with their position in one queue and ``send_after`` seconds.

    Requests queue by their job's submitted_at, then job_id, then start_time.
    Positions add up from counts per day and per job, so the only window over
    everything holds one row per day of submission.
    """
    rows = requests.withColumn("_day", F.coalesce(F.to_date("submitted_at"),
                                                  F.lit("0001-01-01").cast("date")))
    jobs = rows.groupBy("_day", "submitted_at", "job_id").agg(F.count(F.lit(1)).alias("_n"))
    days = jobs.groupBy("_day").agg(F.sum("_n").alias("_n"))
    zero, start = F.lit(0).cast("bigint"), Window.unboundedPreceding

    def earlier(window: WindowSpec) -> Column:
        return F.coalesce(F.sum("_n").over(window.rowsBetween(start, -1)), zero)

    days = days.select("_day", earlier(Window.orderBy("_day")).alias("_before_day"))
    in_day = Window.partitionBy("_day").orderBy("submitted_at", "job_id")
    jobs = jobs.select("_day", "job_id", earlier(in_day).alias("_before_job"))
    in_job = Window.partitionBy("job_id").orderBy("start_time")
    position = F.col("_before_day") + F.col("_before_job") + F.row_number().over(in_job) - 1
    return (rows.join(jobs, ["_day", "job_id"]).join(days, "_day")
            .withColumn("position", position)
            .withColumn("send_after", F.col("position") / F.lit(float(per_second)))
            .drop("_day", "_before_day", "_before_job"))


def _failure_runs(answers: DataFrame, key: str) -> DataFrame:
    """Per ``key`` with a failure: ``failures`` since its last other answer, and the latest one's time.

    The last other answers are one row per key. Failures are counted against them
    instead of in order, so a symbol with most of the answers needs no window.
    """
    at = F.struct("fetched_at", "response_id")
    others = answers.groupBy(key).agg(F.max(F.when(~F.col("failed"), at)).alias("_other"))
    in_run = F.col("_other").isNull() | (at > F.col("_other"))
    return (answers.filter("failed").join(others, key).groupBy(key)
            .agg(F.count_if(in_run).alias("failures"), F.max("fetched_at").alias("last_failed_at")))


def page_answers(classified: DataFrame) -> DataFrame:
    """Who was asked, when, and whether it failed: the input of :func:`retry_delays`."""
    request = F.struct("job_id", "symbol", "granularity", "start_time", "end_time")
    return classified.select(request.alias("request"), F.struct("symbol").alias("series"),
                             "fetched_at", "response_id",
                             F.col("outcome").isin(*RETRYABLE_OUTCOMES).alias("failed"))


def retry_delays(answers: DataFrame, pause: float) -> DataFrame:
    """How long to wait before each failed request is sent again.

    ``pause`` seconds after a first failure, and twice as long after each further
    one in a row, of the request or of anything asked for its symbol. The delay
    counts from ``last_failed_at``, the symbol's latest failure. A request whose
    latest answer is no failure has no row.
    """
    own = _failure_runs(answers, "request").filter("failures > 0").select(
        "request", F.struct("request.symbol").alias("series"),
        F.col("failures").alias("request_failures"))
    shared = _failure_runs(answers, "series").withColumnRenamed("failures", "symbol_failures")
    longest = F.greatest("request_failures", "symbol_failures")
    return own.join(shared, "series").select(
        "request.*", "request_failures", "symbol_failures",
        (F.pow(F.lit(2.0), longest - 1) * F.lit(pause)).alias("delay"), "last_failed_at")
