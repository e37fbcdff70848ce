"""Jobs that call the exchange: fetching pages and backfilling to the present."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from wick.functions.timeparse import iso_epoch_seconds
from wick.operators.jobs import DEFAULT_AS_OF
from wick.operators.planning import plan_requests as plan_op
from wick.operators.progress import REQUEST, request_states
from wick.operators.responses import classify_responses, decode_candles, ingest_report
from wick.plans import common
from wick.schemas import (CANDLE_PAGES_SCHEMA, DEFAULT_GRANULARITY, DEFAULT_START,
                          RETRYABLE_OUTCOMES)
from wick.session import new_work_dir
from wick.sources.fetch import HttpTransport, Transport, fetch_pages as fetch_op
from wick.sources.store import read_candles, upsert_into_store
from wick.sources.symbols import select_symbols

#: Session setting naming the exchange's REST base URL.
EXCHANGE_URL_SETTING = "spark.wick.exchange.url"
#: Seconds between two requests that the exchange allows, over all tasks.
EXCHANGE_PAUSE_SETTING = "spark.wick.exchange.pause"
#: The name that requests give as their user agent.
EXCHANGE_AGENT_SETTING = "spark.wick.exchange.agent"


#: Columns of the noted answers and of landed replies, with their round.
_ANSWERS = ("job_id bigint, start_time bigint, end_time bigint, symbol string, response_id bigint, "
            "fetched_at timestamp, outcome string, round int")
_LANDED = StructType([*CANDLE_PAGES_SCHEMA.fields, StructField("round", IntegerType())])


def fetch_tasks(spark: SparkSession) -> int:
    """Tasks that requests are spread over: one per core."""
    return max(2, spark.sparkContext.defaultParallelism)


def exchange_transport(spark: SparkSession) -> Transport:
    """HTTP transport to the exchange named in the session settings.

    Without the setting every request lands as a ``network`` failure, which
    the retry jobs then list.
    """
    pause = float(spark.conf.get(EXCHANGE_PAUSE_SETTING, "0.15"))
    return HttpTransport(spark.conf.get(EXCHANGE_URL_SETTING, None),
                         pause=pause * fetch_tasks(spark),
                         headers={"User-Agent": spark.conf.get(EXCHANGE_AGENT_SETTING, "wick")})


def fetch_pages(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                transport: Transport | None = None, landed: str | None = None) -> DataFrame:
    """Fetch every planned request of the valid commands and land the replies.

    Responses are written once to ``landed`` and read back, so a rerun of a
    later stage never calls the exchange again.
    """
    requests = plan_op(common.job_ranges(spark, data_dir, as_of))
    transport = transport or exchange_transport(spark)
    landed = landed or f"{new_work_dir(spark, 'fetch')}/responses"
    fetch_op(requests, transport, fetch_tasks(spark)).write.mode("append").parquet(landed)
    return spark.read.parquet(landed)


class _Rounds:
    """Rounds of resume, fetch and ingest in one work folder.

    Replies land in one folder per round, and ``answers`` holds one small row per
    response, so a round never parses the bodies of earlier ones again. Round 0
    is what had landed before. A round is noted once its candles are stored; one
    that an earlier call left unnoted is taken in when the work is taken up.
    """

    def __init__(self, spark: SparkSession, work: str, transport: Transport):
        self.spark, self.work, self.transport = spark, work, transport
        self.answers, self.store, self.number = f"{work}/answers", f"{work}/store", 0
        noted = {r for r, in self.table("answers", _ANSWERS).select("round").distinct().collect()}
        for folder, stored in (("responses", True), ("probes", False)):
            landed = self.table(folder, _LANDED)
            for number, in landed.select("round").distinct().collect():
                self.number = max(self.number, number)
                if number not in noted:
                    self.ingest(landed.filter(F.col("round") == number).drop("round"), number, stored)

    def table(self, folder: str, schema: str | StructType) -> DataFrame:
        """What all rounds so far wrote to ``folder``."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.work}/{folder}")
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return self.spark.createDataFrame([], schema)

    def ingest(self, responses: DataFrame, number: int, stored: bool = True) -> DataFrame:
        """Keep the candles of a round, if ``stored``, and note the outcome of every response."""
        if stored:
            upsert_into_store(self.spark, self.store, decode_candles(responses),
                              f"{self.work}/staging-{number}")
        answers = classify_responses(responses).select(
            *REQUEST, "symbol", "response_id", "fetched_at", "outcome")
        answers.write.mode("overwrite").parquet(f"{self.answers}/round={number}")
        return answers

    def known(self) -> DataFrame:
        return self.table("answers", _ANSWERS).drop("round")

    def finish(self, ranges: DataFrame, landed: str, stored: bool = True) -> bool:
        """Fetch the pages of ``ranges`` until none is pending or a round settles none.

        Returns False if the exchange settled no request though some were pending.
        """
        planned, settled_any = plan_op(ranges), False
        while True:
            states = request_states(planned, self.known())
            pending = states.filter(F.col("outcome").isNull()
                                    | F.col("outcome").isin(*RETRYABLE_OUTCOMES)).checkpoint()
            if pending.isEmpty():
                return True
            self.number += 1
            next_id = (self.known().agg(F.max("response_id")).first()[0] or 0) + 1
            path = f"{self.work}/{landed}/round={self.number}"
            fetch_op(pending, self.transport, fetch_tasks(self.spark), next_id).write.mode(
                "overwrite").parquet(path)
            answers = self.ingest(self.spark.read.parquet(path), self.number, stored)
            if answers.filter(~F.col("outcome").isin(*RETRYABLE_OUTCOMES)).isEmpty():
                return settled_any
            settled_any = True


def backfill_until_current(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                           transport: Transport | None = None,
                           work: str | None = None) -> DataFrame:
    """Backfill every listed symbol to ``as_of`` in rounds of resume, fetch and ingest.

    Starts from the landed pages and works in three steps, each in rounds until
    no request is pending or a round brings nothing but retryable failures:

    1. the pages that valid jobs for listed symbols ask for;
    2. daily pages for listed symbols without a job, to find their first data;
    3. the rest of each series up to ``as_of``, from the end of its last job or,
       without a job, in minutes from its first data. Symbols that the exchange
       does not know are left out.

    A step that the exchange answers not at all ends the work. Replies and the
    store are kept in ``work``, and a call with the same folder goes on from there,
    also after a crash. Returns the store.
    """
    transport = transport or exchange_transport(spark)
    work = work or new_work_dir(common.session(spark), "until-current")
    rounds = _Rounds(spark, work, transport)
    rounds.ingest(common.pages(spark, data_dir), 0)
    listed = common.pair_symbols(spark, data_dir).select("symbol")
    jobs = select_symbols(common.job_ranges(spark, data_dir, as_of), listed)
    if rounds.finish(jobs, "responses"):
        _extend_to(rounds, listed, jobs, as_of)
    return read_candles(spark, rounds.store).select(
        "symbol", "granularity", "time", "low", "high", "open", "close", "volume", "timestamp")


def _extend_to(rounds: _Rounds, listed: DataFrame, jobs: DataFrame, as_of: str) -> None:
    """Carry every listed series on from its last job, or its first data, to ``as_of``."""
    end = iso_epoch_seconds(F.lit(as_of)).alias("end_time")

    def series(start: Column) -> list[Column]:
        # Ids below zero cannot meet those of submitted jobs.
        job_id = -F.abs(F.xxhash64("symbol", "granularity", start) % (1 << 62)) - 1
        return [job_id.alias("job_id"), "symbol", "granularity", start.alias("start_time"), end]

    new = listed.join(jobs, "symbol", "left_anti").withColumn("granularity", F.lit(86400))
    probes = new.select(*series(iso_epoch_seconds(F.lit(DEFAULT_START))))
    if not rounds.finish(probes, "probes", stored=False):
        return
    starts = (jobs.groupBy("symbol", "granularity")
              .agg((F.max("end_time") + 1).alias("start")))
    if not probes.isEmpty():
        found = rounds.table("probes", _LANDED)
        starts = starts.unionByName(
            decode_candles(found).groupBy("symbol").agg(F.min("time").alias("start"))
            .withColumn("granularity", F.lit(DEFAULT_GRANULARITY)))
    unknown = (rounds.known().groupBy("symbol")
               .agg(F.bool_and(F.col("outcome") == "not_found").alias("unknown"))
               .filter("unknown"))
    rest = starts.join(unknown, "symbol", "left_anti").select(*series(F.col("start")))
    rounds.finish(rest, "responses")


def backfill(spark: SparkSession, symbols: DataFrame, start: str, end: str | None,
             granularity: int, transport: Transport, store: str, work: str,
             as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Backfill every symbol of ``symbols`` from ``start`` to ``end`` into ``store``.

    One job: ranges are resolved (a missing or future end is ``as_of``),
    planned into page requests, fetched on the executors and landed once in
    ``work``; the landed responses are classified, reported per symbol and
    outcome, and their candles upserted into the store. Returns the ingest
    report. Failed pages stay in the landed table for a later retry.
    """
    common.session(spark)
    as_of_s = iso_epoch_seconds(F.lit(as_of))
    end_s = as_of_s if end is None else F.least(iso_epoch_seconds(F.lit(end)), as_of_s)
    ranges = symbols.select(
        F.xxhash64("symbol").alias("job_id"), "symbol",
        F.lit(granularity).cast("int").alias("granularity"),
        iso_epoch_seconds(F.lit(start)).alias("start_time"), end_s.alias("end_time"))
    landed_path = f"{work}/responses"
    fetch_op(plan_op(ranges), transport, fetch_tasks(spark)).write.mode("append").parquet(landed_path)
    landed = spark.read.parquet(landed_path)
    classified = classify_responses(landed)
    ingest_report(classified).write.mode("overwrite").parquet(f"{work}/ingest_report")
    upsert_into_store(spark, store, decode_candles(classified, classified=True),
                      f"{work}/staging")
    return spark.read.parquet(f"{work}/ingest_report")
