"""Backfill commands: validation and resolution into closed time ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wick.functions.text import strip_line
from wick.functions.timeparse import iso_epoch_seconds, with_iso_epoch
from wick.schemas import DEFAULT_GRANULARITY, DEFAULT_START, GRANULARITIES

#: Default as-of instant used by the jobs of this package.
DEFAULT_AS_OF = "2024-07-01T00:00:00Z"


def _epoch_literal(iso: str):
    return iso_epoch_seconds(F.lit(iso))


def validate_jobs(jobs: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Check every backfill command and resolve it into a closed range.

    One row per command: job_id, valid, reason, symbol, granularity,
    start_time, end_time. Rules, the first failure giving the reason:
    ``bad_pair`` (the trimmed pair lacks ``-USD``), ``bad_granularity`` (not
    one of the six, NULL meaning 60), ``bad_date`` (not ISO 8601 or an
    impossible day), ``inverted`` (start after end). A NULL start means
    2012-01-01; a NULL end or one after ``as_of`` means ``as_of``. Invalid rows
    carry NULL symbol, granularity and bounds.
    """
    as_of_s = _epoch_literal(as_of)
    dated = with_iso_epoch(with_iso_epoch(jobs, "start_date", "_s"), "end_date", "_e")
    parsed = dated.select(
        "job_id", strip_line("pair").alias("_symbol"),
        F.coalesce(F.col("granularity"), F.lit(DEFAULT_GRANULARITY)).alias("_gran"),
        F.col("start_date").isNull().alias("_no_start"),
        F.col("end_date").isNull().alias("_no_end"),
        "_s", "_e")
    resolved = parsed.select(
        "job_id", "_symbol", "_gran",
        F.when(F.col("_no_start"), _epoch_literal(DEFAULT_START)).otherwise(F.col("_s"))
        .alias("_start"),
        F.least(F.when(F.col("_no_end"), as_of_s).otherwise(F.col("_e")), as_of_s).alias("_end"),
        ((~F.col("_no_start") & F.col("_s").isNull())
         | (~F.col("_no_end") & F.col("_e").isNull())).alias("_bad_date"))
    reason = (F.when(~F.col("_symbol").contains("-USD"), "bad_pair")
              .when(~F.col("_gran").isin(*GRANULARITIES), "bad_granularity")
              .when(F.col("_bad_date"), "bad_date")
              .when(F.col("_start") > F.col("_end"), "inverted"))
    checked = resolved.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return checked.select(
        "job_id", ok.alias("valid"), "reason",
        F.when(ok, F.col("_symbol")).alias("symbol"),
        F.when(ok, F.col("_gran")).cast("int").alias("granularity"),
        F.when(ok, F.col("_start")).cast("bigint").alias("start_time"),
        F.when(ok, F.col("_end")).cast("bigint").alias("end_time"))


def resolve_ranges(jobs: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Closed epoch-second ranges of the valid commands.

    Columns: job_id, symbol, granularity, start_time, end_time.
    """
    return (validate_jobs(jobs, as_of).filter("valid")
            .select("job_id", "symbol", "granularity", "start_time", "end_time"))


def quarantined_jobs(jobs: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The invalid commands with their reason, all input columns kept."""
    checked = validate_jobs(jobs, as_of).filter(~F.col("valid")).select("job_id", "reason")
    return jobs.join(checked, "job_id", "inner")
