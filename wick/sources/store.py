"""The candle store: Parquet partitioned by granularity, symbol, year, month.

A (granularity, symbol, year, month) partition holds at most one candle per
grid slot, so at most 44,640 rows (a month of minutes). Writing hash-partitions
rows by those keys, which therefore puts a bounded number of rows in each
task, and every partition ends as one time-sorted file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from wick.schemas import CANDLE_STORE_SCHEMA, STORE_PARTITIONS


def with_month_keys(candles: DataFrame, time_col: str = "time") -> DataFrame:
    """Add the UTC ``year`` and ``month`` of each row's own time."""
    ts = F.timestamp_seconds(F.col(time_col))
    return candles.withColumn("year", F.year(ts)).withColumn("month", F.month(ts))


def _store_frame(candles: DataFrame) -> DataFrame:
    """Candles in store layout; version columns are NULL when absent."""
    if "year" not in candles.columns:
        candles = with_month_keys(candles)
    cols = []
    for field in CANDLE_STORE_SCHEMA.fields:
        if field.name == "timestamp" and "timestamp" not in candles.columns:
            cols.append(F.timestamp_seconds("time").alias("timestamp"))
        elif field.name in candles.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return candles.select(*cols)


def write_candles(candles: DataFrame, path: str, mode: str = "append") -> None:
    """Write candles to the store at ``path``.

    ``mode`` is ``append`` (add files) or ``overwrite`` (replace only the
    partitions present in ``candles``; the session must use dynamic partition
    overwrite, see :mod:`wick.session`). Rows are sorted by time within each
    file and timestamps are stored as microseconds.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"unknown mode {mode!r}")
    spark = candles.sparkSession
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    if mode == "overwrite":
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    frame = _store_frame(candles)
    (frame.repartition(*STORE_PARTITIONS)
     .sortWithinPartitions(*STORE_PARTITIONS, "time")
     .write.mode(mode)
     .partitionBy(*STORE_PARTITIONS)
     .parquet(path))


def read_candles(spark: SparkSession, path: str, with_versions: bool = False) -> DataFrame:
    """Read the store at ``path`` with its fixed schema.

    Partition columns come from folder names; symbols keep their case because
    partition value types are not inferred. Folders starting with ``_`` or
    ``.`` (such as transaction logs) are skipped by Spark's file index.
    """
    df = (spark.read.schema(CANDLE_STORE_SCHEMA)
          .option("basePath", path)
          .parquet(path))
    cols = ["symbol", "granularity", "year", "month", "time", "low", "high", "open",
            "close", "volume", "timestamp"]
    if with_versions:
        cols += ["fetched_at", "response_id"]
    return df.select(*cols)


class Staged:
    """Rows written to a fresh folder and read back, removable afterwards.

    Used before rewriting partitions that the rows were read from, so the new
    files never depend on the files they replace. ``remove`` deletes only
    the folder this object created.
    """

    def __init__(self, df: DataFrame, spark: SparkSession, work_root: str):
        self.spark = spark
        self.path = f"{work_root.rstrip('/')}/staged-{uuid.uuid4().hex[:12]}"
        df.write.parquet(self.path)
        self.df = spark.read.schema(df.schema).parquet(self.path)

    def remove(self) -> None:
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def write_latest(copies: DataFrame, path: str, mode: str = "append") -> None:
    """Write the latest version of every key among ``copies`` to the store.

    Copies are combined first (partially on the map side, then by key), so a
    page landed many times never sends all its copies to one task. The
    deduplicated rows, at most one per grid slot, are then hash-partitioned
    on the store partition keys and written one sorted file per partition.
    """
    from wick.operators.candles import latest_version

    latest = latest_version(_store_frame(copies), keys=(*STORE_PARTITIONS, "time"))
    write_candles(latest, path, mode)


def rewrite_partitions(spark: SparkSession, store: str, rows: DataFrame,
                       work_root: str, keep_copies: bool = False) -> None:
    """Replace exactly the store partitions present in ``rows`` with ``rows``.

    ``rows`` is staged first; Spark's dynamic partition overwrite then writes
    every new partition to a staging folder and swaps it in at job commit. A
    reader that lists a partition during its swap may find it missing and
    should read again. Copies of a key in ``rows`` are resolved to the latest
    version, unless ``keep_copies`` is set.
    """
    staged = Staged(_store_frame(rows), spark, work_root)
    write = write_candles if keep_copies else write_latest
    write(staged.df, store, mode="overwrite")
    staged.remove()


def clear_partition(spark: SparkSession, store: str, granularity: int, symbol: str, year: int,
                    month: int) -> None:
    """Overwrite one store partition with no rows."""
    fields = [f for f in CANDLE_STORE_SCHEMA.fields if f.name not in STORE_PARTITIONS]
    spark.createDataFrame([], StructType(fields)).write.mode("overwrite").parquet(
        f"{store}/granularity={granularity}/symbol={symbol}/year={year}/month={month}")


def _partition_filter(touched: DataFrame) -> Column:
    """A literal filter on partition columns that holds for every touched partition.

    It lets the store scan skip folders whatever join follows. Months and
    granularities are few; symbols are as many as the exchange lists.
    """
    month = F.col("year") * 12 + F.col("month")
    seen = touched.agg(F.collect_set("granularity"), F.collect_set("symbol"),
                       F.min(month), F.max(month)).first()
    return (F.col("granularity").isin(*seen[0]) & F.col("symbol").isin(*seen[1])
            & month.between(F.lit(seen[2]), F.lit(seen[3])))


def upsert_into_store(spark: SparkSession, store: str, incoming: DataFrame,
                      work_root: str) -> None:
    """Merge ``incoming`` candles into the store, newest version winning.

    ``incoming`` may hold several copies of a key. Only partitions that
    receive incoming rows are read and rewritten. Each key keeps the row
    with the greatest (fetched_at, response_id); stored rows without a
    version lose to any incoming row. Running it again with the same rows
    changes nothing.
    """
    inc = _store_frame(incoming)
    try:
        existing = read_candles(spark, store, with_versions=True)
    except AnalysisException as exc:  # no store at the path yet
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        # Nothing is read from the store, so the rows go straight in.
        write_latest(inc, store, mode="overwrite")
        return
    arrived = Staged(inc, spark, work_root)
    touched = arrived.df.select(*STORE_PARTITIONS).distinct()
    existing = existing.filter(_partition_filter(touched)).join(
        touched, list(STORE_PARTITIONS), "left_semi")
    merged = existing.unionByName(arrived.df.select(*existing.columns))
    rewrite_partitions(spark, store, merged, work_root)
    arrived.remove()
