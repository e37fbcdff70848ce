"""Session settings the operators rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

#: Settings every job applies to the session it is handed.
SESSION_SETTINGS = {
    # All epoch conversions, month keys and timestamp output are in UTC.
    "spark.sql.session.timeZone": "UTC",
    # INT96 timestamps carry no usable min/max statistics; microseconds do,
    # so time filters can skip row groups of the candle store.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Runtime re-planning: coalesces small shuffle partitions and splits
    # skewed join partitions (the hot symbol).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Store rewrites replace only the partitions they produce.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`SESSION_SETTINGS` to ``spark`` and return it."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name a folder every executor can reach, and
    it is never replaced here. Only a local session without the setting gets a
    fresh folder of its own, so that tests and single-machine runs work.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="wick-checkpoint-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/wick/{purpose}-{uuid.uuid4().hex[:12]}"


#: Whether Spark deletes a query's shuffle files at its end.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders staged by the innermost :func:`distilled` call that is running.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return the written table.

    Cuts the lineage: later steps read the files, so an executor lost
    afterwards costs no recomputation and every step sees the same rows. The
    query's shuffle files are deleted with it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    return spark.read.schema(df.schema).parquet(path)


def distilled(make: Callable[[], DataFrame | None], purpose: str) -> DataFrame | None:
    """The table that ``make`` returns, written; all it staged on the way is deleted.

    Keeps the disk use of many-step jobs near that of their largest step. Calls
    may be nested: an inner result passes with the outer call.
    """
    passing: list[str] = []
    token = _passing.set(passing)
    try:
        result = make()
    finally:
        _passing.reset(token)
    kept = None if result is None else staged(result, purpose)
    if passing:
        context = SparkContext.getOrCreate()
        for path in passing:
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
    return kept
