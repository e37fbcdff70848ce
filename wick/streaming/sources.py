"""What the streams share: landed tables as sources, triggers, and versioned tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


def landed_stream(spark: SparkSession, path: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landed at ``path`` with a fixed schema.

    ``path`` is a folder of files, or a single Parquet file; a single file is
    streamed from its folder with a name filter, because the file source
    watches folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a file (one status call, no listing)."""
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(p).isFile())


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream that keeps its progress in ``checkpoint``.

    ``trigger`` holds the arguments of ``DataStreamWriter.trigger``. Without it
    the query ends once everything landed is read; with a processing time it
    runs until it is stopped.
    """
    return (writer.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_batches(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Start a stream that hands each micro-batch and its number to ``apply``."""
    return start(stream.writeStream.foreachBatch(apply), checkpoint, trigger)


class Versions:
    """A small table written whole after each batch, of which readers take the newest.

    Every version is one file, so readers see all of it or nothing. Of the
    versions this object wrote, only the last :attr:`KEPT` stay; it deletes no others.
    """

    KEPT = 10

    def __init__(self, path: str, schema: str) -> None:
        self.path, self.schema, self.written = path, schema, []

    def before(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame | None:
        """The newest version, of those before ``batch_id`` if given."""
        try:
            rows = spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return None
        if batch_id is not None:
            rows = rows.filter(F.col("batch") < batch_id)
        last = rows.agg(F.max("batch")).first()[0]
        return None if last is None else rows.filter(F.col("batch") == last).drop("batch")

    def newest(self, spark: SparkSession) -> DataFrame:
        """The newest version, empty before the first."""
        found = self.before(spark)
        return spark.createDataFrame([], self.schema).drop("batch") if found is None else found

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write the version of ``batch_id``, again if it is a replay."""
        target = f"{self.path}/batch={batch_id}"
        # coalesce(1) would run every partition of the query that makes the rows in one task.
        rows.repartition(1).write.mode("overwrite").parquet(target)
        self.written = [path for path in self.written if path != target] + [target]
        sc = rows.sparkSession.sparkContext
        while len(self.written) > self.KEPT:
            old = sc._jvm.org.apache.hadoop.fs.Path(self.written.pop(0))
            old.getFileSystem(sc._jsc.hadoopConfiguration()).delete(old, True)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
