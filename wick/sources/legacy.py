"""The older monthly candle store: ``ROOT/SYMBOL/YYYY/MM.parquet/part-*.parquet``.

Its rows carry no symbol or granularity; the symbol is the folder under the
root and the root names the granularity (``data`` 60 s, ``hourly`` 3600 s,
``daily`` 86400 s). Files of different months may hold integer or double
columns, and a page that crossed a month end was filed under its oldest
candle's month, so the month is always taken from ``time``.
"""

from __future__ import annotations

import re
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Granularity of each legacy root folder.
ROOT_GRANULARITY = {"data": 60, "hourly": 3600, "daily": 86400, "_arch": 86400}

_VALUES = ("low", "high", "open", "close", "volume")


def legacy_rows(rows: DataFrame, root: str) -> DataFrame:
    """Rows of one root with ``path`` relative to the store, symbol parsed.

    Output: symbol, path, time, low, high, open, close, volume (doubles),
    timestamp.
    """
    r = rows.filter(F.col("path").startswith(root + "/"))
    return r.select(F.split_part(F.col("path"), F.lit("/"), F.lit(2)).alias("symbol"), "path",
                    F.col("time").cast("bigint").alias("time"),
                    *[F.col(c).cast("double").alias(c) for c in _VALUES],
                    F.col("timestamp").cast("timestamp").alias("timestamp"))


def resolve_copies(rows: DataFrame) -> DataFrame:
    """One row per (symbol, time): greatest path, then volume, then close."""
    best = F.max(F.struct("path", "volume", "close", "low", "high", "open"))
    return (rows.groupBy("symbol", "time").agg(best.alias("_b"))
            .select("symbol", "time", *[F.col(f"_b.{c}").alias(c) for c in _VALUES]))


def migrate(rows: DataFrame, root: str, granularity: int | None = None) -> DataFrame:
    """Legacy rows of ``root`` in the candle schema, one per symbol and time."""
    g = granularity if granularity is not None else ROOT_GRANULARITY[root]
    one = resolve_copies(legacy_rows(rows, root))
    return one.select("symbol", F.lit(g).cast("int").alias("granularity"), "time",
                      *_VALUES, F.timestamp_seconds("time").alias("timestamp"))


def every_root(rows: DataFrame) -> DataFrame:
    """Legacy rows of all known roots in the candle schema, one per series and time.

    Roots of one granularity form one series; the greatest path wins.
    """
    values = F.max(F.struct("path", *[F.col(c).cast("double").alias(c)
                                      for c in ("volume", "close", "low", "high", "open")]))
    parts = F.split(F.col("path"), "/")
    known = F.create_map(*[F.lit(x) for pair in ROOT_GRANULARITY.items() for x in pair])
    keyed = rows.select(parts[1].alias("symbol"), known[parts[0]].alias("granularity"),
                        F.col("time").cast("bigint").alias("time"), "path", *_VALUES)
    return (keyed.filter(F.col("granularity").isNotNull())
            .groupBy("symbol", "granularity", "time").agg(values.alias("_b"))
            .select("symbol", "granularity", "time", *[F.col(f"_b.{c}").alias(c) for c in _VALUES],
                    F.timestamp_seconds("time").alias("timestamp")))


def misfiled(rows: DataFrame) -> DataFrame:
    """Rows filed under a month other than the UTC month of their time."""
    parts = F.split(F.col("path"), "/")
    path_month = F.concat(F.get(parts, 2), F.lit("-"),
                          F.regexp_extract(F.get(parts, 3), r"^(\d{2})", 1))
    time_month = F.date_format(F.timestamp_seconds("time"), "yyyy-MM")
    return (rows.select("path", "time", path_month.alias("path_month"),
                        time_month.alias("time_month"))
            .filter(F.col("path_month") != F.col("time_month")))


_FILE_SCHEMA_DOUBLE = T.StructType([
    T.StructField("time", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in _VALUES],
    T.StructField("timestamp", T.TimestampType()),
])


def _footer_types(paths):
    """Per file, the Parquet types of the candle columns (footers only)."""
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    for batch in paths:
        sigs = []
        for path in batch["path"]:
            fs, inner = pafs.FileSystem.from_uri(quote(path, safe="/:"))
            schema = pq.read_schema(inner, filesystem=fs)
            sigs.append(",".join(f"{n}:{schema.field(n).type}" for n in schema.names
                                 if n in ("time", *_VALUES)))
        yield batch.assign(types=sigs)


def file_schema_groups(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The month files below ``folder``, grouped by the types of their columns.

    Files are listed without reading their contents, and footers are read
    by the executors, so only one row per file reaches the driver, as in
    any file listing. Only files that lie directly in a month folder count:
    transaction logs lie one folder deeper.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .option("pathGlobFilter", "*.parquet").load(folder).select("path")
               .filter(F.col("path").rlike(r"/[0-9]{4}/[0-9]{2}\.parquet/[^/]+$")))
    groups: dict[str, list[str]] = {}
    for row in listing.mapInPandas(_footer_types, "path string, types string").collect():
        groups.setdefault(row.types, []).append(row.path)
    return groups


def read_monthly_store(spark: SparkSession, store_dir: str, root: str) -> DataFrame:
    """Read the files of one root folder into rows with a store-relative path.

    Every month folder below ``store_dir/root`` is read, without the transaction
    logs in it; the names of ``store_dir`` and ``root`` are free. Files may store
    the numeric columns as integers or doubles, and Spark cannot read both
    under one schema, so each group of files with the same types is read on
    its own, cast to double, and the groups are unioned.
    """
    base = f"{store_dir.rstrip('/')}/{root}"
    out = None
    for files in file_schema_groups(spark, base).values():
        part = (spark.read.parquet(*files)
                .select(F.col("_metadata.file_path").alias("_file"),
                        *[F.col(x.name).cast(x.dataType).alias(x.name)
                          for x in _FILE_SCHEMA_DOUBLE]))
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], T.StructType(
            [T.StructField("path", T.StringType()), *_FILE_SCHEMA_DOUBLE.fields]))
    # File names come encoded as in addresses, where a plus sign stands for itself.
    file = F.url_decode(F.replace("_file", F.lit("+"), F.lit("%2B")))
    rel = F.regexp_extract(file, rf"({re.escape(root)}/[^/]+/\d{{4}}/\d{{2}}\.parquet/[^/]+)$", 1)
    return out.select(rel.alias("path"), *[x.name for x in _FILE_SCHEMA_DOUBLE])


def import_monthly_store(spark: SparkSession, store_dir: str, root: str,
                         granularity: int | None = None) -> DataFrame:
    """Read one root of a legacy store folder into the candle schema."""
    return migrate(read_monthly_store(spark, store_dir, root), root, granularity)
