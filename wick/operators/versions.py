"""What was known of each candle, and when.

The exchange revises candles, and pages are fetched again. Each version of a
candle is kept with the period in which it was the latest known, so an analysis
can be repeated on the data of any past moment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_KEYS = ("symbol", "granularity", "time")
_VALUES = ("low", "high", "open", "close", "volume")


def candle_versions(copies: DataFrame) -> DataFrame:
    """One row per version of each candle, valid from its first fetch to the next version's.

    ``copies`` are decoded candles. Of copies fetched at one instant, the greatest
    response_id counts. Later copies with the same values add no version; values that
    change and return do. The newest version has no ``valid_to``.

    Copies of one instant are combined before the shuffle, so a window holds one
    row per fetch of a single candle.
    """
    fetched = copies.groupBy(*_KEYS, "fetched_at").agg(
        F.max(F.struct("response_id", *_VALUES)).alias("_last"))
    values = F.struct(*[F.col(f"_last.{v}") for v in _VALUES])
    in_turn = Window.partitionBy(*_KEYS).orderBy("fetched_at")
    changed = (fetched.select(*_KEYS, "fetched_at", values.alias("_now"))
               .withColumn("_was", F.lag("_now").over(in_turn))
               .filter(~F.col("_now").eqNullSafe(F.col("_was"))))
    return changed.select(
        *_KEYS, F.row_number().over(in_turn).alias("version"), "_now.*",
        F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(in_turn).alias("valid_to"))


def known_at(versions: DataFrame, instant: dt.datetime) -> DataFrame:
    """The candles as they were known at ``instant``, one per key."""
    at = F.lit(instant).cast("timestamp")
    current = F.col("valid_to").isNull() | (F.col("valid_to") > at)
    return versions.filter((F.col("valid_from") <= at) & current).select(*_KEYS, *_VALUES)
