"""Arithmetic on the granularity grid (epoch seconds divisible by g)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def align_up(t, g) -> Column:
    """The smallest multiple of ``g`` at or after ``t``."""
    t, g = _c(t), _c(g)
    return t + F.pmod(-t, g)


def bucket_start(t, g) -> Column:
    """The multiple of ``g`` at or before ``t`` (floor, also for negative t)."""
    t, g = _c(t), _c(g)
    return t - F.pmod(t, g)


def slot_count(start, end, g) -> Column:
    """Grid slots from grid-aligned ``start`` to ``end``, both inclusive."""
    start, end, g = _c(start), _c(end), _c(g)
    return F.when(end >= start, F.floor((end - start) / g) + 1).otherwise(F.lit(0))
