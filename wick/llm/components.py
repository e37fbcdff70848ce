"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wick.session import staged


def roots(pointers: DataFrame) -> DataFrame:
    """Follow ``id -> up`` pointers, always to smaller ids, to their ends.

    Every round doubles the reach of all pointers.
    """
    while True:
        above = pointers.select(F.col("id").alias("up"), F.col("up").alias("top"))
        joined = pointers.join(above, "up", "left")
        pointers = staged(joined.select("id", F.coalesce("top", "up").alias("up"),
                                        F.col("top").isNotNull().alias("moved")), "roots")
        if pointers.where("moved").isEmpty():
            return pointers.select("id", "up")
        pointers = pointers.select("id", "up")


def relabel(links: DataFrame, labels: DataFrame) -> DataFrame:
    """``links`` with both ends replaced by their ``labels`` (id, up), loops dropped."""
    ends = links
    for end in ("a", "b"):
        known = labels.select(F.col("id").alias(end), F.col("up").alias("up"))
        ends = ends.join(known, end, "left").withColumn(end, F.coalesce("up", end)).drop("up")
    return ends.where(F.col("a") != F.col("b"))


def merge(labels: DataFrame | None, links: DataFrame) -> DataFrame:
    """``labels`` (id, up) after joining what ``links`` (a, b) connect.

    In each round every component hooks to its smallest neighbour and pointers
    are followed to their ends, so a label is the smallest id it reaches. Ends
    of links must be labels already, or ids not labelled yet.
    """
    while not links.isEmpty():
        hooks = links.groupBy(F.greatest("a", "b").alias("id")).agg(
            F.min(F.least("a", "b")).alias("up"))
        tops = roots(staged(hooks, "hooks"))
        if labels is None:
            labels = tops
        else:
            moved = labels.join(tops.select(F.col("id").alias("up"), F.col("up").alias("top")),
                                "up", "left").select("id", F.coalesce("top", "up").alias("up"))
            fresh = tops.join(labels, "id", "left_anti")
            labels = staged(moved.unionByName(fresh), "labels")
        links = staged(relabel(links.select("a", "b"), tops).distinct(), "links")
    return labels
