"""ISO 8601 date strings to epoch seconds, as backfill commands give them.

A date alone means its midnight, a time without offset is UTC and an offset
is converted to UTC; a fraction of a second is dropped. Impossible days,
hours or minutes give NULL (the strict parser rejects them), as does any
text that is not in the accepted forms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Date, optionally followed by 'T' or a space and hh:mm, optional :ss and a
# fraction, and an optional 'Z' or +hh:mm / -hh:mm offset.
ISO_8601 = (r"^(\d{4}-\d{2}-\d{2})"
            r"(?:[T ](\d{2}:\d{2})(?::(\d{2})(?:\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?)?\z")


def _iso_parts(c: Column) -> Column:
    """``date|hh:mm|ss|offset`` for ISO text (missing parts empty), else NULL."""
    return F.when(c.rlike(ISO_8601), F.regexp_replace(c, ISO_8601, "$1|$2|$3|$4"))


def _epoch_from_parts(parts: Column) -> Column:
    p = F.split(parts, r"\|")
    day, hm, ss, off = F.get(p, 0), F.get(p, 1), F.get(p, 2), F.get(p, 3)
    local = F.concat(day, F.lit(" "), F.when(hm == "", F.lit("00:00")).otherwise(hm),
                     F.lit(":"), F.when(ss == "", F.lit("00")).otherwise(ss))
    ts = F.try_to_timestamp(local, F.lit("yyyy-MM-dd HH:mm:ss"))
    off_h = F.substring(off, 2, 2).cast("int")
    off_m = F.substring(off, 5, 2).cast("int")
    sign = F.when(F.substring(off, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_s = F.when(off.isin("", "Z"), F.lit(0)).when(
        (off_h <= 23) & (off_m <= 59), sign * (off_h * 3600 + off_m * 60))
    return F.unix_seconds(ts) - off_s


def iso_epoch_seconds(text: Column | str) -> Column:
    """Epoch seconds (UTC) of an ISO 8601 string, or NULL when it is not one.

    Suited to literals and single uses; over a table column prefer
    :func:`with_iso_epoch`, which parses each value once.
    """
    c = F.col(text) if isinstance(text, str) else text
    return _epoch_from_parts(_iso_parts(c))


def with_iso_epoch(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Add ``dst``, the epoch seconds of ISO text column ``src`` (or NULL).

    The regular expression runs once per value in its own projection; the
    parts are then assembled from that column.
    """
    tmp = f"_{dst}_parts"
    return (df.withColumn(tmp, _iso_parts(F.col(src)))
            .withColumn(dst, _epoch_from_parts(F.col(tmp)))
            .drop(tmp))
