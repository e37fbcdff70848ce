"""Validation and decoding of REST candle page bodies.

A good body is a JSON array whose every element is an array of exactly six
JSON numbers ``[time, low, high, open, close, volume]``. Spark's JSON reader
is lenient (it ignores text after the first value and accepts short rows), so
the checks below add what it does not test.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CANDLE_ARRAY = "array<array<double>>"
# Characters an array of arrays of JSON numbers can contain. Quotes, letters
# (null, true, NaN) and braces are thereby rejected.
_NUMERIC_JSON_CHARS = r"^[ \t\n\r\[\],.0-9eE+-]*$"


def _count(c: Column, ch: str) -> Column:
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def page_candles(body: Column | str) -> Column:
    """The candles of a good body as ``array<array<double>>``, else NULL.

    An empty array ``[]`` is a good body with no candles.
    """
    b = F.col(body) if isinstance(body, str) else body
    parsed = F.from_json(b, _CANDLE_ARRAY, {"allowNonNumericNumbers": "false"})
    n = F.size(parsed)
    good = (b.rlike(_NUMERIC_JSON_CHARS)
            & parsed.isNotNull()
            # Every bracket belongs to the parsed value: nothing trails it.
            & (_count(b, "[") == n + 1) & (_count(b, "]") == n + 1)
            & b.rlike(r"\][ \t\n\r]*$")
            & F.forall(parsed, lambda e: (F.size(e) == 6)
                       & ~F.exists(e, lambda x: x.isNull())))
    return F.when(good, parsed)


def response_outcome(status: Column | str, error: Column | str,
                     candles: Column | str) -> Column:
    """One outcome per landed response; the first matching rule wins.

    ``candles`` is the result of :func:`page_candles` on the body.
    """
    s = F.col(status) if isinstance(status, str) else status
    e = F.col(error) if isinstance(error, str) else error
    c = F.col(candles) if isinstance(candles, str) else candles
    return (F.when(e == "timeout", "timeout_error")
            .when(e.isNotNull(), "api_failure")
            .when(s == 404, "not_found")
            .when(s == 429, "rate_limited")
            .when(s >= 500, "server_error")
            .when(s.isNull() | (s != 200), "api_failure")
            .when(c.isNull(), "api_failure")
            .when(F.size(c) == 0, "no_data")
            .otherwise("ok"))
