"""Parsing of websocket ticker frames."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction,
# optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def with_frame(value: Column | str, read) -> Column:
    """``read(frame)`` for the frame in ``value``, parsed once.

    ``frame`` is a VARIANT holding the JSON object that makes up the whole text,
    else NULL. JSON readers stop after the first value. The text is therefore
    read as the first of two array elements, of which the second is its own
    hash: whatever ends the array early, or adds to it, displaces the hash.
    """
    v = F.col(value) if isinstance(value, str) else value
    mark = F.xxhash64(v).cast("string")
    listed = F.try_parse_json(F.concat(F.lit("["), v, F.lit(',"'), mark, F.lit('"]')))

    def checked(both: Column) -> Column:
        whole = ((F.try_variant_get(both, "$[1]", "string") == mark)
                 & F.try_variant_get(both, "$[2]", "variant").isNull())
        frame = F.try_variant_get(both, "$[0]", "variant")
        return F.when(whole & F.schema_of_variant(frame).startswith("OBJECT"), frame)

    # A lambda's argument is computed once, however often its body names it.
    frames = F.transform(F.array(listed), checked)
    return F.get(F.transform(frames, read), F.lit(0))


def string_value(field: Column) -> Column:
    """The text of a JSON string, NULL for any other kind of value."""
    return F.when(F.schema_of_variant(field) == "STRING",
                  F.try_variant_get(field, "$", "string"))


def frame_channel(frame: Column) -> Column:
    """The frame's channel, NULL unless it is a string."""
    return string_value(F.try_variant_get(frame, "$.channel", "variant"))


def frame_events(frame: Column) -> Column:
    """The events of a ``ticker`` frame as ``array<variant>``, else NULL."""
    return F.when(frame_channel(frame) == "ticker",
                  F.try_variant_get(frame, "$.events", "array<variant>"))


def event_tickers(event: Column) -> Column:
    """The tickers of an event as ``array<variant>``."""
    return F.try_variant_get(event, "$.tickers", "array<variant>")


def price_text(ticker: Column) -> Column:
    """The written price of a ticker, a JSON string or number, as text."""
    return F.try_variant_get(ticker, "$.price", "string")


def price_value(text: Column | str) -> Column:
    """The price written in a ticker: a double, NaN for 'NaN', else NULL."""
    t = F.col(text) if isinstance(text, str) else text
    return (F.when(t == "NaN", F.lit(float("nan")))
            .when(t.rlike(DECIMAL_TEXT), t.cast("double")))


def price_readable(text: Column | str) -> Column:
    """True when the price text is a decimal number (NaN is not readable)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(t.rlike(DECIMAL_TEXT), F.lit(False))
