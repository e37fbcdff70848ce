"""Column expressions shared by the operators. All are built-in Spark SQL."""

from wick.functions.grid import align_up, bucket_start, slot_count
from wick.functions.pagejson import page_candles, response_outcome
from wick.functions.text import strip_line
from wick.functions.tickjson import price_value, with_frame
from wick.functions.timeparse import iso_epoch_seconds

__all__ = ["align_up", "bucket_start", "slot_count", "page_candles", "response_outcome",
           "strip_line", "with_frame", "price_value", "iso_epoch_seconds"]
