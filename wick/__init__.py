"""wick: market candle collection and analysis on Apache Spark.

The package turns landed exchange data (backfill commands, REST candle pages,
websocket ticker frames, trade prints and an older monthly candle store) into a
deduplicated, partitioned OHLCV candle store, and answers range, coverage and
price-board questions over it. Every operator is a function from DataFrames to
DataFrames built on Spark SQL expressions, so Catalyst plans and distributes
the work; the streaming variants reuse the same operators.

Subpackages:
    functions  column expressions (ISO dates, page bodies, ticker frames, grid)
    sources    table readers, the symbol list, the candle store and its legacy form
    operators  validation, planning, decoding, deduplication, candles, coverage
    plans      whole jobs over a folder of landed tables
    streaming  Structured Streaming variants of ingest, ticks, boards and candles
"""

import sys

from pyspark import cloudpickle

# Python code of the package that runs inside tasks (page fetching, footer
# reading) is shipped to the workers by value, so executors need no installed
# copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
