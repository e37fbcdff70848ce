"""The symbol list: a text file of pairs, one per line."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wick.functions.text import strip_line


def symbols_from_lines(lines: DataFrame, line_col: str = "line",
                       number_col: str = "line_no") -> DataFrame:
    """Distinct symbols of a pair list, with the first line naming each.

    Lines are stripped of surrounding white space first, so an indented
    ``//`` comment is dropped like any other; blank lines are dropped; case
    and inner characters are kept. Columns: symbol, first_line.
    """
    stripped = lines.select(strip_line(line_col).alias("symbol"),
                            F.col(number_col).alias("line_no"))
    return (stripped
            .filter((F.col("symbol") != "") & ~F.col("symbol").startswith("//"))
            .groupBy("symbol")
            .agg(F.min("line_no").alias("first_line")))


def read_symbols(spark: SparkSession, path_or_pair: str) -> DataFrame:
    """Symbols from a pair-list text file, or the one pair given.

    A string containing ``-USD`` that is not an existing path is taken as a
    single pair; anything else must be a readable text file.
    """
    try:
        text = spark.read.text(path_or_pair)
    except AnalysisException:
        if "-USD" not in path_or_pair:
            raise ValueError(f"not a pair list file or a -USD pair: {path_or_pair!r}")
        return spark.createDataFrame([(path_or_pair.strip(), 1)], "symbol string, first_line bigint")
    # Ids rise with the position in the file, so the least id is the first line.
    numbered = text.select(F.col("value").alias("line"),
                           (F.monotonically_increasing_id() + 1).alias("line_no"))
    return symbols_from_lines(numbered)


def select_symbols(df: DataFrame, symbols: DataFrame, column: str = "symbol") -> DataFrame:
    """Rows of ``df`` whose ``column`` equals a listed symbol exactly.

    Spark broadcasts the list if its size allows; ``df`` may be a stream.
    """
    listed = symbols.select(F.col("symbol").alias(column)).distinct()
    return df.join(listed, column, "left_semi").select(*df.columns)
