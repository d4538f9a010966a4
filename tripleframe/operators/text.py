"""Word counting over text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def words(texts: DataFrame, column: str = "text") -> DataFrame:
    """One row per word: maximal runs of characters other than the space U+0020."""
    return (texts.select(F.explode(F.split(F.col(column), " ")).alias("word"))
            .where(F.col("word") != ""))


def word_count(texts: DataFrame, column: str = "text") -> DataFrame:
    """Occurrences per distinct word; counts are combined before the shuffle."""
    return words(texts, column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
