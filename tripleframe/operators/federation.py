"""Several graphs queried as one.

Federation is a bag union tagged with a ``source`` column: a triple held by two
sources appears twice. Blank labels are local to their source, so ``_:b1`` of
one source never joins ``_:b1`` of another; they are renamed ``_:{source}_b1``.
A filter on ``source`` removes whole union branches before any scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframe.functions.terms import is_blank
from tripleframe.sources.tables import as_triples

EMPTY_GRAPH_SCHEMA = "s string, p string, o string, source string"


def _scoped(term: Column, source: Column) -> Column:
    return F.when(is_blank(term),
                  F.concat(F.lit("_:"), source, F.lit("_"), term.substr(F.lit(3), F.length(term))))\
        .otherwise(term)


def scope_blank_nodes(triples: DataFrame, source_col: str = "source") -> DataFrame:
    """Prefix blank labels in subject and object with their source name."""
    src = F.col(source_col)
    return triples.withColumns({"s": _scoped(F.col("s"), src), "o": _scoped(F.col("o"), src)})


def federate(spark: SparkSession, sources: Mapping[str, DataFrame],
             distinct: bool = False) -> DataFrame:
    """Bag union of named graphs with a ``source`` column; no sources give an empty graph.

    Missing sources are the caller's concern: an unreadable path raises when
    the caller opens it, instead of silently counting as empty.
    """
    if not sources:
        return spark.createDataFrame([], EMPTY_GRAPH_SCHEMA)
    parts = [scope_blank_nodes(df.select("s", "p", "o").withColumn("source", F.lit(name)))
             for name, df in sources.items()]
    union = reduce(lambda a, b: a.unionByName(b), parts)
    return union.distinct() if distinct else union


def source_counts(triples: DataFrame, patterns: Mapping[int, Column],
                  source_col: str = "source") -> DataFrame:
    """Matches per pattern and source, zeros included, plus per-pattern totals (source NULL)."""
    wide = triples.rollup(source_col).agg(*[F.count_if(c).alias(f"r{i}") for i, c in patterns.items()])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(i).cast("int").alias("pattern"), F.col(source_col).alias("source"),
                 F.col(f"r{i}").cast("long").alias("total")) for i in patterns])))


def federate_tables(spark: SparkSession, paths: Mapping[str, str], skip_missing: bool = False,
                    distinct: bool = False) -> DataFrame:
    """Federate stored triple tables given as ``{source name: Parquet path}``.

    A source that cannot be read raises, unless ``skip_missing=True``, in
    which case it is left out (and all missing still gives an empty graph).
    """
    graphs = {}
    for name, path in paths.items():
        try:
            graphs[name] = as_triples(spark.read.parquet(path))
        except AnalysisException:
            if not skip_missing:
                raise
    return federate(spark, graphs, distinct=distinct)
